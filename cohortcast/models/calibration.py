"""Isotonic calibration for a model that systematically over- or under-forecasts."""

from datetime import date

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.forecasts import is_valid_forecast
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.revenue import with_actuals
from cohortcast.operators.revisions import current_revisions
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.workspace import checkpoint


def calibrate_forecasts(
    users: DataFrame,
    payments: DataFrame,
    revisions: DataFrame,
    since: date,
    before: date,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Compute `calibrated_usd` for the valid forecasts of users registered in `[since, before)`.

    Fits an isotonic regression of actual first-month revenue on the forecast, using all earlier
    users. Equal forecasts are aggregated first, and each task then pools its own range, so only
    the breakpoints of the function are collected.
    """
    current_forecasts = current_revisions(revisions).select(
        "user_id", "forecast_1m_usd"
    )
    valid_forecasts = current_forecasts.where(is_valid_forecast(limits))
    training_forecasts = valid_forecasts.join(
        filter_registered_users(users, before=since).select("user_id", "reg_date"),
        "user_id",
    )
    training_points = checkpoint(
        with_actuals(training_forecasts, payments, since, rules)
        .groupBy("forecast_1m_usd")
        .agg(
            F.avg(F.col("rev_1m").cast("double")).alias("label"),
            F.count("*").alias("n_users"),
        )
    )
    target_forecasts = valid_forecasts.join(
        filter_registered_users(users, since, before), "user_id", "left_semi"
    )
    if training_points.isEmpty():
        return target_forecasts.withColumn("calibrated_usd", F.lit(None).cast("double"))
    regression = IsotonicRegression(
        featuresCol="forecast_1m_usd",
        weightCol="n_users",
        predictionCol="calibrated_usd",
    )
    return regression.fit(training_points).transform(target_forecasts)
