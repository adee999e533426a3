"""Backtests of the upstream forecasts and of the projections built on them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.forecasts import is_valid_forecast
from cohortcast.functions.money import apply_growth, total
from cohortcast.functions.times import day_offset
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.ordering import with_position
from cohortcast.operators.revenue import with_actuals
from cohortcast.operators.revisions import current_revisions, revisions_as_of
from cohortcast.operators.scoring import filter_valid_scores
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules


def get_matured_projections(
    scored: DataFrame,
    payments: DataFrame,
    cutoff_date: date,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Return valid projections and actual revenue for users registered before `cutoff_date`."""
    columns = ["user_id", "reg_date", "reg_month", "coeff_1m_to_3m", "forecast_3m_usd"]
    cohort = filter_registered_users(
        filter_valid_scores(scored, limits), before=cutoff_date
    ).select(*columns, *rules.attributes)
    return with_actuals(cohort, payments, cutoff_date, rules)


def decompose_error(projections: DataFrame, by: str = "country") -> DataFrame:
    """Split the error of matured projections into upstream model error and coefficient error.

    Both are measured against the projection that a perfect first-month forecast would have given.
    """
    oracle_projection = apply_growth(F.col("rev_1m"))
    return projections.groupBy("reg_month", by).agg(
        F.count("*").alias("n_users"),
        total("forecast_3m_usd").alias("projected_usd"),
        total("rev_3m").alias("actual_usd"),
        total(F.col("forecast_3m_usd") - oracle_projection).alias("model_error_usd"),
        total(oracle_projection - F.col("rev_3m")).alias("coeff_error_usd"),
    )


def lift_deciles(projections: DataFrame) -> DataFrame:
    """Aggregate actual revenue by decile of matured projections, ranked in descending order."""
    revenue = projections.select("user_id", "forecast_3m_usd", "rev_3m")
    ranked = with_position(revenue, F.desc("forecast_3m_usd"), "user_id")
    decile = F.expr("10 * (position - 1) div n_positions + 1").cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("n_users"),
        F.min("forecast_3m_usd").alias("min_projection"),
        F.max("forecast_3m_usd").alias("max_projection"),
        total("forecast_3m_usd").alias("projected_usd"),
        total("rev_3m").alias("actual_usd"),
    )


def accuracy_by_age(
    users: DataFrame,
    payments: DataFrame,
    revisions: DataFrame,
    cutoff_date: date,
    ages: Sequence[int],
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Compute the one-month forecast error as of each of `ages`, in days since registration."""
    cohort = filter_registered_users(users, before=cutoff_date).select(
        "user_id", "reg_date"
    )
    actuals = with_actuals(cohort, payments, cutoff_date, rules)
    valid_revisions = revisions.where(is_valid_forecast(limits)).withColumn(
        "day", F.col("calc_dt").cast("date")
    )
    # Only the latest revision per user and day is needed, which also limits join skew.
    daily_revisions = current_revisions(valid_revisions, ["day"]).join(
        actuals, "user_id"
    )
    as_of_conditions = {age: day_offset("day") <= age for age in ages}
    actual = F.col("rev_1m").cast("double")
    error = F.col("forecast_1m_usd") - actual
    return (
        revisions_as_of(
            daily_revisions, ["user_id", "rev_1m"], "age_days", as_of_conditions
        )
        .groupBy("age_days")
        .agg(
            F.count("*").alias("n_users"),
            F.avg("forecast_1m_usd").alias("mean_forecast"),
            F.avg(actual).alias("mean_actual"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )
