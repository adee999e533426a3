"""Named queries that run the models on a folder of tables.

Supervised models hold out the latest month whose outcome is known by `last_day`. That month's
users are scored together with more recent users and include their actual outcome, so every
result contains its own holdout set.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.models import (
    calibration,
    groups,
    lifetime,
    pools,
    spend_states,
    spending,
)
from cohortcast.operators.cohorts import filter_new_users
from cohortcast.operators.revenue import buyers_between
from cohortcast.periods import (
    KPI_MONTH,
    LAST_DAY,
    maturity_cutoff,
    month_of,
    shift_month,
)
from cohortcast.plans.fitting import first_month_buyers
from cohortcast.rules import RULES
from cohortcast.sources.folder import DataFolder


def _holdout_month(last_day: date, horizon_day: int) -> date:
    return shift_month(maturity_cutoff(last_day, horizon_day), -1)


def _outcome_if_mature(outcome_col: str, last_day: date, horizon_day: int) -> Column:
    return F.when(
        F.col("reg_date") < maturity_cutoff(last_day, horizon_day), F.col(outcome_col)
    )


def learn_first_month_forecast(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY, cutoff_day: int = 6
) -> DataFrame:
    """Build a one-month forecast like the upstream one from attributes and first-week activity."""
    data = DataFolder(spark, data_dir)
    since = _holdout_month(last_day, RULES.base_day)
    before = last_day - timedelta(days=cutoff_day - 1)
    predictions = spending.first_month_revenue(
        data.users, data.payments, since, before, cutoff_day
    )
    actual = _outcome_if_mature("rev_1m", last_day, RULES.base_day)
    return predictions.select(
        "user_id", "forecast_1m_usd", actual.alias("actual_1m_usd")
    )


def learn_three_month_revenue(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Predict buyers' three-month revenue from month one, as an alternative to the coefficient."""
    data = DataFolder(spark, data_dir)
    period = _holdout_month(last_day, RULES.target_day), maturity_cutoff(
        last_day, RULES.base_day
    )
    predictions = spending.three_month_revenue(data.users, data.payments, *period)
    actual = _outcome_if_mature("rev_3m", last_day, RULES.target_day).alias(
        "actual_3m_usd"
    )
    return predictions.select(
        "user_id", "rev_1m", actual, "baseline_usd", "predicted_usd"
    )


def learn_later_payment(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Predict the probability that a user, first-month buyer or not, pays in month two or three."""
    data = DataFolder(spark, data_dir)
    period = _holdout_month(last_day, RULES.target_day), maturity_cutoff(
        last_day, RULES.base_day
    )
    predictions = spending.later_payment_chance(data.users, data.payments, *period)
    actual = _outcome_if_mature("paid_later", last_day, RULES.target_day)
    return predictions.select("user_id", "pay_probability", actual.alias("paid_later"))


def learn_next_quarter_revenue(
    spark: SparkSession, data_dir: str, quarter_start: date = date(2026, 4, 1)
) -> DataFrame:
    """Predict each existing user's revenue for a quarter, using only data from before it."""
    data = DataFolder(spark, data_dir)
    predictions = spending.next_period_revenue(data.users, data.payments, quarter_start)
    return predictions.toDF(
        "user_id", "last_quarter_usd", "predicted_usd", "actual_usd"
    )


def calibrate_staged_forecasts(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Calibrate the candidate model's forecasts for the newest users using its past errors."""
    data = DataFolder(spark, data_dir)
    period = maturity_cutoff(last_day, RULES.base_day), last_day + timedelta(days=1)
    return calibration.calibrate_forecasts(
        data.users, data.payments, data.staged_revisions, *period
    )


def spend_state_projection(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Project revenue per new user over twelve periods from spend state transitions."""
    data = DataFolder(spark, data_dir)
    return spend_states.project_states(data.users, data.payments, last_day)


def buyer_value_clusters(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Cluster mature buyers into five behavioural groups by their early and later spend."""
    data = DataFolder(spark, data_dir)
    before = maturity_cutoff(last_day, RULES.target_day)
    return groups.cluster_buyers_by_value(
        buyers_between(data.users, data.payments, None, before)
    )


def learn_segment_pools(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Group country, age and gender combinations into reliable pools with similar growth."""
    scoring_users = filter_new_users(DataFolder(spark, data_dir).users, kpi_dt)
    buyers = first_month_buyers(spark, data_dir, kpi_dt)
    month = {"kpi_dt": F.lit(month_of(kpi_dt))}
    return pools.build_segment_pools(
        buyers.withColumns(month), scoring_users.withColumns(month)
    )


def learn_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_DAY,
    horizon_days: int = 730,
) -> DataFrame:
    """Predict user lifetime value with a 90% interval from purchase rate, churn and order value."""
    data = DataFolder(spark, data_dir)
    return lifetime.predict_lifetime_values(
        data.users, data.payments, last_day, horizon_days
    )
