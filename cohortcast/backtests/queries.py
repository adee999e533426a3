"""Named queries that run the backtests on users whose revenue horizon ended by `last_day`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast.backtests import coefficients, projections
from cohortcast.operators.scoring import scored_users
from cohortcast.periods import LAST_DAY, maturity_cutoff, shift_month, trailing_months
from cohortcast.rules import RULES
from cohortcast.sources.folder import DataFolder


def _matured_months(last_day: date, n_months: int) -> list[date]:
    return trailing_months(
        shift_month(maturity_cutoff(last_day, RULES.target_day), -1), n_months
    )


def _matured_projections(data: DataFolder, last_day: date) -> DataFrame:
    scored = scored_users(data.revisions, data.users, data.coefficients)
    return projections.get_matured_projections(
        scored, data.payments, maturity_cutoff(last_day, RULES.target_day)
    )


def coefficient_backtest(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY, n_months: int = 5
) -> DataFrame:
    """Backtest each past month's coefficients against the actual revenue of its buyers."""
    data = DataFolder(spark, data_dir)
    return coefficients.backtest_by_month(
        data.users, data.payments, _matured_months(last_day, n_months)
    )


def tune_min_buyers(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_DAY,
    n_months: int = 5,
    thresholds: Sequence[int] = (1, 10, 30, 100, 300, 1000),
) -> DataFrame:
    """Backtest several reliability thresholds to choose the minimum buyers per segment."""
    data = DataFolder(spark, data_dir)
    months = _matured_months(last_day, n_months)
    return coefficients.backtest_by_threshold(
        data.users, data.payments, months, thresholds
    )


def tune_fallback_order(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY, n_months: int = 5
) -> DataFrame:
    """Backtest every permutation of the attributes to choose the segment fallback order."""
    data = DataFolder(spark, data_dir)
    months = _matured_months(last_day, n_months)
    return coefficients.backtest_by_attribute_order(data.users, data.payments, months)


def tune_cohort_length(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_DAY,
    n_months: int = 3,
    lengths: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Backtest several cohort lengths to trade off recency against sample size."""
    data = DataFolder(spark, data_dir)
    months = _matured_months(last_day, n_months)
    return coefficients.backtest_by_cohort_length(
        data.users, data.payments, months, lengths
    )


def segment_pool_backtest(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY, n_months: int = 5
) -> DataFrame:
    """Compare errors of learned pools and the fixed fallback order on past months' buyers."""
    data = DataFolder(spark, data_dir)
    return coefficients.backtest_by_pool(
        data.users, data.payments, _matured_months(last_day, n_months)
    )


def projection_backtest(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compare projections with actual revenue, separating model error from coefficient error."""
    return projections.decompose_error(
        _matured_projections(DataFolder(spark, data_dir), last_day)
    )


def forecast_lift_deciles(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Report actual revenue per projection decile to show how well projections rank users."""
    return projections.lift_deciles(
        _matured_projections(DataFolder(spark, data_dir), last_day)
    )


def forecast_accuracy_by_age(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_DAY,
    ages: Sequence[int] = (0, 1, 3, 7, 14, 30),
) -> DataFrame:
    """Measure one-month forecast accuracy on the given days after registration."""
    data = DataFolder(spark, data_dir)
    cutoff_date = maturity_cutoff(last_day, RULES.base_day)
    return projections.accuracy_by_age(
        data.users, data.payments, data.revisions, cutoff_date, ages
    )
