"""Named report queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast.operators.scoring import score_at_closes, scored_users
from cohortcast.periods import (
    AS_OF,
    KPI_MONTH,
    LAST_DAY,
    maturity_cutoff,
    month_ends,
    trailing_months,
)
from cohortcast.reports import cohorts, outlook, projections, trends
from cohortcast.rules import RULES
from cohortcast.sources.folder import DataFolder

TRAILING_YEAR_START = trailing_months(KPI_MONTH, 12)[0]


def _score_users(data: DataFolder) -> DataFrame:
    return scored_users(data.revisions, data.users, data.coefficients)


def growth_curve(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Return each reliable segment's cumulative daily revenue growth towards its coefficient."""
    data = DataFolder(spark, data_dir)
    return cohorts.growth_curves(data.users, data.payments, kpi_dt)


def cohort_revenue_triangle(
    spark: SparkSession,
    data_dir: str,
    first_month: date = TRAILING_YEAR_START,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return payer counts and revenue by registration month and calendar month."""
    data = DataFolder(spark, data_dir)
    return cohorts.revenue_triangle(data.users, data.payments, first_month, last_day)


def buyer_conversion(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Count first-month buyers and late converters by mature cohort month and country."""
    data = DataFolder(spark, data_dir)
    return cohorts.conversion(
        data.users, data.payments, maturity_cutoff(last_day, RULES.target_day)
    )


def first_payment_survival(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Return time to first payment by age group, to evaluate the first-month buyer rule."""
    data = DataFolder(spark, data_dir)
    return cohorts.time_to_first_payment(data.users, data.payments, last_day)


def approx_active_payers(
    spark: SparkSession,
    data_dir: str,
    first_day: date = TRAILING_YEAR_START,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Estimate distinct payers over a trailing 31-day window, by day and country."""
    data = DataFolder(spark, data_dir)
    active_payers_df = cohorts.active_payers(
        data.users, data.payments, first_day, last_day
    )
    return active_payers_df.withColumnRenamed("payers", "approx_payers")


def rolling_coefficients(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 11, 1),
    last_day: date = AS_OF.date(),
) -> DataFrame:
    """Return each country's daily rolling coefficient between the monthly fits."""
    data = DataFolder(spark, data_dir)
    return trends.fit_rolling_coefficients(
        data.users, data.payments, first_day, last_day
    )


def coefficient_change_attribution(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH, n_months: int = 7
) -> DataFrame:
    """Decompose each month's change in overall growth into mix and rate effects by country."""
    data = DataFolder(spark, data_dir)
    return trends.change_attribution(
        data.users, data.payments, trailing_months(kpi_dt, n_months)
    )


def segment_mix_shift(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH, n_months: int = 7
) -> DataFrame:
    """Compare the segment mix of each month's scored users with that of the fit cohort."""
    return trends.mix_shift(
        DataFolder(spark, data_dir).users, trailing_months(kpi_dt, n_months)
    )


def projected_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate projected revenue by registration month and segment, with all rollups."""
    return projections.revenue_cube(_score_users(DataFolder(spark, data_dir)))


def top_projected_users(
    spark: SparkSession, data_dir: str, n_users: int = 20
) -> DataFrame:
    """Return the users with the highest projections in each registration month and country."""
    return projections.top_users(_score_users(DataFolder(spark, data_dir)), n_users)


def fallback_level_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per fallback level to identify sparse or unseen segments."""
    data = DataFolder(spark, data_dir)
    return projections.fallback_usage(data.users, data.coefficients)


def coefficient_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly changes in the applied coefficients, with the affected users and revenue."""
    data = DataFolder(spark, data_dir)
    return projections.compute_coefficient_drift(_score_users(data), data.coefficients)


def projection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's projection history with validity intervals."""
    data = DataFolder(spark, data_dir)
    return projections.history(data.revisions, data.users, data.coefficients)


def projection_bridge(
    spark: SparkSession, data_dir: str, last_month: date = KPI_MONTH, n_months: int = 6
) -> DataFrame:
    """Split changes in the month-end projected total into new users, increases and decreases."""
    data = DataFolder(spark, data_dir)
    inputs = data.revisions, data.users, data.coefficients
    return projections.build_projection_bridge(
        score_at_closes(*inputs, month_ends(last_month, n_months))
    )


def revenue_pacing(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compare revenue to date with the projection for users still in their first three months."""
    data = DataFolder(spark, data_dir)
    return projections.compute_revenue_pacing(
        _score_users(data), data.payments, last_day
    )


def revenue_phasing(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Allocate remaining projected revenue to the calendar months in which it is expected."""
    data = DataFolder(spark, data_dir)
    pacing_df = projections.compute_revenue_pacing(
        _score_users(data), data.payments, last_day
    )
    return outlook.phase_remaining_revenue(
        pacing_df, data.users, data.payments, last_day
    )


def growth_nowcast(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Estimate each monthly buyer cohort's final coefficient before it is mature enough to fit."""
    data = DataFolder(spark, data_dir)
    return outlook.nowcast(data.users, data.payments, last_day)


def compare_forecast_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate and production models by coverage and projected revenue."""
    data = DataFolder(spark, data_dir)
    feeds = data.revisions, data.staged_revisions
    return projections.compare_feeds(*feeds, data.users, data.coefficients)


def refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the refresh to show how the upsert would change each user's published row."""
    data = DataFolder(spark, data_dir)
    return projections.preview_upsert(_score_users(data), data.projections)
