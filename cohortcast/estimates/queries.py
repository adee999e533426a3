"""Named queries that run the estimators on a directory of input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cohortcast.estimates import (
    horizons,
    margins,
    percentiles,
    ranges,
    robust,
    uncertainty,
)
from cohortcast.operators.cohorts import mature_cohort, filter_new_users
from cohortcast.operators.revenue import buyers_between, with_actuals
from cohortcast.operators.scoring import scored_users, filter_valid_scores
from cohortcast.periods import (
    KPI_MONTH,
    LAST_DAY,
    cohort_window,
    maturity_cutoff,
    trailing_months,
)
from cohortcast.plans.fitting import first_month_buyers
from cohortcast.reports.cohorts import daily_segment_revenue
from cohortcast.reports.projections import compute_revenue_pacing
from cohortcast.rules import RULES
from cohortcast.sources.folder import DataFolder


def coefficient_standard_errors(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Estimate each coefficient's standard error to help evaluate the minimum buyer threshold."""
    return uncertainty.standard_errors(first_month_buyers(spark, data_dir, kpi_dt))


def bootstrap_coefficient_intervals(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH, resamples: int = 500
) -> DataFrame:
    """Bootstrap a 90% confidence interval for each reliable coefficient by resampling buyers."""
    return uncertainty.bootstrap_intervals(
        first_month_buyers(spark, data_dir, kpi_dt), resamples
    )


def sampled_coefficient_preview(
    spark: SparkSession,
    data_dir: str,
    kpi_dt: date = KPI_MONTH,
    n_months: int = 8,
    fraction: float = 0.1,
) -> DataFrame:
    """Estimate each month's overall coefficient from a sample of users to preview a backfill."""
    data = DataFolder(spark, data_dir)
    months = trailing_months(kpi_dt, n_months)
    return uncertainty.sampled_growth(data.users, data.payments, months, fraction)


def approx_revenue_quantiles(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute median and upper percentiles of mature buyers' three-month revenue per segment."""
    data = DataFolder(spark, data_dir)
    cutoff_date = maturity_cutoff(last_day, RULES.target_day)
    return percentiles.revenue_percentiles(
        buyers_between(data.users, data.payments, None, cutoff_date)
    )


def projection_ranges(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_DAY,
    confidence: float = 0.8,
) -> DataFrame:
    """Compute a prediction interval for each open projection.

    The bounds are revenue to date plus percentiles of similar users' subsequent revenue.
    """
    data = DataFolder(spark, data_dir)
    inputs = data.revisions, data.users, data.coefficients
    open_projections = compute_revenue_pacing(
        filter_valid_scores(scored_users(*inputs)), data.payments, last_day
    )
    age_snapshots = ranges.build_age_snapshots(
        *inputs, data.payments, maturity_cutoff(last_day, RULES.target_day)
    )
    return ranges.with_prediction_intervals(
        open_projections.drop("remaining_usd", "is_ahead"), age_snapshots, confidence
    )


def buyer_influence(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Find the most influential buyer for each reliable coefficient."""
    return robust.find_most_influential_buyers(
        first_month_buyers(spark, data_dir, kpi_dt)
    )


def trimmed_coefficients(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH, keep_percent: int = 99
) -> DataFrame:
    """Compute coefficients that are robust to outliers by trimming each segment's top buyers."""
    return robust.trimmed(first_month_buyers(spark, data_dir, kpi_dt), keep_percent)


def shrunk_coefficients(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Shrink each coefficient toward its rollups so that sparse segments get a usable estimate."""
    return robust.shrink_coefficients(first_month_buyers(spark, data_dir, kpi_dt))


def raked_coefficient(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Compute the overall coefficient with the cohort reweighted to match the month's new users."""
    data = DataFolder(spark, data_dir)
    _, cohort_end = cohort_window(kpi_dt)
    cohort = with_actuals(mature_cohort(data.users, kpi_dt), data.payments, cohort_end)
    return margins.rake(cohort, filter_new_users(data.users, kpi_dt))


def growth_factor_model(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Model growth as a product of country, age and gender factors to cover unseen combinations."""
    return margins.growth_factors(first_month_buyers(spark, data_dir, kpi_dt))


def multi_horizon_coefficients(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2025, 10, 1),
    last_month: date = date(2025, 11, 1),
    base_days: Sequence[int] = (6, 30),
    target_days: Sequence[int] = (59, 89, 179),
) -> DataFrame:
    """Compute coefficients for multiple base and target horizons, from one week to six months."""
    data = DataFolder(spark, data_dir)
    cohort_bounds = first_month, last_month
    return horizons.horizon_pairs(
        data.users, data.payments, *cohort_bounds, base_days, target_days
    )


def growth_curve_extrapolation(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Extrapolate each reliable segment's three-month growth curve to one year."""
    data = DataFolder(spark, data_dir)
    fitted = horizons.extrapolate(
        daily_segment_revenue(data.users, data.payments, kpi_dt)
    )
    return fitted.withColumnRenamed("far_coeff", "coeff_1m_to_12m")
