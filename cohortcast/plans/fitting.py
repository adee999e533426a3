"""Fit growth coefficients from users and payments: the full pipeline, then each step in order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions import money, segments
from cohortcast.functions.times import in_horizon
from cohortcast.operators import coefficients, cohorts, cube, payments, revenue
from cohortcast.periods import KPI_MONTH, month_of, trailing_months
from cohortcast.rules import ATTRIBUTES, RULES
from cohortcast.schemas import COUNTED_PAYMENTS_SCHEMA
from cohortcast.sources.folder import DataFolder

COHORT_COLUMNS = ["user_id", *ATTRIBUTES, "reg_date"]


def fit_coefficients(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Fit each segment's growth coefficient for the month of `kpi_dt`, listing rollups first."""
    data = DataFolder(spark, data_dir)
    return coefficients.sort_for_report(
        coefficients.fit(data.users, data.payments, kpi_dt)
    )


def completed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment events whose status is exactly `completed`, including duplicates."""
    return payments.completed(DataFolder(spark, data_dir).payments).select(
        COUNTED_PAYMENTS_SCHEMA.names
    )


def dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate completed events by payment ID, keeping `created_at` for source lookups."""
    events = payments.completed(DataFolder(spark, data_dir).payments)
    return payments.deduplicate_by_payment_id(
        events, (*payments.DEDUP_ORDER, "created_at")
    )


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed, deduplicated payments used for all revenue metrics."""
    return payments.counted_payments(DataFolder(spark, data_dir).payments)


def cohort_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration month's user count and the date range of its training cohort."""
    start_months_ago, end_months_ago = RULES.cohort_months
    monthly_counts = (
        cohorts.filter_registered_users(DataFolder(spark, data_dir).users)
        .groupBy("reg_month")
        .count()
    )
    return monthly_counts.select(
        F.col("reg_month").alias("kpi_dt"),
        F.add_months("reg_month", -start_months_ago).alias("cohort_since"),
        F.add_months("reg_month", -end_months_ago).alias("cohort_before"),
        F.col("count").alias("users_served"),
    )


def mature_cohort(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Return the mature cohort used to fit coefficients for the month of `kpi_dt`."""
    return cohorts.mature_cohort(DataFolder(spark, data_dir).users, kpi_dt).select(
        COHORT_COLUMNS
    )


def bind_kpi_month(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH, n_months: int = 8
) -> DataFrame:
    """Map each user to the monthly fits that include them, over the last `n_months`."""
    users = cohorts.filter_registered_users(DataFolder(spark, data_dir).users)
    user_fit_months = cohorts.explode_fit_months(
        users, trailing_months(kpi_dt, n_months)
    )
    return user_fit_months.select("kpi_dt", "user_id", "reg_date")


def cohort_payments(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Return the mature cohort's clean payments with user attributes and account age in days."""
    cohort = mature_cohort(spark, data_dir, kpi_dt)
    events = DataFolder(spark, data_dir).payments
    return revenue.join_user_payments(cohort, payments.counted_payments(events), events)


def days_since_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by user and calendar day; `day_offset` is negative before registration."""
    users = cohorts.filter_registered_users(DataFolder(spark, data_dir).users)
    daily_payments = revenue.user_days(users, clean_payments(spark, data_dir))
    return daily_payments.select(
        "user_id", "pay_date", "day_offset", "n_payments", "amount"
    )


def payment_horizon_flags(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Flag whether each mature cohort payment falls in the one-month and three-month horizons."""
    return cohort_payments(spark, data_dir, kpi_dt).select(
        "payment_id",
        "day_offset",
        in_horizon(RULES.base_day).alias("in_1m"),
        in_horizon(RULES.target_day).alias("in_3m"),
    )


def user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paying user's first-month and three-month revenue to date (null if none)."""
    users = cohorts.filter_registered_users(DataFolder(spark, data_dir).users).select(
        COHORT_COLUMNS
    )
    return revenue.aggregate_per_user(
        users, clean_payments(spark, data_dir), revenue.horizons()
    )


def cohort_user_revenue(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Compute `rev_1m`, `rev_3m` and `is_buyer` for each paying user in the mature cohort."""
    cohort = mature_cohort(spark, data_dir, kpi_dt)
    payers = revenue.aggregate_per_user(
        cohort, clean_payments(spark, data_dir), revenue.horizons()
    )
    return payers.withColumn("is_buyer", revenue.is_buyer())


def first_month_buyers(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Return mature cohort users with first-month revenue; the fit uses only these users."""
    data = DataFolder(spark, data_dir)
    buyers = revenue.cohort_buyers(data.users, data.payments, [month_of(kpi_dt)])
    return buyers.select(*COHORT_COLUMNS, "rev_1m", "rev_3m")


def rollup_labels(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Return one row per buyer and matching segment; an empty label is a wildcard."""
    buyers = first_month_buyers(spark, data_dir, kpi_dt)
    return cube.explode_segments(buyers).select("user_id", *ATTRIBUTES)


def segment_cube(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Count the buyers in each segment."""
    totals = coefficients.segment_totals(first_month_buyers(spark, data_dir, kpi_dt))
    return totals.select(*ATTRIBUTES, "buyers")


def growth_coefficient(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Return each segment's growth coefficient and the two revenue totals used to compute it."""
    totals = coefficients.segment_totals(first_month_buyers(spark, data_dir, kpi_dt))
    return totals.select(
        *ATTRIBUTES,
        money.or_zero("rev_1m").alias("rev_1m"),
        money.or_zero("rev_3m").alias("rev_3m"),
        money.growth_coefficient().alias("coeff_1m_to_3m"),
    )


def reliable_segments(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Fit coefficients and return the segments with enough buyers to be used for scoring."""
    data = DataFolder(spark, data_dir)
    return coefficients.filter_reliable_segments(
        coefficients.fit(data.users, data.payments, kpi_dt)
    )


def segment_scores(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Compute each fitted segment's specificity, priority and fallback level."""
    prioritized = segment_cube(spark, data_dir, kpi_dt).withColumn(
        "priority", segments.priority()
    )
    return prioritized.withColumns(
        {
            "specificity": segments.specificity(),
            "fallback_level": segments.fallback_level(F.col("priority")),
        }
    )


def ordered_coefficients(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH, n_months: int = 8
) -> DataFrame:
    """Refit the last `n_months` and sort by month, with rollups before their child segments."""
    data = DataFolder(spark, data_dir)
    monthly_coefficients = coefficients.fit(
        data.users, data.payments, trailing_months(kpi_dt, n_months)
    )
    return coefficients.sort_for_report(monthly_coefficients)
