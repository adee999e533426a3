"""Data quality checks for the candidate model's feed: the full report, then individual checks.

Individual checks also return passing results, as rows where `n_bad` is 0.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.times import hours_between, timestamp_ntz_literal
from cohortcast.operators import quality
from cohortcast.operators.revisions import current_revisions, build_scoring_batch
from cohortcast.periods import AS_OF
from cohortcast.rules import DEFAULT_LIMITS, Limits
from cohortcast.sources.folder import DataFolder
from cohortcast.workspace import checkpoint


def quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    max_usd: float = DEFAULT_LIMITS.max_usd,
    stale_hours: float = DEFAULT_LIMITS.stale_hours,
    min_rows: int = DEFAULT_LIMITS.min_rows,
) -> DataFrame:
    """Return the batch's failed checks, with failure counts and sample users."""
    batch = checkpoint(validation_batch(spark, data_dir))
    limits = Limits(max_usd, stale_hours, min_rows)
    return quality.failures(
        batch, DataFolder(spark, data_dir).coefficients, as_of, limits
    )


def validation_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current staged revisions to user attributes for validation, keeping unmatched rows."""
    data = DataFolder(spark, data_dir)
    return build_scoring_batch(data.staged_revisions, data.users)


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch's row count and latest revision timestamp."""
    return quality.summarize_batch(
        quality.summarize_batch_months(validation_batch(spark, data_dir))
    )


def batch_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration months that the batch needs coefficients for, oldest first."""
    months = quality.summarize_batch_months(validation_batch(spark, data_dir))
    return months.where(F.isnotnull("reg_month")).orderBy("reg_month")


def coefficient_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registration months can be scored and how many users need a backfill."""
    stored_coefficients = DataFolder(spark, data_dir).coefficients
    return quality.month_coverage(
        validation_batch(spark, data_dir), stored_coefficients
    )


def age_hours(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute the age in hours of each user's current revision."""
    latest_revisions = current_revisions(DataFolder(spark, data_dir).staged_revisions)
    age = hours_between(F.col("calc_dt"), timestamp_ntz_literal(as_of))
    return latest_revisions.select("user_id", "calc_dt", age.alias("age_hours"))


def offender_sample(
    spark: SparkSession, data_dir: str, sample_size: int = quality.SAMPLE_SIZE
) -> DataFrame:
    """Return the lowest `sample_size` failing user IDs for each row-level check."""
    return quality.sample_failing_users(
        validation_batch(spark, data_dir), quality.build_row_checks(), sample_size
    )


def _run_check(
    spark: SparkSession,
    data_dir: str,
    check_name: str,
    as_of: datetime = AS_OF,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    stored_coefficients = DataFolder(spark, data_dir).coefficients
    return quality.run_check(
        check_name,
        validation_batch(spark, data_dir),
        stored_coefficients,
        as_of,
        limits,
    )


def check_batch_size(
    spark: SparkSession, data_dir: str, min_rows: int = DEFAULT_LIMITS.min_rows
) -> DataFrame:
    """Check that the batch has at least `min_rows` users."""
    return _run_check(spark, data_dir, "batch_size", limits=Limits(min_rows=min_rows))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for missing values in each field required for scoring."""
    return _run_check(spark, data_dir, "required_fields")


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for users in the feed with no matching account or no registration timestamp."""
    return _run_check(spark, data_dir, "orphans")


def check_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for users whose current forecast is negative."""
    return _run_check(spark, data_dir, "negative")


def check_ceiling(
    spark: SparkSession, data_dir: str, max_usd: float = DEFAULT_LIMITS.max_usd
) -> DataFrame:
    """Check for users whose current forecast is NaN or exceeds `max_usd`."""
    return _run_check(spark, data_dir, "ceiling", limits=Limits(max_usd=max_usd))


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    stale_hours: float = DEFAULT_LIMITS.stale_hours,
) -> DataFrame:
    """Check that the batch's latest revision is at most `stale_hours` old."""
    return _run_check(
        spark, data_dir, "freshness", as_of, Limits(stale_hours=stale_hours)
    )


def check_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each registration month in the batch has fitted coefficients."""
    return _run_check(spark, data_dir, "month_coverage")


def check_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fitted month in the batch has a reliable all-users fallback segment."""
    return _run_check(spark, data_dir, "fallback")
