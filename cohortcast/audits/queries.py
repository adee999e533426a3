"""Named queries that run the audits against the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.audits import feeds, fit, payments, tables
from cohortcast.operators import coefficients
from cohortcast.periods import AS_OF, KPI_MONTH, month_of
from cohortcast.sources.folder import DataFolder


def reconcile_coefficients(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Compare refitted and stored coefficients per segment for finance sign-off."""
    data = DataFolder(spark, data_dir)
    stored = data.coefficients.where(F.col("kpi_dt") == month_of(kpi_dt))
    return fit.reconcile(coefficients.fit(data.users, data.payments, kpi_dt), stored)


def payment_exclusion_waterfall(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Summarize the raw payment rows included in or excluded from a month's fit, by reason."""
    data = DataFolder(spark, data_dir)
    return fit.exclusion_waterfall(data.users, data.payments, kpi_dt)


def fit_rule_impact(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Measure the impact of each cleaning rule on the all-users coefficient."""
    data = DataFolder(spark, data_dir)
    return fit.rule_impact(data.users, data.payments, kpi_dt)


def refund_adjusted_coefficients(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Compute the coefficients with and without payments that were later refunded."""
    data = DataFolder(spark, data_dir)
    return fit.refund_impact(data.users, data.payments, kpi_dt)


def duplicate_payment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate payment ids and report how much they would overstate revenue."""
    return payments.find_duplicate_payment_ids(DataFolder(spark, data_dir).payments)


def double_charge_suspects(
    spark: SparkSession, data_dir: str, gap_seconds: int = 60
) -> DataFrame:
    """Find users charged the same amount again within `gap_seconds` under a new payment id."""
    return payments.find_double_charges(
        DataFolder(spark, data_dir).payments, gap_seconds
    )


def payments_before_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who paid before registering and the revenue this excludes from all horizons."""
    data = DataFolder(spark, data_dir)
    return payments.find_pre_registration_payers(data.users, data.payments)


def gate_replay(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = datetime(2026, 1, 1, 1),
    last_run: datetime = AS_OF,
) -> DataFrame:
    """Replay the live feed's hourly quality checks to show when and why they would have failed."""
    return feeds.replay_feed_checks(
        DataFolder(spark, data_dir).revisions, first_run, last_run
    )


def feed_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find outages in the live and staged feeds and flag those exceeding the freshness limit."""
    data = DataFolder(spark, data_dir)
    return feeds.find_feed_outages(
        {"live": data.revisions, "staged": data.staged_revisions}, as_of
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyers and revenue missing from the live feed, and users with outdated forecasts."""
    data = DataFolder(spark, data_dir)
    return feeds.coverage(data.revisions, data.users, data.payments)


def revision_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions that pass the range checks but more than double or halve a forecast."""
    return feeds.find_forecast_jumps(DataFolder(spark, data_dir).revisions)


def unknown_user_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan user ids across all tables and suggest likely matching accounts."""
    data = DataFolder(spark, data_dir)
    referencing_tables = {
        "n_payments": data.payments,
        "n_revisions": data.revisions,
        "n_staged": data.staged_revisions,
        "n_published": data.projections,
    }
    return tables.find_orphan_user_ids(data.users, referencing_tables)


def published_forecast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published projections that are orphaned, outdated or miscalculated."""
    data = DataFolder(spark, data_dir)
    return tables.audit_projections(data.projections, data.users, data.revisions)


def approx_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, blank and approximate distinct counts for each column of the three inputs."""
    data = DataFolder(spark, data_dir)
    inputs = {
        "users": data.users,
        "payments": data.payments,
        "forecast_1m": data.revisions,
    }
    return tables.profile(inputs)
