"""Named queries that run a job on working copies and return its output.

The tables in `data_dir` are never modified, so these act as dry runs. Working copies are stored
in the shared folder, or in `target_dir`, where a later run resumes from them. To run a job
against real tables, call it directly or use its CLI command.
"""

from collections.abc import Sequence
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import schemas
from cohortcast.frames import union_by_name, union_with_label
from cohortcast.functions.money import total
from cohortcast.functions.segments import priority
from cohortcast.jobs import incremental, merges, run_log, snapshots
from cohortcast.jobs.imports import FeedStore
from cohortcast.jobs.tables import (
    Outputs,
    overwrite_if_valid,
    scratch_table,
    seed_if_missing,
    working_copy,
)
from cohortcast.operators.changes import with_outcome
from cohortcast.operators.cohorts import filter_registered_users, with_registration
from cohortcast.operators.payments import counted_payments
from cohortcast.operators.scoring import score, with_updated_at
from cohortcast.periods import AS_OF, KPI_MONTH, month_ends
from cohortcast.rules import ATTRIBUTES, DEFAULT_LIMITS, Limits
from cohortcast.sinks.constraints import find_violations
from cohortcast.sinks.table import Table
from cohortcast.sources.folder import DataFolder
from cohortcast.workspace import checkpoint, create_scratch_folder

MID_JUNE = date(2026, 6, 17)
DAILY_RUNS = tuple(datetime(2026, 6, day, 12) for day in range(24, 28))
# One run before the feed began, then runs around an outage and a faulty model run in May 2026.
INCIDENT_RUNS = (
    datetime(2025, 12, 31, 12),
    datetime(2026, 5, 9, 12),
    datetime(2026, 5, 11, 0),
    datetime(2026, 5, 11, 12),
    datetime(2026, 5, 12, 12),
    datetime(2026, 5, 13, 12),
)


def _loaded(spark: SparkSession, data: DataFolder, feed: str) -> FeedStore:
    store = merges.feed_store(spark, create_scratch_folder(spark).path, feed)
    return store.load(data.delivered_lines(feed))


def _query_monthly_summary(
    spark: SparkSession, database: str, users: DataFrame
) -> DataFrame:
    """Summarize segments and published users by month, reading `database` via the catalog."""
    is_overall = priority(ATTRIBUTES) == 0
    segments = spark.table(f"{database}.coefficients").withColumn(
        "is_overall", is_overall
    )
    months = with_registration(users).select(
        "user_id", F.col("reg_month").alias("kpi_dt")
    )
    published = spark.table(f"{database}.user_forecast_3m").join(
        months, "user_id", "left"
    )
    return checkpoint(
        union_by_name([segments, published])
        .groupBy("kpi_dt")
        .agg(
            F.count("is_overall").alias("n_segments"),
            F.max(F.when(F.col("is_overall"), F.col("coeff_1m_to_3m"))).alias(
                "overall_coeff"
            ),
            F.count("user_id").alias("n_users"),
            total("forecast_3m_usd").alias("total_3m_usd"),
            F.max("updated_at").alias("newest_updated_at"),
        )
    )


def scheduled_refreshes(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = INCIDENT_RUNS
) -> DataFrame:
    """Run a series of hourly refreshes against a new target and return the run log."""
    data = DataFolder(spark, data_dir)
    target = scratch_table(spark, schemas.PROJECTION_TABLE)
    log = run_log.RunLog(spark, create_scratch_folder(spark).path)
    run_log.catch_up(
        data.revisions, data.users, data.coefficients, target, log, run_times
    )
    return log.runs.read().orderBy("run_at")


def incremental_refresh(
    spark: SparkSession, data_dir: str, last_run: datetime = datetime(2026, 6, 24)
) -> DataFrame:
    """Return the projections changed by processing only the revisions since `last_run`."""
    data = DataFolder(spark, data_dir)
    inputs = f"{data_dir}/forecast_1m.parquet", data.users, data.coefficients
    target = scratch_table(spark, schemas.SCORE_TABLE)
    latest_revisions = scratch_table(spark, incremental.LATEST_REVISION_TABLE)
    incremental.refresh_changed(*inputs, target, latest_revisions, until=last_run)
    return incremental.refresh_changed(*inputs, target, latest_revisions)


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision log compacted to each user's current forecast."""
    target = scratch_table(spark, schemas.CURRENT_REVISION_TABLE)
    snapshots.compact_revisions(DataFolder(spark, data_dir).revisions, target)
    return target.read()


def month_end_projections(
    spark: SparkSession, data_dir: str, last_month: date = KPI_MONTH, n_months: int = 6
) -> DataFrame:
    """Return every user's projection as of each of the last `n_months` month ends."""
    data = DataFolder(spark, data_dir)
    close_dates = month_ends(last_month, n_months)
    target = scratch_table(spark, snapshots.MONTH_END_SNAPSHOT_TABLE)
    snapshots.write_month_end_snapshots(
        data.revisions, data.users, data.coefficients, close_dates, target
    )
    return target.read()


def merge_imported_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered users and return all users with their `outcome`."""
    data = DataFolder(spark, data_dir)
    users = working_copy(data.users, schemas.USER_TABLE)
    changes = merges.merge_users(_loaded(spark, data, "users"), users)
    return with_outcome(users.read(), changes, ["user_id"])


def merge_imported_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered payments and return all counted payments with their `outcome`."""
    data = DataFolder(spark, data_dir)
    target = working_copy(counted_payments(data.payments), merges.COUNTED_TABLE)
    changes = merges.merge_payments(_loaded(spark, data, "payments"), target)
    return with_outcome(target.read().drop("pay_month"), changes, ["payment_id"])


def import_fit_and_score(
    spark: SparkSession, data_dir: str, kpi_dt: date = KPI_MONTH
) -> DataFrame:
    """Load the delivered users, payments and revisions and return the month's projections."""
    data = DataFolder(spark, data_dir)
    delivery = {feed: data.delivered_lines(feed) for feed in merges.FEEDS}
    inputs = data.users, data.payments, data.revisions
    return merges.project_delivery(
        *inputs, delivery, kpi_dt, create_scratch_folder(spark).path
    ).read()


def key_violations(
    spark: SparkSession,
    data_dir: str,
    key: Sequence[str] = ("user_id", "calc_dt"),
    required: Sequence[str] = ("forecast_1m_usd",),
) -> DataFrame:
    """Return the keys in the staged feed that violate the given key or not-null constraints."""
    spec = schemas.TableSpec(schemas.REVISIONS_SCHEMA, tuple(key), tuple(required))
    target = scratch_table(spark, spec)
    violations = overwrite_if_valid(
        DataFolder(spark, data_dir).staged_revisions, target
    )
    return violations.replace("null_forecast_1m_usd", "null_forecast", "violation")


def key_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the key and not-null constraint violations in each table."""
    data = DataFolder(spark, data_dir)
    tables = {
        "users": (data.users, schemas.USER_TABLE.key),
        "payments": (data.payments, ("payment_id",)),
        "coefficients": (data.coefficients, schemas.HISTORY_TABLE.key),
        "user_forecast_3m": (data.projections, schemas.PROJECTION_TABLE.key),
    }
    violations = union_by_name(
        find_violations(
            df, key, [name for name in df.columns if name not in key]
        ).select(F.lit(table_name).alias("table_name"), "violation", "n_rows")
        for table_name, (df, key) in tables.items()
    )
    return violations.groupBy("table_name", "violation").agg(
        F.count("*").alias("n_keys"), F.sum("n_rows").alias("n_rows")
    )


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that setup creates the missing history table and preserves existing projections."""
    published = working_copy(
        DataFolder(spark, data_dir).projections, schemas.PROJECTION_TABLE
    )
    outputs = Outputs(scratch_table(spark, schemas.HISTORY_TABLE), published)
    created = outputs.ensure()
    return union_by_name(
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.lit(created[name]).alias("created"),
            F.count("*").alias("n_rows"),
        )
        for name, table in outputs._asdict().items()
    )


def coefficient_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the coefficient partitions for the registration months of the live feed's users."""
    data = DataFolder(spark, data_dir)
    history = working_copy(data.coefficients, schemas.HISTORY_TABLE)
    feed_users = filter_registered_users(data.users).join(
        data.revisions.select("user_id").distinct(), "user_id"
    )
    return history.read(feed_users.agg(F.collect_set("reg_month")).first()[0])


def upsert_by_key(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the published projections after upserting the staged feed without quality checks."""
    data = DataFolder(spark, data_dir)
    target = working_copy(data.projections, schemas.PROJECTION_TABLE)
    target.upsert(
        with_updated_at(
            score(data.staged_revisions, data.users, data.coefficients), as_of
        )
    )
    return target.read()
