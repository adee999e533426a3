"""CLI commands for the pipeline jobs, with inputs and outputs specified as directories.

`data_dir` contains the input tables and `tables_dir` contains everything the jobs persist. An
omitted month or run time defaults to now. Every command is safe to rerun after an interruption.
With `keep_versions`, a command cleans up older projection versions, but only those it wrote itself.
"""

import os
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from cohortcast import schemas
from cohortcast.files import FileSystemClient
from cohortcast.jobs import (
    database,
    hourly,
    incremental,
    merges,
    monthly,
    run_log,
    snapshots,
)
from cohortcast.jobs.tables import Outputs, seed_if_missing
from cohortcast.operators.payments import counted_payments
from cohortcast.periods import month_range, now
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.sinks.table import Table
from cohortcast.sinks.versions import VersionStore
from cohortcast.sources.csv_files import read_lines, read_lines_stream
from cohortcast.sources.database import Database
from cohortcast.sources.folder import DataFolder, read_table
from cohortcast.sources.streams import watch_table
from cohortcast.streaming.imports import FileImport
from cohortcast.streaming.monitors import FeedHealth, ForecastOverruns
from cohortcast.streaming.refresh import ProjectionRefresh
from cohortcast.streaming.revenue import (
    AccountRevenue,
    DailyCohortRevenue,
    LiveCoefficients,
)

Feed = Literal["users", "payments", "forecast_1m"]
# Raw payment events in `data_dir`, or the counted payments that `merge` maintains in `tables_dir`.
PaymentSource = Literal["events", "counted"]

# Maps each JDBC connection property to the environment variable that supplies it.
CREDENTIAL_ENV_VARS = {
    "user": "COHORTCAST_DB_USER",
    "password": "COHORTCAST_DB_PASSWORD",
}


def _counted_table(spark: SparkSession, tables_dir: str) -> Table:
    return Table(spark, f"{tables_dir}/counted_payments", merges.COUNTED_TABLE)


def _user_table(spark: SparkSession, tables_dir: str) -> Table:
    return Table(spark, f"{tables_dir}/users.parquet", schemas.USER_TABLE)


def _read_users(spark: SparkSession, data_dir: str, tables_dir: str) -> DataFrame:
    """Read the users table maintained by `merge`, if any, plus users found only in `data_dir`."""
    source_users = DataFolder(spark, data_dir).users
    user_table = _user_table(spark, tables_dir)
    if not user_table.exists():
        return source_users
    return source_users.join(user_table.read(), "user_id", "left_anti").unionByName(
        user_table.read()
    )


def _read_revisions(spark: SparkSession, data_dir: str, tables_dir: str) -> DataFrame:
    """Read the revision log in `data_dir` together with the revisions ingested by `load`."""
    source_revisions = DataFolder(spark, data_dir).revisions
    return merges.with_loaded_revisions(source_revisions, f"{tables_dir}/deliveries")


def _read_fitting_inputs(
    spark: SparkSession, data_dir: str, tables_dir: str, payments: PaymentSource
) -> tuple[DataFrame, ...]:
    """Read the users, and the payments from the selected source."""
    users = _read_users(spark, data_dir, tables_dir)
    counted_table = _counted_table(spark, tables_dir)
    if payments == "events":
        return users, DataFolder(spark, data_dir).payments
    if not counted_table.exists():
        raise FileNotFoundError(
            f"{counted_table.path} does not exist; merge the payments feed first"
        )
    return users, counted_table.read()


def _read_scoring_inputs(
    spark: SparkSession, data_dir: str, tables_dir: str
) -> tuple[DataFrame, ...]:
    """Read the revisions, users and stored coefficient history."""
    read_args = spark, data_dir, tables_dir
    return (
        _read_revisions(*read_args),
        _read_users(*read_args),
        Outputs.under(spark, tables_dir).history.read(),
    )


def _read_payment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_table(spark, f"{data_dir}/payments.parquet", schemas.PAYMENTS_SCHEMA)


def _read_revision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_table(
        spark, f"{data_dir}/forecast_1m.parquet", schemas.REVISIONS_SCHEMA
    )


def setup(spark: SparkSession, tables_dir: str, seed_dir: str | None = None) -> None:
    """Create any missing output tables, either empty or seeded from `seed_dir`."""
    outputs = Outputs.under(spark, tables_dir)
    if seed_dir:
        seed_data = DataFolder(spark, seed_dir)
        seed_if_missing(outputs.history, seed_data.coefficients)
        seed_if_missing(outputs.projections, seed_data.projections)
    outputs.ensure()


def serve(spark: SparkSession, tables_dir: str, database: str = "default") -> None:
    """Register both output tables as SQL views that are updated on every subsequent write."""
    Outputs.under(spark, tables_dir).serve_in(database)


def publish(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    kpi_dt: date | None = None,
    payments: PaymentSource = "events",
    rules: Rules = RULES,
) -> None:
    """Run the monthly job: fit the `kpi_dt` month and overwrite it in the coefficient history."""
    history = Outputs.under(spark, tables_dir).history
    inputs = _read_fitting_inputs(spark, data_dir, tables_dir, payments)
    monthly.publish_month(*inputs, kpi_dt or now(), history, rules)


def backfill(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    first_month: date,
    last_month: date,
    payments: PaymentSource = "events",
    rules: Rules = RULES,
) -> None:
    """Rebuild the coefficient history for a range of months."""
    history = Outputs.under(spark, tables_dir).history
    inputs = _read_fitting_inputs(spark, data_dir, tables_dir, payments)
    monthly.backfill(*inputs, first_month, last_month, history, rules)


def restate(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    first_month: date,
    last_month: date,
    payments: PaymentSource = "events",
    rules: Rules = RULES,
) -> DataFrame:
    """Refit a month range, overwrite months changed by late payments, and return the changes."""
    history = Outputs.under(spark, tables_dir).history
    inputs = _read_fitting_inputs(spark, data_dir, tables_dir, payments)
    return monthly.restate(*inputs, first_month, last_month, history, rules)


def refresh(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    run_at: datetime | None = None,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> str:
    """Run the hourly job: validate, score and upsert the batch. Raise if validation fails."""
    run_at = run_at or now()
    target = Outputs.under(spark, tables_dir).projections
    inputs = _read_scoring_inputs(spark, data_dir, tables_dir)
    validation_result = hourly.refresh(*inputs, target, run_at, limits, rules)
    run_log.RunLog(spark, f"{tables_dir}/run_log").record(
        run_at, validation_result, target
    )
    return f"published {validation_result.require_pass()} users"


def refresh_delivered(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    tables_dir: str,
    run_at: datetime | None = None,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> str:
    """Load the CSV files in `files_dir/<feed>`, merge the users, and run the hourly job."""
    data, (history, target) = DataFolder(spark, data_dir), Outputs.under(
        spark, tables_dir
    )
    feeds = merges.FEEDS.keys() & FileSystemClient(spark, files_dir).names_descending(
        files_dir
    )
    if not feeds:
        raise FileNotFoundError(
            f"{files_dir} has a folder for none of {list(merges.FEEDS)}"
        )
    lines_by_feed = {feed: read_lines(spark, f"{files_dir}/{feed}") for feed in feeds}
    user_table = _user_table(spark, tables_dir)
    user_table.upsert(data.users.join(user_table.read(), "user_id", "left_anti"))
    sinks = (
        target,
        run_log.RunLog(spark, f"{tables_dir}/run_log"),
        f"{tables_dir}/deliveries",
    )
    validation_result = merges.refresh_delivery(
        lines_by_feed,
        data.revisions,
        user_table,
        history.read(),
        *sinks,
        run_at or now(),
        limits,
        rules,
    )
    return f"published {validation_result.require_pass()} users"


def catch_up(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    run_times: Sequence[datetime],
    keep_versions: int | None = None,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Replay missed hourly runs using the revisions as of each run time, and return the run log."""
    target = Outputs.under(spark, tables_dir, keep_versions).projections
    log = run_log.RunLog(spark, f"{tables_dir}/run_log")
    inputs = _read_scoring_inputs(spark, data_dir, tables_dir)
    run_log.catch_up(*inputs, target, log, run_times, limits, rules)
    return log.runs.read().orderBy("run_at", ascending=False)


def refresh_sound(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    run_at: datetime | None = None,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Publish the valid users from a partially invalid batch and return the quarantined users."""
    target = Outputs.under(spark, tables_dir).projections
    quarantine_table = Table(
        spark, f"{tables_dir}/quarantined_users", hourly.QUARANTINE_TABLE
    )
    inputs = _read_scoring_inputs(spark, data_dir, tables_dir)
    hourly.refresh_sound_users(
        *inputs, target, quarantine_table, run_at or now(), limits, rules
    )
    return quarantine_table.read()


def refresh_changed(
    spark: SparkSession, data_dir: str, tables_dir: str, rules: Rules = RULES
) -> DataFrame:
    """Incrementally update the `scores` table and return the changes.

    Only new log files and loads are processed. The quality gate is not applied.
    """
    _, users, history = _read_scoring_inputs(spark, data_dir, tables_dir)
    target = Table(spark, f"{tables_dir}/scores", schemas.SCORE_TABLE)
    latest_revisions = Table(
        spark, f"{tables_dir}/scored_revisions", incremental.LATEST_REVISION_TABLE
    )
    log_path = f"{data_dir}/forecast_1m.parquet"
    store = merges.feed_store(spark, f"{tables_dir}/deliveries", "forecast_1m")
    return incremental.refresh_changed(
        log_path, users, history, target, latest_revisions, rules=rules, delivered=store
    )


def close(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    days: Sequence[date],
    rules: Rules = RULES,
) -> None:
    """Write an end-of-day snapshot of the projections to the `closes` table for each of `days`."""
    target = Table(spark, f"{tables_dir}/closes", snapshots.MONTH_END_SNAPSHOT_TABLE)
    snapshots.write_month_end_snapshots(
        *_read_scoring_inputs(spark, data_dir, tables_dir), days, target, rules
    )


def compact(spark: SparkSession, data_dir: str, tables_dir: str) -> None:
    """Write each user's current revision to the `current_revisions` table."""
    target = Table(
        spark, f"{tables_dir}/current_revisions", schemas.CURRENT_REVISION_TABLE
    )
    snapshots.compact_revisions(_read_revisions(spark, data_dir, tables_dir), target)


def load(spark: SparkSession, feed: Feed, files_dir: str, tables_dir: str) -> DataFrame:
    """Load a feed's new CSV files, quarantine malformed lines, and return the file ingestion log.

    Reloading an unchanged file is a no-op. A modified file replaces its previously loaded rows,
    except in the payments feed, where it is rejected. Loaded revisions are included in every
    subsequent refresh. Every file in `files_dir` is read, so use `stream-load` for a directory
    that keeps growing.
    """
    store = merges.feed_store(spark, f"{tables_dir}/deliveries", feed)
    return store.load(read_lines(spark, files_dir)).files()


def merge(
    spark: SparkSession,
    feed: Literal["users", "payments"],
    data_dir: str,
    tables_dir: str,
    rules: Rules = RULES,
) -> DataFrame:
    """Merge loaded records into the users or counted payments table and return the changes.

    The first merge seeds the target table from the corresponding input table in `data_dir`.
    """
    data = DataFolder(spark, data_dir)
    store = merges.feed_store(spark, f"{tables_dir}/deliveries", feed)
    if feed == "users":
        user_table = seed_if_missing(_user_table(spark, tables_dir), data.users)
        return merges.merge_users(store, user_table).drop("old")
    counted_table = seed_if_missing(
        _counted_table(spark, tables_dir), counted_payments(data.payments, rules)
    )
    return merges.merge_payments(store, counted_table, rules).drop("old")


def deliver(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    tables_dir: str,
    kpi_dt: date | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Load the CSV files in `files_dir/<feed>` for all feeds, refit a month and score its users."""
    data = DataFolder(spark, data_dir)
    inputs = data.users, data.payments, data.revisions
    lines_by_feed = {
        feed: read_lines(spark, f"{files_dir}/{feed}") for feed in merges.FEEDS
    }
    deliveries_dir = f"{tables_dir}/deliveries"
    return merges.project_delivery(
        *inputs, lines_by_feed, kpi_dt or now(), deliveries_dir, rules
    ).read()


def sync(
    spark: SparkSession,
    url: str,
    kpi_dt: date | None = None,
    run_at: datetime | None = None,
    connections: int = 8,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> str:
    """Run the hourly job against a JDBC database. If `kpi_dt` is set, refit that month first."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    source = Database(spark, url, credentials, connections)
    validation_result = database.sync(source, kpi_dt, run_at or now(), limits, rules)
    return f"published {validation_result.require_pass()} users"


def show(spark: SparkSession, table_dir: str) -> DataFrame:
    """Show or export any stored table, such as the projections, a quarantine or the run log."""
    return read_table(spark, table_dir)


def superseded(spark: SparkSession, table_dir: str, keep_versions: int = 1) -> str:
    """List the files and directories no longer referenced by a table's latest versions."""
    return "\n".join(VersionStore(spark, table_dir).superseded(keep_versions))


def stream_refresh(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    every: str | None = None,
    keep_versions: int | None = None,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> None:
    """Refresh the projections as revision files arrive, subject to the quality gate."""
    history, target = Outputs.under(spark, tables_dir, keep_versions)
    job = ProjectionRefresh(
        partial(_read_users, spark, data_dir, tables_dir),
        history.read,
        target,
        f"{tables_dir}/streams/refresh",
        limits=limits,
        rules=rules,
    )
    job.start(_read_revision_stream(spark, data_dir), every).awaitTermination()


def stream_coefficients(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    first_month: date,
    last_month: date,
    every: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Refit a range of months, including provisional ones, as payment files arrive."""
    read_users = partial(_read_users, spark, data_dir, tables_dir)
    months = month_range(first_month, last_month)
    job = LiveCoefficients(
        read_users, months, f"{tables_dir}/streams/coefficients", rules
    )
    job.start(_read_payment_stream(spark, data_dir), every).awaitTermination()
    return job.history.read()


def stream_revenue(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    every: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Update daily revenue per registration month as payment files arrive."""
    read_users = partial(_read_users, spark, data_dir, tables_dir)
    job = DailyCohortRevenue(read_users, f"{tables_dir}/streams/revenue", rules)
    job.start(_read_payment_stream(spark, data_dir), every).awaitTermination()
    return job.daily.read()


def stream_accounts(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    every: str | None = None,
    rules: Rules = RULES,
) -> DataFrame:
    """Update each payer's revenue as payment and account files arrive, in any order."""
    job = AccountRevenue(spark, f"{tables_dir}/streams/accounts", rules)
    accounts = watch_table(spark, f"{data_dir}/users.parquet", schemas.USERS_SCHEMA)
    job.start(
        job.events(_read_payment_stream(spark, data_dir), accounts), every
    ).awaitTermination()
    return job.revenue.read()


def stream_health(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    every: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count the forecast feed's data quality issues per hour as revision files arrive."""
    read_users = partial(_read_users, spark, data_dir, tables_dir)
    job = FeedHealth(read_users, f"{tables_dir}/streams/health", limits)
    job.start(_read_revision_stream(spark, data_dir), every).awaitTermination()
    return job.hourly()


def stream_overruns(
    spark: SparkSession,
    data_dir: str,
    tables_dir: str,
    every: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Flag users whose revenue exceeds their forecast as payment and revision files arrive."""
    read_users = partial(_read_users, spark, data_dir, tables_dir)
    job = ForecastOverruns(read_users, f"{tables_dir}/streams/overruns", limits, rules)
    events = job.events(
        _read_payment_stream(spark, data_dir), _read_revision_stream(spark, data_dir)
    )
    job.start(events, every).awaitTermination()
    return job.flags.read()


def stream_load(
    spark: SparkSession,
    feed: Feed,
    files_dir: str,
    tables_dir: str,
    every: str | None = None,
) -> DataFrame:
    """Ingest a feed's CSV files as they arrive, processing each exactly once."""
    store = merges.feed_store(spark, f"{tables_dir}/streams/deliveries", feed)
    FileImport(store).start(
        read_lines_stream(spark, files_dir), every
    ).awaitTermination()
    return store.files()
