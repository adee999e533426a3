"""Merge loaded CSV deliveries into the users and payments tables."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast import schemas
from cohortcast.frames import union_by_name
from cohortcast.functions.times import month_start
from cohortcast.jobs import hourly
from cohortcast.jobs.alerts import Run
from cohortcast.jobs.imports import FeedStore
from cohortcast.jobs.run_log import RunLog
from cohortcast.operators.changes import detect_changes
from cohortcast.operators.joins import join_null_safe
from cohortcast.operators.payments import DEDUP_ORDER, counted_payments, payment_rank
from cohortcast.operators.quality import ValidationResult
from cohortcast.operators.scoring import fit_and_score_month
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.sinks.table import Table
from cohortcast.sinks.target import Target
from cohortcast.workspace import checkpoint, frozen

COUNTED_TABLE = schemas.TableSpec(
    schemas.extend_schema(schemas.COUNTED_PAYMENTS_SCHEMA, pay_month=schemas.DATE),
    defaults={"pay_month": "trunc(pay_date, 'month')"},
    partition_by="pay_month",
)
# Each feed's schema, required column, and whether a loaded file can be replaced. Payment files
# cannot, because a merged payment that has overwritten another cannot be rolled back.
FEEDS = {
    "users": (schemas.USERS_SCHEMA, "user_id", True),
    "payments": (schemas.PAYMENTS_SCHEMA, None, False),
    "forecast_1m": (schemas.REVISIONS_SCHEMA, None, True),
}
PAYMENT_KEY = ["payment_id"]
PROFILE_COLUMNS = [name for name in schemas.USERS_SCHEMA.names if name != "user_id"]


def feed_store(spark: SparkSession, folder: str, feed: str) -> FeedStore:
    """Return the store under `folder` for one of `FEEDS`."""
    return FeedStore(spark, f"{folder}/{feed}", *FEEDS[feed])


def get_latest_delivered_users(accepted: DataFrame) -> DataFrame:
    """Return the latest delivered record for each user."""
    latest = F.max(F.struct("load_no", "line_id", *PROFILE_COLUMNS)).alias("last")
    profile_columns = [f"last.{name}" for name in PROFILE_COLUMNS]
    return accepted.groupBy("user_id").agg(latest).select("user_id", *profile_columns)


def merge_users(store: FeedStore, users: Table) -> DataFrame:
    """Upsert the users loaded since the last merge. Returns the changes with their `outcome`."""
    with Run("user_merge").step("upsert"):
        accepted, progress = store.unmerged(users)
        delivered = get_latest_delivered_users(accepted)
        changes = checkpoint(
            detect_changes(delivered, users.read(), ["user_id"], PROFILE_COLUMNS)
        )
        users.upsert(changes, progress)
    return changes


def _get_payment_upserts(delivered: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `detect_changes` rows for payments that are new or outrank the existing row."""
    matched = join_null_safe(
        existing.drop("pay_month"), delivered, PAYMENT_KEY, "left_semi"
    )
    takes_precedence = payment_rank() < payment_rank(
        [f"old.{name}" for name in DEDUP_ORDER]
    )
    changes = detect_changes(delivered, matched, PAYMENT_KEY, DEDUP_ORDER)
    return changes.where(F.isnull("old") | takes_precedence)


def _get_affected_months(changes: DataFrame) -> list[date | None]:
    """Return the partitions to rewrite: the new and previous month of each changed payment."""
    old_date = F.when(F.isnull("old"), F.col("pay_date")).otherwise(
        F.col("old.pay_date")
    )
    months = F.explode(F.array(month_start("pay_date"), month_start(old_date)))
    return [month for (month,) in changes.select(months).distinct().collect()]


def merge_payments(store: FeedStore, target: Table, rules: Rules = RULES) -> DataFrame:
    """Merge the payments loaded since the last merge into a table of counted payments.

    A delivered row replaces an existing one only if it takes precedence, so the result matches a
    full rebuild from both sources. Only the affected month partitions are rewritten. DataFrames
    joined to the table are materialized first, so that Spark knows their size and can avoid
    shuffling the table for a small delivery.

    Returns the changes with their `outcome`.
    """
    with Run("payment_merge").step("merge"):
        accepted, progress = store.unmerged(target)
        with frozen(counted_payments(accepted, rules)) as delivered:
            changes = checkpoint(_get_payment_upserts(delivered, target.read()))
        months = _get_affected_months(changes)
        with frozen(
            changes.where(F.isnotnull("old")).select(PAYMENT_KEY)
        ) as updated_keys:
            retained = join_null_safe(
                target.read(months), updated_keys, PAYMENT_KEY, "left_anti"
            )
            merged = union_by_name([retained, changes]).select(
                schemas.COUNTED_PAYMENTS_SCHEMA.names
            )
            target.replace_partitions(merged, months, progress)
    return changes


def project_delivery(
    users: DataFrame,
    payments: DataFrame,
    revisions: DataFrame,
    delivery: Mapping[str, DataFrame],
    kpi_dt: date,
    folder: str,
    rules: Rules = RULES,
) -> Table:
    """Load all feeds of a delivery, refit the month and score its users.

    `delivery` maps each of `FEEDS` to its raw lines. The feed tables and the returned
    `projections` table are stored under `folder`; the three input datasets are not modified.
    """
    spark = users.sparkSession
    stores = {
        feed: feed_store(spark, folder, feed).load(delivery[feed]) for feed in FEEDS
    }
    projections = Table(spark, f"{folder}/projections", schemas.SCORE_TABLE)
    with Run("delivery_projection").step("fit_and_score"):
        delivered = get_latest_delivered_users(stores["users"].accepted_rows())
        users = checkpoint(
            users.join(delivered, "user_id", "left_anti").unionByName(delivered)
        )
        payments = payments.unionByName(stores["payments"].records())
        revisions = revisions.unionByName(stores["forecast_1m"].records())
        projections.overwrite(
            fit_and_score_month(users, payments, revisions, kpi_dt, rules)
        )
    return projections


def with_loaded_revisions(revisions: DataFrame, folder: str) -> DataFrame:
    """Union the revision log with the delivered revisions stored under `folder`."""
    store = feed_store(revisions.sparkSession, folder, "forecast_1m")
    return revisions.unionByName(store.records())


def refresh_delivery(
    delivery: Mapping[str, DataFrame],
    revisions: DataFrame,
    users: Table,
    coefficients: DataFrame,
    target: Target,
    log: RunLog,
    folder: str,
    run_at: datetime,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> ValidationResult:
    """Load a delivery, merge its users, and refresh `target` if validation passes.

    `delivery` maps any subset of `FEEDS` to raw lines; the feed tables are stored under `folder`.
    A run that fails validation keeps the loaded data and logs its failures, so that the next run
    can publish once a corrected file is delivered.
    """
    for feed, lines in delivery.items():
        feed_store(users.spark, folder, feed).load(lines)
    merge_users(feed_store(users.spark, folder, "users"), users)
    inputs = with_loaded_revisions(revisions, folder), users.read(), coefficients
    validation = hourly.refresh(*inputs, target, run_at, limits, rules)
    log.record(run_at, validation, target)
    return validation
