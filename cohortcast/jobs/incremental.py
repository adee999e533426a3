"""Incremental refresh that reads only new revision files and writes only changed rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cohortcast.frames import conform_to_schema, from_values, union_by_name
from cohortcast.functions.times import timestamp_ntz_literal
from cohortcast.jobs.alerts import Run
from cohortcast.jobs.imports import FeedStore
from cohortcast.operators.changes import detect_changes
from cohortcast.operators.revisions import current_revisions
from cohortcast.operators.scoring import score
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import REVISIONS_SCHEMA, TableSpec, extend_schema
from cohortcast.sinks.table import Table
from cohortcast.workspace import checkpoint, frozen

KEY = ["user_id"]
# Latest revision per user. The table metadata tracks which files have been processed.
LATEST_REVISION_TABLE = TableSpec(
    extend_schema(REVISIONS_SCHEMA, is_scored=BooleanType()),
    key=("user_id",),
    bucket_by="user_id",
)


def refresh_changed(
    log_path: str,
    users: DataFrame,
    coefficients: DataFrame,
    target: Table,
    state_table: Table,
    until: datetime | None = None,
    rules: Rules = RULES,
    delivered: FeedStore | None = None,
) -> DataFrame:
    """Process new revisions in the Parquet log and upsert the users whose forecast changed.

    Progress is tracked by file, not by timestamp, and new revisions are compared with the user's
    row in `state_table`, so late-arriving data is always considered. Users with no matching account
    or segment are retried on every run. If `until` is set, revisions at or after it and those with
    a null timestamp are deferred. Progress is committed last, so an interrupted run can be retried.

    Revisions loaded into `delivered` count as part of the log. If a resent file retracts revisions,
    the affected users are recomputed from all remaining ones; users with none keep their target row.

    Returns the changes: `user_id`, `outcome`, and the `old_` and `new_` forecast and projection.
    """
    run = Run("incremental_refresh")
    with run.step("score"):
        unprocessed, progress = _get_unprocessed_revisions(
            str(log_path), delivered, state_table, until
        )
        stored = state_table.read()
        candidates = union_by_name(
            [unprocessed.dropna(subset=KEY), stored.where(~F.col("is_scored"))]
        )
        with frozen(current_revisions(candidates)) as latest_candidates:
            old_state = checkpoint(stored.join(latest_candidates, KEY, "left_semi"))
            new_state = checkpoint(
                current_revisions(union_by_name([old_state, latest_candidates]))
            )
            scores = checkpoint(score(new_state, users, coefficients, rules))
            published = target.read().join(latest_candidates, KEY, "left_semi")
            changes = checkpoint(
                detect_changes(scores, published, KEY, ["forecast_1m_usd"])
            )
    with run.step("upsert"):
        if not changes.isEmpty():
            target.upsert(changes)
        scored_users = scores.select(*KEY, F.lit(True).alias("is_scored"))
        new_state = new_state.join(scored_users, KEY, "left").fillna(False, "is_scored")
        state_table.upsert(
            detect_changes(new_state, old_state, KEY, old_state.drop(*KEY).columns),
            progress,
        )
    return changes.select(
        "user_id",
        "outcome",
        F.col("old.forecast_1m_usd").alias("old_forecast_1m_usd"),
        F.col("forecast_1m_usd").alias("new_forecast_1m_usd"),
        F.col("old.forecast_3m_usd").alias("old_forecast_3m_usd"),
        F.col("forecast_3m_usd").alias("new_forecast_3m_usd"),
    )


def _get_unprocessed_revisions(
    log_path: str,
    delivered: FeedStore | None,
    state_table: Table,
    until: datetime | None,
) -> tuple[DataFrame, dict]:
    """Return unprocessed revisions and the progress to commit once they are merged."""
    last_progress = state_table.notes()
    revisions, history, files = _split_new_and_processed(
        state_table.spark, log_path, last_progress.get("files", {})
    )
    progress = {"files": files, "waiting_from": until and until.isoformat()}
    if delivered and delivered.n_loads():
        unmerged, feed_progress = delivered.unmerged(state_table)
        history = history.union(delivered.records())
        progress = progress | feed_progress
        revisions = revisions.union(unmerged.select(REVISIONS_SCHEMA.names))
        affected_users = checkpoint(
            delivered.withdrawn(state_table).select(KEY).dropna().distinct()
        )
        if not affected_users.isEmpty():
            state_table.replace_keys(
                affected_users,
                from_values(state_table.spark, [], LATEST_REVISION_TABLE.schema),
            )
            revisions = revisions.union(history.join(affected_users, KEY, "left_semi"))

    calc_dt = F.col("calc_dt")
    if last_cutoff := last_progress.get("waiting_from"):
        was_deferred = calc_dt.isNull() | (
            calc_dt >= timestamp_ntz_literal(datetime.fromisoformat(last_cutoff))
        )
        revisions = revisions.union(history.where(was_deferred))
    if until:
        revisions = revisions.where(calc_dt < timestamp_ntz_literal(until))
    return revisions, progress


def _split_new_and_processed(
    spark: SparkSession, log_path: str, processed_files: dict[str, str]
) -> tuple[DataFrame, DataFrame, dict[str, str]]:
    """Return revisions from new files, revisions from `processed_files`, and all file signatures.

    A file whose size or modification time has changed counts as new.
    """
    listing = spark.read.load(log_path, "binaryFile", recursiveFileLookup=True)
    file_signature = F.concat_ws("@", "length", F.unix_millis("modificationTime"))
    files = dict(listing.select("path", file_signature).collect())
    processed_paths = {path for path, _ in files.items() & processed_files.items()}

    def read_revisions(paths: set[str]) -> DataFrame:
        if not paths:
            return from_values(spark, [], REVISIONS_SCHEMA)
        return conform_to_schema(spark.read.parquet(*paths), REVISIONS_SCHEMA)

    return (
        read_revisions(files.keys() - processed_paths),
        read_revisions(processed_paths),
        files,
    )
