"""Tables derived from the revision log: the compacted log and month-end snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortcast.jobs.alerts import Run
from cohortcast.operators.revisions import current_revisions
from cohortcast.operators.scoring import score_at_closes
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import DATE, SCORES_SCHEMA, TIMESTAMP_NTZ, TableSpec, schema
from cohortcast.sinks.table import Table

MONTH_END_SNAPSHOT_TABLE = TableSpec(
    StructType(
        [*schema(closed_on=DATE), *SCORES_SCHEMA, *schema(calc_dt=TIMESTAMP_NTZ)]
    ),
    key=("closed_on", "user_id"),
    partition_by="closed_on",
)


def compact_revisions(revisions: DataFrame, target: Table) -> None:
    """Write each user's current revision and revision count. The source log is not modified."""
    with Run("revision_compaction").step("overwrite"):
        target.overwrite(current_revisions(revisions))


def write_month_end_snapshots(
    revisions: DataFrame,
    users: DataFrame,
    coefficients: DataFrame,
    close_dates: Sequence[date],
    target: Table,
    rules: Rules = RULES,
) -> None:
    """Write every user's projection as of the end of each day in `close_dates`.

    `target` is partitioned by close date, so each snapshot can be recomputed independently.
    """
    with Run("month_close").step("score_and_replace"):
        scored = score_at_closes(revisions, users, coefficients, close_dates, rules)
        target.replace_partitions(scored, close_dates)
