"""Refresh projections from a stream of forecast revisions, subject to data quality checks."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from cohortcast.frames import conform_to_schema
from cohortcast.jobs import hourly
from cohortcast.jobs.run_log import FAILURES, failure_rows
from cohortcast.operators.revisions import current_revisions
from cohortcast.periods import now
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.schemas import REVISIONS_SCHEMA, TableSpec
from cohortcast.sinks.log import AppendLog
from cohortcast.sinks.table import Table
from cohortcast.streaming.job import StreamingJob


class ProjectionRefresh(StreamingJob):
    """Runs the hourly refresh over all users seen so far whenever revisions arrive.

    A failed quality check does not stop the stream, since that would block corrections. The
    current revisions are still updated, the failures are logged, and only the upsert is skipped.
    No micro-batch runs while the feed is idle, so the batch refresh must detect a stale feed.

    Args:
        read_users: Called for every micro-batch, so that quality checks see new accounts.
        read_coefficients: Called for every micro-batch, to pick up newly published months.
        clock: Returns the run timestamp for each micro-batch.
    """

    def __init__(
        self,
        read_users: Callable[[], DataFrame],
        read_coefficients: Callable[[], DataFrame],
        target: Table,
        folder: str,
        clock: Callable[[], datetime] = now,
        limits: Limits = DEFAULT_LIMITS,
        rules: Rules = RULES,
    ):
        super().__init__(folder)
        self._read_users = read_users
        self._read_coefficients = read_coefficients
        self._clock = clock
        self._limits = limits
        self._rules = rules
        self.target = target
        self.revisions = Table(
            target.spark, f"{folder}/current_revisions", TableSpec(REVISIONS_SCHEMA)
        )
        self.failures = AppendLog(target.spark, f"{folder}/failures", FAILURES)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        revisions_df = self.revisions.read().union(
            conform_to_schema(batch_df, REVISIONS_SCHEMA)
        )
        self.revisions.overwrite(current_revisions(revisions_df), {"published": False})
        run_at = self._clock()
        inputs = self.revisions.read(), self._read_users(), self._read_coefficients()
        check_result = hourly.refresh(
            *inputs, self.target, run_at, self._limits, self._rules
        )
        if check_result.passed:
            self.revisions.note({"published": True})
        else:
            self.failures.append(
                failure_rows(self.target.spark, check_result, run_at), batch_id
            )

    def published(self) -> DataFrame:
        """Return the target if it reflects all ingested revisions, otherwise an empty DataFrame."""
        target_df = self.target.read()
        return (
            target_df if self.revisions.notes().get("published") else target_df.limit(0)
        )
