"""Hourly refreshes with a persistent log of runs and validation failures."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from cohortcast.frames import from_values
from cohortcast.functions.money import total
from cohortcast.functions.times import timestamp_literal, timestamp_ntz_literal
from cohortcast.jobs import hourly
from cohortcast.jobs.alerts import Run
from cohortcast.operators.quality import ValidationResult
from cohortcast.periods import as_utc
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.schemas import (
    COUNT,
    FINDINGS_SCHEMA,
    TIMESTAMP,
    MONEY_TOTAL,
    TEXT,
    extend_schema,
    schema,
)
from cohortcast.sinks.log import AppendLog
from cohortcast.sinks.target import Target

RUNS = schema(
    run_at=TIMESTAMP,
    users_to_forecast=COUNT,
    n_failures=COUNT,
    published=BooleanType(),
    target_rows=COUNT,
    target_total_usd=MONEY_TOTAL,
    target_updated_at=TIMESTAMP,
)
FAILURES = extend_schema(FINDINGS_SCHEMA, job=TEXT, step=TEXT, run_at=TIMESTAMP)


def failure_rows(
    spark: SparkSession, validation: ValidationResult, run_at: datetime
) -> DataFrame:
    """Return one row per validation failure, tagged with the job, step and run time."""
    metadata = (hourly.JOB, hourly.GATE_STEP, as_utc(run_at))
    return from_values(
        spark, [(*failure, *metadata) for failure in validation.failures], FAILURES
    )


class RunLog:
    """The `runs` and `failures` logs stored under `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.runs = AppendLog(spark, f"{folder}/runs", RUNS)
        self.failures = AppendLog(spark, f"{folder}/failures", FAILURES)

    def run_times(self) -> set[datetime]:
        """Return the timestamps of completed runs."""
        return set(map(datetime.fromisoformat, self.runs.labels()))

    def record(
        self, run_at: datetime, validation: ValidationResult, target: Target
    ) -> None:
        """Log a run's latest outcome. Its row in `runs` is written last and marks it complete."""
        label = as_utc(run_at).isoformat()
        summary = target.read().agg(
            timestamp_literal(run_at),
            F.lit(validation.batch_size),
            F.lit(len(validation.failures)),
            F.lit(validation.passed),
            F.count("*"),
            total("forecast_3m_usd"),
            F.max("updated_at"),
        )
        with Run(hourly.JOB, run_at).step("log"):
            if not validation.passed:
                self.failures.put(
                    failure_rows(summary.sparkSession, validation, run_at), label
                )
            self.runs.put(summary.toDF(*RUNS.names), label)


def revisions_as_of(revisions: DataFrame, run_at: datetime) -> DataFrame:
    """Return the revisions whose `calc_dt` is null or no later than `run_at`."""
    return revisions.where(
        F.isnull("calc_dt") | (F.col("calc_dt") <= timestamp_ntz_literal(run_at))
    )


def catch_up(
    revisions: DataFrame,
    users: DataFrame,
    coefficients: DataFrame,
    target: Target,
    log: RunLog,
    run_times: Iterable[datetime],
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> list[ValidationResult]:
    """Backfill the runs missing from `log`, oldest first, and return their validation results.

    A validation failure does not stop later runs, and a run interrupted before it was logged is
    retried. A run earlier than a logged one raises `ValueError`, as it would publish stale data.
    """
    completed = log.run_times()
    missed = sorted(set(map(as_utc, run_times)) - completed)
    if missed and completed and missed[0] < max(completed):
        raise ValueError(
            f"the run at {missed[0]} lies before the logged one at {max(completed)}"
        )
    results = []
    for run_at in missed:
        visible = revisions_as_of(revisions, run_at)
        results.append(
            hourly.refresh(visible, users, coefficients, target, run_at, limits, rules)
        )
        log.record(run_at, results[-1], target)
    return results
