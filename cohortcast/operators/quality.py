"""Data quality checks that a batch must pass before it is published.

The batch is aggregated to a single summary row, and every check is an expression over that
row. A second, narrow pass samples the users that fail row-level checks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.forecasts import is_above_ceiling, is_negative
from cohortcast.functions.segments import priority
from cohortcast.functions.times import hours_between, timestamp_ntz_literal
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.schemas import FINDINGS_SCHEMA

# Check names in report order.
CHECKS = (
    "batch_size",
    "required_fields",
    "orphans",
    "negative",
    "ceiling",
    "freshness",
    "month_coverage",
    "fallback",
)
FAILING_COVERAGE_STATUS = {"month_coverage": "missing", "fallback": "no_fallback"}
SAMPLE_SIZE = 5


class RowCheck(NamedTuple):
    """A row-level data quality check."""

    name: str
    subject: str
    fails: Column
    complaint: str

    @property
    def counter(self) -> str:
        """The name of the summary column that counts failing rows."""
        return f"n_{self.name}_{self.subject}"


class CheckFailure(NamedTuple):
    """A failed check, with fields matching the quality report columns."""

    check_order: int
    check_name: str
    subject: str
    n_bad: int
    sample: list[str]
    message: str

    def describe(self) -> str:
        """Format the failure as a one-line alert message."""
        examples = f", among them {', '.join(self.sample)}" if self.sample else ""
        return f"[{self.check_name}] {self.message}{examples}"


class BatchRejected(Exception):
    """Raised when a batch fails validation. The message lists all failures."""


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a batch: its size and its failures, in check order."""

    batch_size: int
    failures: tuple[CheckFailure, ...]

    @property
    def passed(self) -> bool:
        """Whether the batch may be published."""
        return not self.failures

    def describe(self) -> str:
        """Format the result as a summary line followed by one line per failure."""
        header = (
            f"batch of {self.batch_size} users, failed checks: {len(self.failures)}"
        )
        return "\n".join([header, *(failure.describe() for failure in self.failures)])

    def require_pass(self) -> int:
        """Return the batch size, or raise `BatchRejected` listing all failures."""
        if not self.passed:
            raise BatchRejected(self.describe())
        return self.batch_size


def build_row_checks(
    limits: Limits = DEFAULT_LIMITS, rules: Rules = RULES
) -> list[RowCheck]:
    """Build the row-level checks. A row can fail several; empty strings count as present."""
    required = ["forecast_1m_usd", "calc_dt", *rules.attributes, "reg_month"]
    ceiling_message = f"forecast NaN or over {limits.max_usd} USD"
    return [
        *[
            RowCheck("required_fields", name, F.isnull(name), f"no {name}")
            for name in required
        ],
        RowCheck("orphans", "", F.isnull("reg_month"), "no registered account"),
        RowCheck("negative", "", is_negative(), "forecast under 0 USD"),
        RowCheck("ceiling", "", is_above_ceiling(limits), ceiling_message),
    ]


def sample_failing_users(
    batch: DataFrame, checks: Sequence[RowCheck], sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the lowest failing user ids for each check as a sorted `sample` array.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most
    `sample_size` ids per check even when the whole batch fails.
    """
    failure_structs = [
        F.when(
            check.fails,
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.lit(check.subject).alias("subject"),
            ),
        )
        for check in checks
    ]
    check_window = Window.partitionBy("check_name", "subject").orderBy("user_id")
    return (
        batch.select("user_id", F.inline(F.array(*failure_structs)))
        .dropna()
        .withColumn("place", F.row_number().over(check_window))
        .where(F.col("place") <= sample_size)
        .groupBy("check_name", "subject")
        .agg(F.sort_array(F.collect_list("user_id")).alias("sample"))
    )


def summarize_stored_months(coefficients: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Count total, reliable and reliable all-users (fallback) rows per `kpi_dt`."""
    is_reliable = F.col("buyers") >= rules.min_buyers
    return coefficients.groupBy("kpi_dt").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_reliable).alias("n_reliable"),
        F.count_if(is_reliable & (priority(rules.attributes) == 0)).alias("n_fallback"),
    )


def summarize_batch_months(
    batch: DataFrame, checks: Sequence[RowCheck] = ()
) -> DataFrame:
    """Return user count, latest revision time and failure counts per `reg_month`, null included."""
    return batch.groupBy("reg_month").agg(
        F.count("*").alias("batch_users"),
        F.max("calc_dt").alias("newest_calc_dt"),
        *[F.count_if(check.fails).alias(check.counter) for check in checks],
    )


def coverage() -> Column:
    """Derive a month's coverage status from `summarize_stored_months` counts, which may be null."""
    return (
        F.when(F.col("n_fallback") > 0, "ok")
        .when(F.col("n_rows") > 0, "no_fallback")
        .otherwise("missing")
    )


def month_coverage(
    batch: DataFrame, coefficients: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return user counts, coefficient counts and `coverage` for every month in either input."""
    user_counts = (
        summarize_batch_months(batch)
        .select(F.col("reg_month").alias("kpi_dt"), "batch_users")
        .dropna()
    )
    months = user_counts.join(
        summarize_stored_months(coefficients, rules), "kpi_dt", "full"
    )
    return months.fillna(0).withColumn("coverage", coverage())


def summarize_batch(months: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the output of `summarize_batch_months` to a single row.

    Returns `users_to_forecast`, `newest_calc_dt` and any `extra_aggs`.
    """
    return months.agg(
        F.coalesce(F.sum("batch_users"), F.lit(0)).alias("users_to_forecast"),
        F.max("newest_calc_dt").alias("newest_calc_dt"),
        *extra_aggs,
    )


def _build_finding(
    name: str, subject: Column | str, n_bad: Column, message: Column
) -> Column:
    return F.struct(
        F.lit(CHECKS.index(name) + 1).alias("check_order"),
        F.lit(name).alias("check_name"),
        F.lit(subject).alias("subject"),
        F.coalesce(n_bad.cast("long"), F.lit(0)).alias("n_bad"),
        message.alias("message"),
    )


def _size_finding(limits: Limits) -> Column:
    size = F.col("users_to_forecast")
    message = F.format_string(
        f"batch of %d users; at least {limits.min_rows} expected", size
    )
    return _build_finding("batch_size", "", size < limits.min_rows, message)


def _row_finding(check: RowCheck) -> Column:
    n_bad = F.coalesce(check.counter, F.lit(0))
    message = F.format_string(f"%d users with {check.complaint}", n_bad)
    return _build_finding(check.name, check.subject, n_bad, message)


def _freshness_finding(as_of: datetime, limits: Limits) -> Column:
    age_hours = hours_between(F.col("newest_calc_dt"), timestamp_ntz_literal(as_of))
    message = F.when(age_hours.isNull(), "no revision has a time").otherwise(
        F.format_string(
            f"last revision %.1f hours ago; {limits.stale_hours} allowed", age_hours
        )
    )
    return _build_finding("freshness", "", age_hours > limits.stale_hours, message)


def _month_findings(name: str) -> Column:
    def build_month_finding(month: Column) -> Column:
        label = month.kpi_dt.cast("string")
        template = (
            "%d users registered in the month of %s, whose coefficient coverage is: %s"
        )
        message = F.format_string(template, month.batch_users, label, month.coverage)
        return _build_finding(
            name, label, month.coverage == FAILING_COVERAGE_STATUS[name], message
        )

    return F.transform("months", build_month_finding)


def _findings(
    batch: DataFrame,
    stored: DataFrame,
    checks: Sequence[RowCheck],
    as_of: datetime,
    limits: Limits,
) -> DataFrame:
    """Return all findings, including passes, with report position (`place`) and batch size."""
    months = (
        summarize_batch_months(batch, checks)
        .withColumnRenamed("reg_month", "kpi_dt")
        .join(stored, "kpi_dt", "left")
    )
    month = F.struct("kpi_dt", "batch_users", coverage().alias("coverage"))
    summary = summarize_batch(
        months,
        F.sort_array(F.collect_list(F.when(F.isnotnull("kpi_dt"), month))).alias(
            "months"
        ),
        *[F.sum(check.counter).alias(check.counter) for check in checks],
    )
    findings = F.concat(
        F.array(_size_finding(limits), *map(_row_finding, checks)),
        F.array(_freshness_finding(as_of, limits)),
        *map(_month_findings, FAILING_COVERAGE_STATUS),
    )
    exploded = summary.select(
        "users_to_forecast", F.posexplode(findings).alias("place", "finding")
    )
    return exploded.select("users_to_forecast", "place", "finding.*")


def _build_report(
    findings: DataFrame, batch: DataFrame, checks: Sequence[RowCheck]
) -> DataFrame:
    """Add samples of failing users to `findings` and sort them in report order."""
    return (
        findings.join(
            sample_failing_users(batch, checks), ["check_name", "subject"], "left"
        )
        .withColumn("sample", F.coalesce("sample", F.array()))
        .orderBy("place")
        .select(FINDINGS_SCHEMA.names)
    )


def _is_reported(limits: Limits) -> Column:
    """Return whether a finding should be reported as a failure.

    An undersized batch is not representative of the feed, so its other failures are suppressed.
    """
    has_min_rows = F.col("users_to_forecast") >= limits.min_rows
    return (F.col("n_bad") > 0) & (has_min_rows | (F.col("check_name") == "batch_size"))


def run_check(
    name: str,
    batch: DataFrame,
    coefficients: DataFrame,
    as_of: datetime,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Run a single check from `CHECKS` and return one row per subject; `n_bad` is 0 on a pass."""
    checks = [check for check in build_row_checks(limits, rules) if check.name == name]
    findings = _findings(
        batch, summarize_stored_months(coefficients, rules), checks, as_of, limits
    )
    findings = findings.where(F.col("check_name") == name)
    if checks:
        return _build_report(findings, batch, checks)
    no_sample = F.array().cast(FINDINGS_SCHEMA["sample"].dataType)
    return (
        findings.withColumn("sample", no_sample)
        .orderBy("place")
        .select(FINDINGS_SCHEMA.names)
    )


def failures(
    batch: DataFrame,
    coefficients: DataFrame,
    as_of: datetime,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Return a batch's failed checks, sorted by check order and then by ascending month."""
    checks = build_row_checks(limits, rules)
    findings = _findings(
        batch, summarize_stored_months(coefficients, rules), checks, as_of, limits
    )
    return _build_report(findings.where(_is_reported(limits)), batch, checks)


def validate_batch(
    batch: DataFrame,
    coefficients: DataFrame,
    as_of: datetime,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> ValidationResult:
    """Run all checks eagerly, collecting only the findings: a dozen rows plus two per month.

    A valid batch is scanned once; users are sampled only for the checks that failed.
    """
    checks = build_row_checks(limits, rules)
    findings = _findings(
        batch, summarize_stored_months(coefficients, rules), checks, as_of, limits
    )
    rows = findings.withColumn("failed", _is_reported(limits)).collect()
    failed_by_key = {(row.check_name, row.subject): row for row in rows if row.failed}
    samples = {}
    if failed_checks := [
        check for check in checks if (check.name, check.subject) in failed_by_key
    ]:
        sample_rows = sample_failing_users(batch, failed_checks).collect()
        samples = {(row.check_name, row.subject): row.sample for row in sample_rows}
    check_failures = [
        CheckFailure(
            row.check_order, *key, row.n_bad, samples.get(key, []), row.message
        )
        for key, row in sorted(failed_by_key.items(), key=lambda item: item[1].place)
    ]
    return ValidationResult(rows[0].users_to_forecast, tuple(check_failures))


def with_first_failure(
    batch: DataFrame,
    coefficients: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Add `reason`, the first failed check that prevents scoring the user, or null if none.

    The orphan check takes precedence because orphans also fail the required-field checks.
    """
    checks = sorted(
        build_row_checks(limits, rules), key=lambda check: check.name != "orphans"
    )
    reasons = [F.when(check.fails, check.name) for check in checks]
    reasons += [
        F.when(coverage() == status, name)
        for name, status in FAILING_COVERAGE_STATUS.items()
    ]
    # Safe to broadcast: one narrow row per date, regardless of the size of the history.
    months = F.broadcast(summarize_stored_months(coefficients, rules))
    return batch.join(months, F.col("reg_month") == F.col("kpi_dt"), "left").select(
        *batch.columns, F.coalesce(*reasons).alias("reason")
    )
