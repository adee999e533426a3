"""Tests for the monthly and hourly jobs: outputs, incremental writes and failure recovery."""

import logging
from datetime import date, datetime, timedelta

import pytest

from cohortcast import schemas, score
from cohortcast.jobs import alerts, incremental, run_log, snapshots
from cohortcast.jobs.tables import Outputs
from cohortcast.operators import quality
from cohortcast.sinks.table import Table
from tests.example import (
    JUNE_FALLBACK_COEFFICIENT,
    PAYMENTS,
    REVISIONS,
    RULES,
    RUN_AT,
    USERS,
)
from tests.rows import values

DELETED_USER_PROJECTION = ("gone", 1.0, "0.0000", "1.00", "2026-01-01 00:00Z")
INVALID_REVISION = ("new2", -1.0, "2026-06-03 11:00")


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs.under(spark, tmp_path)


@pytest.fixture
def scoring(make):
    """Return a factory for refresh inputs (revisions, users, coefficients), taking extra revisions."""
    users = make.users(*USERS)
    history = make.coefficients(JUNE_FALLBACK_COEFFICIENT)
    return lambda *extra_revisions: (
        make.revisions(*REVISIONS, *extra_revisions),
        users,
        history,
    )


def test_catch_up_after_failure_logs_each_run_once(
    spark, outputs, scoring, stop_before_commit
):
    log = run_log.RunLog(spark, f"{outputs.history.path}_log")
    run_times = [datetime(2026, 6, 2, 12), RUN_AT]
    args = *scoring(INVALID_REVISION), outputs.projections, log, run_times
    # The fourth write is the second run's log row, after its failures have been stored.
    with stop_before_commit(4), pytest.raises(alerts.JobFailed):
        run_log.catch_up(*args)
    assert len(run_log.catch_up(*args)) == 1
    assert values(log.runs.read()) == [
        ("2026-06-02 12:00", 1, 0, True, 1, "135.00", "2026-06-02 12:00"),
        ("2026-06-03 12:00", 3, 1, False, 1, "135.00", "2026-06-02 12:00"),
    ]
    failures = values(log.failures.read(), "check_name", "job", "step", "run_at")
    assert failures == [("negative", "hourly_refresh", "validate", "2026-06-03 12:00")]


def test_retry_replaces_log_row_and_out_of_order_run_is_rejected(
    spark, outputs, scoring
):
    log = run_log.RunLog(spark, f"{outputs.history.path}_log")
    for batch_size in (0, 3):
        log.record(
            RUN_AT, quality.ValidationResult(batch_size, ()), outputs.projections
        )
    assert values(log.runs.read(), "users_to_forecast") == [(3,)]
    with pytest.raises(ValueError, match="lies before"):
        run_log.catch_up(
            *scoring(), outputs.projections, log, [RUN_AT - timedelta(hours=1)]
        )


@pytest.fixture
def scores(spark, tmp_path):
    return Table(spark, tmp_path / "scores", schemas.SCORE_TABLE)


@pytest.fixture
def take_in(spark, make, scores, tmp_path):
    """Return a function that appends any given revisions to a log and runs an incremental refresh."""
    log_path = str(tmp_path / "the log")
    history = make.coefficients(JUNE_FALLBACK_COEFFICIENT)
    latest_table = Table(spark, tmp_path / "winners", incremental.LATEST_REVISION_TABLE)

    def run_refresh(*revisions, users=USERS, until=None):
        if revisions:
            make.revisions(*revisions).write.parquet(log_path, mode="append")
        return incremental.refresh_changed(
            log_path, make.users(*users), history, scores, latest_table, until
        )

    return run_refresh


def test_incremental_refresh_writes_only_changes(take_in, scores):
    take_in(*REVISIONS, until=datetime(2026, 6, 3))
    assert values(take_in()) == [
        ("new1", "updated", 90.0, 40.0, "135.00", "60.00"),
        ("new2", "inserted", None, 20.0, None, "30.00"),
        ("new3", "inserted", None, 8.2, None, "12.30"),
    ]
    parts_before = scores.versions.current().parts
    unchanged_revision = ("new1", 40.0, "2026-06-04")
    assert take_in(unchanged_revision).isEmpty()
    assert scores.versions.current().parts == parts_before

    stale_revision = ("new1", 7.0, "2026-06-03 23:00")
    assert values(take_in(stale_revision, ("new2", 1.0, "2026-06-04")), "user_id") == [
        ("new2",)
    ]
    assert (
        len(parts_before.items() - scores.versions.current().parts.items())
        == 1
        < len(parts_before)
    )


def test_incremental_refresh_handles_late_arriving_revisions_and_users(
    take_in, scores, make, stop_before_commit
):
    on_time = (
        ("new1", 40.0, "2026-06-28"),
        ("new3", 1.0, "2026-06-02"),
        ("new4", 4.0, "2026-06-03"),
    )
    late = (
        ("new1", 7.0, "2026-06-04"),
        ("new2", 2.0, "2026-06-04"),
        ("new3", 3.0, "2026-06-05"),
    )
    users = [*USERS, ("new4", "US", "25-34", "F", "2026-06-02")]
    take_in(*on_time)
    with stop_before_commit(2), pytest.raises(alerts.JobFailed):
        take_in(*late)
    take_in(users=users)
    full_inputs = (
        make.revisions(*on_time, *late),
        make.users(*users),
        make.coefficients(JUNE_FALLBACK_COEFFICIENT),
    )
    assert values(scores.read()) == values(score(*full_inputs))
    assert scores.read().count() == 4


def test_future_dated_revision_does_not_block_later_arrivals(take_in):
    take_in(*REVISIONS, ("new1", 1.0, "2999-01-01"))
    changes = take_in(("new2", 2.0, "2026-06-04"))
    assert values(changes, "user_id", "outcome") == [("new2", "updated")]


def test_rewriting_one_snapshot_leaves_others_unchanged(spark, scoring, tmp_path):
    target = Table(spark, tmp_path / "closes", snapshots.MONTH_END_SNAPSHOT_TABLE)
    june_2 = date(2026, 6, 2)
    june_3 = date(2026, 6, 3)
    snapshots.write_month_end_snapshots(*scoring(), [june_2, june_3], target)
    corrections = ("new1", 2.0, "2026-06-02 23:59:59"), (
        "new1",
        4.0,
        "2026-06-03 23:00",
    )
    snapshots.write_month_end_snapshots(*scoring(*corrections), [june_2], target)
    assert values(
        target.read().where("user_id = 'new1'"), "closed_on", "forecast_3m_usd"
    ) == [
        ("2026-06-02", "3.00"),
        ("2026-06-03", "60.00"),
    ]


def test_unreachable_webhook_does_not_fail_job(monkeypatch, capsys):
    def refuse_connection(*_, **__):
        raise ConnectionRefusedError

    monkeypatch.setattr(alerts.request, "urlopen", refuse_connection)
    # The URL is a placeholder.
    alerts.WebhookHandler("https://chat.invalid/hook").handle(
        logging.makeLogRecord({"msg": "x"})
    )
    assert "ConnectionRefusedError" in capsys.readouterr().err
