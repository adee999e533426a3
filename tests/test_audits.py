"""Tests for boundary cases that arise in the distributed audits but not in plain SQL."""

from datetime import datetime

from cohortcast.audits import feeds, payments
from tests.rows import NAN, values


def test_double_charges_are_grouped_across_minute_and_day_boundaries(make):
    times_by_burst = {
        "chain": [
            "01-01 23:58:30",
            "01-01 23:59:30",
            "01-02 00:00:30",
            "01-02 00:01:30",
        ],
        "alone": ["01-02 00:02:30.000001"],
        "pair": ["01-02 12:00:00", "01-02 12:00:00"],
    }
    charges = [
        (f"{name}{index}", "ann", "5.00", "completed", f"2026-{time}")
        for name, times in times_by_burst.items()
        for index, time in enumerate(times)
    ]
    other_amount = ("other", "ann", "6.00", "completed", "2026-01-02 12:00:01")
    assert values(
        payments.find_double_charges(make.payments(*charges, *charges, other_amount))
    ) == [
        (
            "chain0",
            "ann",
            "5.00",
            "2026-01-01 23:58:30",
            "2026-01-02 00:01:30",
            4,
            "15.00",
        ),
        ("pair0", "ann", "5.00", "2026-01-02 12:00", "2026-01-02 12:00", 2, "5.00"),
    ]


def test_classifies_duplicate_payment_ids(make):
    payment_fields = ("ann", "5.00", "completed", "2026-01-01")
    payment_ids = ["copy", "copy", "once", "retry", "two", None, None]
    payments_df = make.payments(
        *[(payment_id, *payment_fields) for payment_id in payment_ids],
        ("retry", "ann", "5.00", "failed", "2026-01-01"),
        ("two", "ann", "7.00", "completed", "2026-01-01"),
    )
    assert values(
        payments.find_duplicate_payment_ids(payments_df),
        "payment_id",
        "kind",
        "overcount_usd",
    ) == [
        ("copy", "exact_copy", "5.00"),
        ("retry", "other_state", "0.00"),
        ("two", "conflict", "7.00"),
    ]


def test_feed_outages_report_gaps_over_two_hours_and_flag_staleness(make):
    times = ["01 00:00", "01 02:00", "01 04:00:01", "02 06:00:01"]
    live_df = make.revisions(
        *[(user_id, 1.0, f"2026-06-{time}") for time in times for user_id in "ab"]
    )
    outages_df = feeds.find_feed_outages(
        {"live": live_df, "silent": make.revisions()}, datetime(2026, 6, 4)
    )
    assert values(
        outages_df, "gap_start", "gap_end", "is_stale", "users_at_resume"
    ) == [
        ("2026-06-01 02:00", "2026-06-01 04:00:01", False, 2),
        ("2026-06-01 04:00:01", "2026-06-02 06:00:01", False, 2),
        ("2026-06-02 06:00:01", "2026-06-04 00:00", True, 0),
    ]


def test_replayed_feed_checks_fail_until_invalid_revision_is_corrected(make):
    revisions_df = make.revisions(
        ("ann", 1.0, "2026-06-01 01:00"),
        ("ann", NAN, "2026-06-01 02:00:00.000001"),
        ("bob", -1.0, "2026-06-01 03:10"),
        ("bob", 1.0, "2026-06-01 03:20"),
        ("ann", 1.0, "2026-06-01 05:00"),
    )
    replay_df = feeds.replay_feed_checks(
        revisions_df, datetime(2026, 6, 1), datetime(2026, 6, 1, 5)
    )
    hourly_results = [
        row[1:]
        for row in values(replay_df, "run_at", "batch_users", "n_ceiling", "passed")
    ]
    assert hourly_results == [
        (0, 0, False),
        (1, 0, True),
        (1, 0, True),
        (1, 1, False),
        (2, 1, False),
        (2, 0, True),
    ]
