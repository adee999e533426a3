"""Tests for computing projections from revisions and coefficients."""

import pytest

from cohortcast import fit, score
from cohortcast.operators import joins
from cohortcast.operators.revisions import current_revisions
from cohortcast.plans.scoring import fit_and_score, ordered_forecasts
from tests.example import (
    JUNE_FALLBACK_COEFFICIENT,
    JUNE,
    PAYMENTS,
    REVISIONS,
    RULES,
    EXPECTED_SCORES,
    USERS,
)
from tests.rows import INFINITY, NAN, collect_in_order, values

FALLBACK_ORDER = "US/25-34/F US/25-34/ US//F /25-34/F US// /25-34/ //F //".split()


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_worked_example_with_and_without_broadcast(make, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    users = make.users(*USERS)
    coefficients = fit(users, make.payments(*PAYMENTS), JUNE, RULES)
    assert (
        values(score(make.revisions(*REVISIONS), users, coefficients, RULES))
        == EXPECTED_SCORES
    )


def test_falls_back_when_higher_priority_segments_are_too_small(make):
    # In month n, the first n - 1 segments are one buyer below the minimum size.
    levels = range(1, 9)
    coefficients = make.coefficients(
        *[
            (
                f"2026-0{month}-01",
                *segment.split("/"),
                str(level),
                99 if level < month else 100,
            )
            for month in levels
            for level, segment in zip(levels, FALLBACK_ORDER, strict=True)
        ]
    )
    users = make.users(
        *[(f"u{n}", "US", "25-34", "F", f"2026-0{n}-15") for n in levels]
    )
    revisions = make.revisions(*[(f"u{n}", 1.0, "2026-09-01") for n in levels])
    scores = score(revisions, users, coefficients)
    assert values(scores, "user_id", "coeff_1m_to_3m") == [
        (f"u{n}", f"{n}.0000") for n in levels
    ]


def test_does_not_fall_back_to_other_months_or_defaults(make):
    users = make.users(
        ("july", "US", "25-34", "F", "2026-07-01"),
        ("undated", "US", "25-34", "F", None),
        ("blank", None, "", None, "2026-06-30 23:59"),
        ("us", "US", "25-34", "F", "2026-06-01"),
    )
    ids = ["july", "undated", "blank", "us", "unknown", None]
    revisions = make.revisions(*[(user_id, 10.0, "2026-07-01") for user_id in ids])
    coefficients = make.coefficients(
        JUNE_FALLBACK_COEFFICIENT, ("2026-06-01", "US", "", "", None, 100)
    )
    assert values(score(revisions, users, coefficients)) == [
        ("blank", 10.0, "0.5000", "15.00"),
        ("us", 10.0, None, None),
    ]


def test_current_revision_prefers_null_timestamp_then_latest_then_largest(make):
    revisions = make.revisions(
        ("undated", 1.0, None),
        ("undated", 9.0, "2026-06-01"),
        ("newest", 9.0, "2026-06-01"),
        ("newest", None, "2026-06-02"),
        ("nan", INFINITY, "2026-06-01"),
        ("nan", NAN, "2026-06-01"),
        (None, None, "2026-06-01"),
        (None, -1.0, "2026-06-01"),
        (None, -1.0, "2026-06-01"),
    )
    assert values(current_revisions(revisions)) == [
        ("nan", "NaN", "2026-06-01 00:00", 2),
        ("newest", None, "2026-06-02 00:00", 2),
        ("undated", 1.0, None, 2),
        (None, -1.0, "2026-06-01 00:00", 3),
    ]


@pytest.mark.parametrize("query", [fit_and_score, ordered_forecasts])
def test_projections_are_sorted_by_user_id(spark, sample_dir, query):
    ids = collect_in_order(query(spark, sample_dir), "user_id")
    assert len(ids) > 100
    assert ids == sorted(ids)
