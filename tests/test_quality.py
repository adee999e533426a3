"""Tests for each data quality check, covering passing, failing and boundary cases."""

from datetime import datetime

import pytest

from cohortcast import Limits, schemas
from cohortcast.operators import quality
from tests.example import JUNE_FALLBACK_COEFFICIENT
from tests.rows import NAN, collect_in_order, values

AS_OF = datetime(2026, 7, 1)
VALID_ROW = {
    "forecast_1m_usd": 10.0,
    "calc_dt": "2026-06-30 23:00",
    "country": "US",
    "age_group": "25-34",
    "gender": "F",
    "reg_month": "2026-06-01",
}
NULL_USER_ATTRIBUTES = dict.fromkeys(["country", "age_group", "gender", "reg_month"])
COEFFICIENT_HISTORY = [
    JUNE_FALLBACK_COEFFICIENT,
    ("2026-05-01", "", "", "", "0.5", 99),
    ("2026-05-01", "US", "", "", "0.5", 500),
]


def user(user_id, **overrides):
    return user_id, *(VALID_ROW | overrides).values()


@pytest.fixture
def failures(make):
    """Return a function that validates rows and lists failures as (name, subject, count, sample)."""

    def validate(*rows, **limits):
        batch = make.frame(schemas.BATCH_SCHEMA, *rows)
        history = make.coefficients(*COEFFICIENT_HISTORY)
        result = quality.validate_batch(batch, history, AS_OF, Limits(**limits))
        assert result.batch_size == len(rows)
        return [failure[1:5] for failure in result.failures]

    return validate


def test_values_at_limits_pass(failures):
    just_fresh = "2026-06-29 22:00"
    assert not failures(
        user("zero", forecast_1m_usd=0.0, calc_dt=just_fresh),
        user("top", forecast_1m_usd=100_000.0, calc_dt="2020-01-01"),
        user("blank", country="", calc_dt=just_fresh),
        min_rows=3,
    )


def test_values_just_outside_limits_fail(failures):
    just_stale = "2026-06-29 21:59:59.999999"
    assert failures(
        user("low", forecast_1m_usd=-0.01, calc_dt=just_stale),
        user("high", forecast_1m_usd=100_000.01, calc_dt=just_stale),
        user("nan", forecast_1m_usd=NAN, calc_dt=just_stale),
    ) == [
        ("negative", "", 1, ["low"]),
        ("ceiling", "", 2, ["high", "nan"]),
        ("freshness", "", 1, []),
    ]


def test_limits_are_configurable(failures):
    actual = failures(user("a"), max_usd=9, stale_hours=0.5)
    assert actual == [("ceiling", "", 1, ["a"]), ("freshness", "", 1, [])]


def test_unknown_user_fails_required_field_and_orphan_checks(failures):
    assert failures(user("ghost", **NULL_USER_ATTRIBUTES)) == [
        *[("required_fields", field, 1, ["ghost"]) for field in NULL_USER_ATTRIBUTES],
        ("orphans", "", 1, ["ghost"]),
    ]


def test_batch_without_timestamps_does_not_also_fail_freshness(failures):
    assert failures(user("a", calc_dt=None)) == [
        ("required_fields", "calc_dt", 1, ["a"])
    ]


@pytest.mark.parametrize("rows", [[], [user("a", forecast_1m_usd=-1.0)]])
def test_batch_size_failure_suppresses_other_failures(failures, rows):
    assert failures(*rows, min_rows=2) == [("batch_size", "", 1, [])]


def test_month_failures_are_reported_separately_and_in_order(failures):
    months = ["2026-05-01", "2026-04-01", "2025-12-01", "2026-04-01"]
    assert failures(
        *[user(f"u{n}", reg_month=month) for n, month in enumerate(months)]
    ) == [
        ("month_coverage", "2025-12-01", 1, []),
        ("month_coverage", "2026-04-01", 1, []),
        ("fallback", "2026-05-01", 1, []),
    ]


def test_failure_sample_contains_five_lowest_ids(failures):
    rows = [user(user_id, forecast_1m_usd=-1.0) for user_id in [None, *"gfedcba"]]
    assert failures(*rows) == [("negative", "", 8, list("abcde"))]


def test_report_matches_validation_result_and_error_lists_all_failures(make):
    rows = user("low", forecast_1m_usd=-1.0), user("may", reg_month="2026-05-01")
    inputs = (
        make.frame(schemas.BATCH_SCHEMA, *rows),
        make.coefficients(*COEFFICIENT_HISTORY),
        AS_OF,
    )
    result = quality.validate_batch(*inputs)
    assert collect_in_order(quality.failures(*inputs)) == list(result.failures)
    with pytest.raises(
        quality.BatchRejected, match=r"(?s)checks: 2.*negative.*low.*2026-05-01"
    ):
        result.require_pass()


def test_require_pass_returns_batch_size():
    assert quality.ValidationResult(7, ()).require_pass() == 7


def test_each_user_gets_first_matching_failure_reason(make):
    batch = make.frame(
        schemas.BATCH_SCHEMA,
        user("orphans", forecast_1m_usd=-1.0, **NULL_USER_ATTRIBUTES),
        user("required_fields", forecast_1m_usd=-1.0, gender=None),
        user("negative", forecast_1m_usd=-1.0, reg_month="2020-01-01"),
        user("ceiling", forecast_1m_usd=NAN, reg_month="2020-01-01"),
        user("month_coverage", reg_month="2020-01-01"),
        user("fallback", reg_month="2026-05-01"),
        user(None),
    )
    validated = quality.with_first_failure(
        batch, make.coefficients(*COEFFICIENT_HISTORY)
    )
    assert all(
        user_id == reason for user_id, reason in values(validated, "user_id", "reason")
    )
