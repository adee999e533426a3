"""Tests for money and time arithmetic against exact fractions and the standard library."""

import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortcast import periods
from cohortcast.functions import money, times
from cohortcast.schemas import (
    COEFFICIENT,
    FORECAST,
    TIMESTAMP,
    MONEY_TOTAL,
    TIMESTAMP_NTZ,
    schema,
)
from tests.rows import INFINITY, NAN, collect_in_order

DATES = st.dates(date(1990, 1, 1), date(2090, 1, 1))


def round_half_up(value: Fraction, scale: int) -> str:
    """Round `value` to `scale` decimal places, with ties away from zero, and return a string."""
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return str(Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale))


def test_coefficient_avoids_double_rounding_at_any_magnitude(make):
    rng = random.Random(1)
    revenue_cents = [(100_000_000, 112_344_996)]
    for exponent in range(20):
        unit = rng.randrange(10**exponent, 10 ** (exponent + 1))
        tie = unit * rng.randrange(-9_999, 59_999, 2)
        revenue_cents += [(20_000 * unit, tie + offset) for offset in (-1, 0, 1)]
    totals_df = make.frame(
        schema(rev_1m=MONEY_TOTAL, rev_3m=MONEY_TOTAL),
        *[
            (Decimal(cents_1m).scaleb(-2), Decimal(cents_3m).scaleb(-2))
            for cents_1m, cents_3m in revenue_cents
        ],
        ("0", "5"),
    )
    expected = [
        (round_half_up(Fraction(cents_3m, cents_1m) - 1, 4),)
        for cents_1m, cents_3m in revenue_cents
    ]
    assert expected[0] == ("0.1234",)
    assert collect_in_order(totals_df.select(money.growth_coefficient())) == [
        *expected,
        (None,),
    ]


def test_projection_is_exact_or_null(make):
    cases = [
        (50.0, "0.3001", "65.01"),
        (-50.0, "0.3001", "-65.01"),
        (1.005, "0", "1.01"),
        (0.0049995, "0", "0.01"),
        (0.0049994, "0", "0.00"),
        (999_999_999_999.5, "1", "1999999999999.00"),
        (1e12, "0", None),
        (9e11, "99999", None),
        (NAN, "0", None),
        (-INFINITY, "0", None),
        (None, "0", None),
        (1.0, None, None),
    ]
    input_schema = schema(forecast_1m_usd=FORECAST, coeff_1m_to_3m=COEFFICIENT)
    input_df = make.frame(input_schema, *[case[:2] for case in cases])
    assert collect_in_order(input_df.select(money.projection())) == [
        case[2:] for case in cases
    ]


def test_time_expressions_ignore_session_timezone(make, setting):
    # DST starts in Berlin on this date, so clocks skip from 02:00 to 03:00.
    setting("spark.sql.session.timeZone", "Europe/Berlin")
    input_schema = schema(at=TIMESTAMP_NTZ, moment=TIMESTAMP)
    input_df = make.frame(input_schema, ("2026-03-29 02:30", "2026-03-29 01:15Z"))
    result_df = input_df.select(
        times.hour_start(F.col("at")),
        times.to_utc_timestamp_ntz(F.col("moment")),
        times.hours_between(
            F.col("at"), times.timestamp_ntz_literal(date(2026, 3, 30))
        ),
        times.timestamp_literal(datetime(2026, 3, 29, 2, 30)),
    )
    assert collect_in_order(result_df) == [
        ("2026-03-29 02:00", "2026-03-29 01:15", 21.5, "2026-03-29 02:30")
    ]


def test_june_cohort_window_covers_january_and_february():
    assert periods.cohort_window(date(2026, 6, 30)) == (
        date(2026, 1, 1),
        date(2026, 3, 1),
    )


def test_month_ends_handle_year_boundary_and_leap_day():
    ends = periods.month_ends(date(2024, 2, 3), 3)
    assert ends == [date(2023, 12, 31), date(2024, 1, 31), date(2024, 2, 29)]


def test_month_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="is after"):
        periods.month_range(date(2026, 2, 1), date(2026, 1, 31))


def test_timezone_aware_datetimes_are_converted_to_utc():
    local_time = datetime(2026, 6, 30, 19, tzinfo=timezone(timedelta(hours=-5)))
    assert (
        periods.as_utc(local_time).isoformat()
        == datetime(2026, 7, 1, tzinfo=UTC).isoformat()
    )


@given(DATES, st.integers(-60, 60))
def test_shift_month_round_trips_to_month_start(day, months):
    assert periods.shift_month(
        periods.shift_month(day, months), -months
    ) == day.replace(day=1)


@given(DATES, st.integers(0, 400))
def test_maturity_cutoff_is_first_month_not_fully_matured(last_day, horizon_day):
    def is_previous_month_mature(month_start):
        return month_start + timedelta(days=horizon_day - 1) <= last_day

    cutoff = periods.maturity_cutoff(last_day, horizon_day)
    assert is_previous_month_mature(cutoff)
    assert not is_previous_month_mature(periods.shift_month(cutoff, 1))
