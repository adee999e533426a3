"""Tests for fitting coefficients from users and payments."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cohortcast import Rules, fit, schemas
from cohortcast.frames import conform_to_schema
from cohortcast.operators.coefficients import sort_for_report
from cohortcast.operators.payments import counted_payments
from tests.example import JUNE, PAYMENTS, USERS
from tests.rows import collect_in_order, values

SEGMENTS = {
    ("0.2750", 3): "//",
    ("0.3667", 2): "//F",
    ("0.2353", 2): "US// /25-34/ US/25-34/",
    ("0.3333", 1): "US//F /25-34/F US/25-34/F",
    ("0.0000", 1): "//M US//M /25-34/M US/25-34/M",
    ("0.5000", 1): "DE// /18-24/ DE/18-24/ DE//F /18-24/F DE/18-24/F",
}
EXPECTED_JUNE_COEFFICIENTS = sorted(
    ("2026-06-01", *segment.split("/"), *metrics)
    for metrics, segments in SEGMENTS.items()
    for segment in segments.split()
)


def test_fit_matches_worked_example_with_rollups_sorted_first(make):
    coefficients_df = fit(
        make.users(*USERS), make.payments(*PAYMENTS), date(2026, 6, 17)
    )
    assert (
        collect_in_order(sort_for_report(coefficients_df)) == EXPECTED_JUNE_COEFFICIENTS
    )


def test_fit_ignores_row_order_duplicates_and_session_timezone(make, setting):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    payments_df = make.payments(*reversed(PAYMENTS * 3)).repartition(5)
    assert (
        values(fit(make.users(*USERS), payments_df, JUNE)) == EXPECTED_JUNE_COEFFICIENTS
    )


def test_string_timestamps_are_parsed_ignoring_utc_offset(make):
    def to_offset_string(df, column):
        return df.withColumn(
            column, F.concat(F.col(column).cast("string"), F.lit("-05:00"))
        )

    users_df = conform_to_schema(
        to_offset_string(make.users(*USERS), "registered_at"), schemas.USERS_SCHEMA
    )
    payments_df = conform_to_schema(
        to_offset_string(make.payments(*PAYMENTS), "created_at"),
        schemas.PAYMENTS_SCHEMA,
    )
    assert values(fit(users_df, payments_df, JUNE)) == EXPECTED_JUNE_COEFFICIENTS


def test_multi_month_fit_matches_single_month_fits(make):
    users_df = make.users(*USERS)
    payments_df = make.payments(*PAYMENTS)
    months = [date(2026, 5, 1), JUNE, date(2026, 7, 1)]
    expected = [
        row for month in months for row in values(fit(users_df, payments_df, month))
    ]
    assert values(fit(users_df, payments_df, months)) == expected


def test_month_without_buyers_keeps_all_users_row(make):
    coefficients_df = fit(
        make.users(*USERS), make.payments(*PAYMENTS), date(2025, 1, 1)
    )
    assert values(coefficients_df) == [("2025-01-01", "", "", "", None, 0)]


def test_users_with_missing_attributes_count_only_in_rollups(make):
    users_df = make.users(
        ("a", None, "", "F", "2026-01-01"), ("b", "", None, None, "2026-01-01")
    )
    payments_df = make.payments(
        ("p1", "a", "10.00", "completed", "2026-01-01"),
        ("p2", "b", "10.00", "completed", "2026-01-01"),
        ("p3", "a", "-15.00", "completed", "2026-02-10"),
    )
    assert values(fit(users_df, payments_df, JUNE)) == [
        ("2026-06-01", "", "", "", "-0.7500", 2),
        ("2026-06-01", "", "", "F", "-1.5000", 1),
    ]


def test_payments_are_deduplicated_before_cohort_filter(make):
    earlier_duplicate = ("p10", "old", "15.00", "completed", "2024-01-01")
    coefficients_df = fit(
        make.users(*USERS), make.payments(*PAYMENTS, earlier_duplicate), JUNE
    )
    assert values(coefficients_df)[0] == ("2026-06-01", "", "", "", "0.2000", 3)


def test_rules_configure_cohort_horizons_and_attributes(make):
    rules = Rules(
        cohort_months=(5, 4), base_day=1, target_day=31, attributes=("gender",)
    )
    assert values(fit(make.users(*USERS), make.payments(*PAYMENTS), JUNE, rules)) == [
        ("2026-06-01", "", "0.3846", 2),
        ("2026-06-01", "F", "0.3846", 2),
    ]


def test_deduplication_keeps_first_completed_payment_by_date_user_and_amount(make):
    payments_df = make.payments(
        ("date", "a", "1.00", "completed", "2026-01-02 00:00"),
        ("date", "b", "2.00", "completed", "2026-01-01 23:00"),
        ("date", "a", "0.50", "completed", None),
        ("user", "b", "1.00", "completed", "2026-01-01 01:00"),
        ("user", "a", "2.00", "completed", "2026-01-01 23:00"),
        ("user", None, "0.50", "completed", "2026-01-01 00:00"),
        ("amount", "a", None, "completed", "2026-01-01"),
        ("amount", "a", "-3.00", "completed", "2026-01-01"),
        ("amount", "a", "-9.00", "refunded", "2025-01-01"),
        ("status", "a", "1.00", "Completed", "2026-01-01"),
        ("status", "a", "1.00", None, "2026-01-01"),
        (None, "x", "1.00", "completed", "2026-01-05"),
        (None, "y", "1.00", "completed", "2026-01-04"),
    )
    assert values(counted_payments(payments_df)) == [
        ("amount", "a", "-3.00", "2026-01-01"),
        ("date", "b", "2.00", "2026-01-01"),
        ("user", "a", "2.00", "2026-01-01"),
        (None, "y", "1.00", "2026-01-04"),
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        {"cohort_months": (3, 3)},
        {"base_day": 90},
        {"attributes": ()},
        {"attributes": ("a", "a")},
    ],
)
def test_rejects_invalid_rules(mistake):
    with pytest.raises(ValueError):
        Rules(**mistake)
