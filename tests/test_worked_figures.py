"""Tests for audits, reports, backtests and estimates against hand-calculated results.

All data is synthetic. June's cohort has 100 buyers: 60 US users who pay 10 USD and later 5, and
40 German users who pay 20, of whom b00 later pays 100. Revenue therefore grows from 1,400 to
1,800 USD. The three users in the live feed are projected at 18 (a00), 20 (b00) and 20 (new).
"""

from datetime import date
from math import log, sqrt

import pytest

from cohortcast import Rules
from cohortcast.backtests import coefficients as backtests
from cohortcast.catalog import named_queries
from tests.query_runs import run_selected_queries
from tests.rows import values

QUERIES = named_queries()
JAN = "2026-01-01"
FEB = "2026-02-01"
JUNE = "2026-06-01"
AMERICANS = [f"a{n:02}" for n in range(60)]
GERMANS = [f"b{n:02}" for n in range(40)]
USERS = [
    *[(user_id, "US", "25-34", "F", JAN) for user_id in AMERICANS],
    *[(user_id, "DE", "25-34", "F", FEB) for user_id in GERMANS],
    ("old", "FR", "55+", "M", "2025-10-01"),
    ("late", "FR", "55+", "M", JAN),
    ("new", "US", "55+", "M", "2026-06-21"),
]
PAYMENTS = [
    *[(user_id, "10", JAN) for user_id in ["a00", *AMERICANS]],
    *[(user_id, "5", "2026-02-10") for user_id in AMERICANS],
    *[(user_id, "20", "2026-02-02") for user_id in GERMANS],
    ("b00", "100", "2026-04-01"),
    # Payments 0, 20, 70 and 100 days after registration.
    *[("old", "10", day) for day in ("2025-10-01", "2025-10-21")],
    ("old", "20", "2025-12-10"),
    ("old", "40", "2026-01-09"),
    ("late", "3", "2025-12-30"),
    ("late", "7", FEB),
    ("new", "4", "2026-06-22"),
    ("A01", "2", "2026-03-01"),
]
OVERALL = "country || age_group || gender = ''"
BY_COUNTRY = "age_group || gender = ''"
ALL = ("", "", "")
US = ("US", "", "")
DE = ("DE", "", "")

# Maps each query name to a filter condition followed by the rows expected to match it.
EXPECTED_RESULTS = {
    "payment_exclusion_waterfall": (
        "n_rows > 0",
        (1, "not_completed", 1, "100.00"),
        (10, "later_months", 61, "400.00"),
        (2, "duplicate", 1, "10.00"),
        (3, "unknown_user", 1, "2.00"),
        (4, "outside_cohort", 5, "84.00"),
        (6, "before_registration", 1, "3.00"),
        (8, "not_buyer", 1, "7.00"),
        (9, "first_month", 100, "1400.00"),
    ),
    "fit_rule_impact": (
        "true",
        ("baseline", 100, "1400.00", "1800.00", "0.2857"),
        ("duplicates_kept", 100, "1410.00", "1810.00", "0.2837"),
        ("elapsed_time", 100, "1400.00", "1800.00", "0.2857"),
        ("late_payers_kept", 101, "1400.00", "1807.00", "0.2907"),
        ("no_cohort", 102, "1424.00", "1844.00", "0.2949"),
    ),
    "payments_before_registration": ("true", ("late", JAN, 1, "3.00", 2)),
    "unknown_user_references": (
        "true",
        ("A01", 1, 0, 0, 0, "a01"),
        ("gone", 0, 0, 0, 1, None),
    ),
    "refund_adjusted_coefficients": (OVERALL, (*ALL, "0.2857", 100, "0.2143", 100)),
    "reconcile_coefficients": (
        "verdict <> 'only_fitted'",
        (*US, "0.5000", "1.0000", "-0.5000", 60, 100, "differs"),
    ),
    "published_forecast_audit": (
        "true",
        *[
            ("a00", finding, "6.01", "2026-01-02 00:00")
            for finding in ("arithmetic", "outdated")
        ],
        *[
            ("gone", finding, "0.50", "2026-03-01 00:00")
            for finding in ("below_input", "left_feed", "unknown_user")
        ],
    ),
    "revision_jumps": (
        "true",
        ("a00", "2026-01-05 00:00", 12.0, "2026-01-01 00:00", 4.0, "up"),
    ),
    "feed_coverage": (
        "country = 'DE'",
        (FEB, "DE", 40, 1, 1, 40, 39, "800.00", "780.00"),
    ),
    "growth_curve": (
        f"{OVERALL} AND day_offset IN (0, 39, 40, 89)",
        (*ALL, 0, "600.00", "-0.5714"),
        (*ALL, 39, "1400.00", "0.0000"),
        (*ALL, 40, "1700.00", "0.2143"),
        (*ALL, 89, "1800.00", "0.2857"),
    ),
    "cohort_revenue_triangle": (
        f"reg_month = '{FEB}' AND month_offset < 3",
        (FEB, 0, 40, 40, "800.00", "800.00"),
        (FEB, 1, 40, 0, "0.00", "800.00"),
        (FEB, 2, 40, 1, "100.00", "900.00"),
    ),
    "buyer_conversion": (
        f"reg_month = '{JAN}'",
        (JAN, "FR", 1, 0, 1, "0.00", "7.00", 0),
        (JAN, "US", 60, 60, 0, "900.00", "0.00", 1),
    ),
    "first_payment_survival": (
        "first_payers > 0",
        ("25-34", 0, 100, 60, 0.4),
        ("25-34", 1, 40, 40, 0),
        ("55+", 0, 3, 1, 2 / 3),
        ("55+", 1, 2, 1, 1 / 3),
        ("55+", 31, 1, 1, 0),
    ),
    "approx_active_payers": (
        "as_of_date = '2026-02-02'",
        *[
            ("2026-02-02", *country_payers)
            for country_payers in {"": 42, "DE": 40, "FR": 2}.items()
        ],
    ),
    "rolling_coefficients": (
        "country = '' AND as_of_date IN ('2026-05-01', '2026-05-02', '2026-05-31')",
        ("2026-05-01", "", "0.5000", 60),
        ("2026-05-02", "", "0.2857", 100),
        ("2026-05-31", "", "0.1250", 40),
    ),
    "coefficient_change_attribution": (
        f"kpi_dt = '{JUNE}'",
        (JUNE, "DE", 0, 4 / 7, 0.125, 0.125, 1 / 14, 0),
        (JUNE, "US", 1, 3 / 7, 0.5, 0.5, -2 / 7, 0),
    ),
    "segment_mix_shift": (
        f"kpi_dt = '{JUNE}' AND attribute_value = 'M'",
        (JUNE, "gender", "M", 1, 1, (1.5 / 2 - 1.5 / 102) * log(51)),
    ),
    "projected_revenue_cube": (
        f"{BY_COUNTRY} AND reg_month = '{FEB}'",
        *[(FEB, *segment, 1, 1, "16.000000", "20.00") for segment in (ALL, DE)],
    ),
    "top_projected_users": ("country = 'DE'", ("b00", FEB, "DE", 1, "20.00", 1)),
    "fallback_level_usage": (
        "n_users = 1",
        ("2025-10-01", "FR", 9, 1, 1),
        (JAN, "FR", 8, 1, 1),
        (JUNE, "US", 5, 1, 1),
    ),
    "coefficient_drift": (
        "true",
        (JAN, *ALL, "0.5000", None, None, 1, "18.00"),
        (FEB, *ALL, "0.2500", "0.5000", "-0.2500", 1, "20.00"),
        (JUNE, *US, "1.0000", None, None, 1, "20.00"),
    ),
    "projection_history": (
        "user_id = 'a00'",
        ("a00", "2026-01-01 00:00", "2026-01-05 00:00", 4.0, "0.5000", "6.00"),
        ("a00", "2026-01-05 00:00", None, 12.0, "0.5000", "18.00"),
    ),
    "projection_bridge": (
        "closed_on = '2026-02-28'",
        ("2026-02-28", JAN, "18.00", "0.00", "0.00", "0.00", "18.00", 0, 0, 0),
        ("2026-02-28", FEB, "0.00", "20.00", "0.00", "0.00", "20.00", 1, 0, 0),
    ),
    "revenue_pacing": ("true", ("new", 9, "20.00", "4.00", "16.00", False)),
    # Matured users paid 317 USD on days 10-40 after registration and 120 USD on days 41-71.
    "revenue_phasing": (
        "true",
        ("2026-07-01", JUNE, "US", 16 * 317 / 437),
        ("2026-08-01", JUNE, "US", 16 * 120 / 437),
        ("2026-09-01", JUNE, "US", 0),
    ),
    "growth_nowcast": ("country = 'US'", (JAN, "US", 60, "0.5000", 0.5)),
    "compare_forecast_feeds": (
        f"reg_month < '{JUNE}'",
        (JAN, 0, 1, 1, "18.00", "21.00", "3.00", 1),
        (FEB, 1, 0, 0, "0.00", "0.00", "0.00", 0),
    ),
    "refresh_preview": (
        "true",
        ("a00", "change", "6.01", "18.00", "11.99"),
        ("b00", "same", "20.00", "20.00", "0.00"),
        ("gone", "keep", "0.50", "0.50", "0.00"),
        ("new", "insert", None, "20.00", "20.00"),
    ),
    "coefficient_backtest": (
        "true",
        (JAN, 60, 0, "0.00", "0.00", "0.00"),
        (FEB, 40, 0, "0.00", "0.00", "0.00"),
    ),
    # February's training cohort contains only the user "old", whose revenue doubled.
    "tune_min_buyers": (
        "n_scored > 0",
        (1, 40, 0, "1600.00", "900.00", "860.00", sqrt(550)),
    ),
    "projection_backtest": (
        "true",
        (JAN, "US", 1, "18.00", "15.00", "3.00", "0.00"),
        (FEB, "DE", 1, "20.00", "120.00", "-5.00", "-95.00"),
    ),
    "forecast_lift_deciles": (
        "true",
        (1, 1, "20.00", "20.00", "20.00", "120.00"),
        (6, 1, "18.00", "18.00", "18.00", "15.00"),
    ),
    "forecast_accuracy_by_age": (
        "age_days IN (3, 7)",
        (3, 2, 10, 15, 5, sqrt(26)),
        (7, 2, 14, 15, 3, sqrt(10)),
    ),
    "coefficient_standard_errors": (
        f"{BY_COUNTRY} AND country <> ''",
        (*DE, 40, 0.125, 0.125),
        (*US, 60, 0.5, 0),
    ),
    "buyer_influence": (OVERALL, (*ALL, "b00", "20.00", "120.00", "0.2857", "0.2174")),
    "trimmed_coefficients": (OVERALL, (*ALL, 100, "20.00", 99, "0.2174")),
    "shrunk_coefficients": (
        f"{BY_COUNTRY} AND country = 'US'",
        (*US, 60, 0.5, (30 + 200 / 7) / 160),
    ),
    "multi_horizon_coefficients": (
        f"{OVERALL} AND target_day <> 89",
        (30, 179, *ALL, "3.0000", 1),
        (30, 59, *ALL, "0.0000", 1),
        (6, 179, *ALL, "7.0000", 1),
        (6, 59, *ALL, "1.0000", 1),
    ),
    "approx_revenue_quantiles": (OVERALL, (*ALL, 101, "15.00", "20.00", "40.00")),
    "spend_state_projection": ("period_no = 0 AND spend_state = 0", (0, 0, 1 / 102, 0)),
}


@pytest.fixture(scope="module")
def worked_dir(make, tmp_path_factory):
    completed_payments = [
        (user_id + day, user_id, usd, "completed", day)
        for user_id, usd, day in PAYMENTS
    ]
    live_revisions = [
        ("a00", 4.0, JAN),
        ("a00", 12.0, "2026-01-05"),
        ("b00", 16.0, FEB),
        ("new", 10.0, JUNE),
    ]
    tables = {
        "users": make.users(*USERS),
        "payments": make.payments(
            *completed_payments, ("b002026-04-01", "b00", "100", "refunded", JUNE)
        ),
        "forecast_1m": make.revisions(*live_revisions),
        "forecast_1m_staged": make.revisions(("a00", 14.0, JAN), ("a01", 2.0, JAN)),
        "coefficients": make.coefficients(
            (JAN, *ALL, "0.5", 100), (FEB, *ALL, "0.25", 100), (JUNE, *US, "1", 100)
        ),
        "user_forecast_3m": make.projections(
            ("a00", 4.0, "0.5", "6.01", "2026-01-02 00:00Z"),
            ("b00", 16.0, "0.25", "20", "2026-03-01 00:00Z"),
            ("gone", 1.0, "-0.5", "0.5", "2026-03-01 00:00Z"),
        ),
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def runs(request):
    yield from run_selected_queries(request, QUERIES)


@pytest.mark.parametrize("folder", ["worked_dir"])
@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_rows(spark, runs, name, folder):
    condition, *expected_rows = EXPECTED_RESULTS[name]
    actual_df = spark.createDataFrame(runs[name, folder].result().rows).where(condition)
    assert values(actual_df) == [pytest.approx(row, abs=1e-9) for row in expected_rows]


def test_tuning_backtests_match_hand_calculated_errors(make):
    # The holdout user pays only 10 USD. Each training user shares one attribute with them.
    users_df = make.users(
        ("tested", "US", "25-34", "F", JUNE),
        ("same country", "US", "55+", "M", FEB),
        ("same age", "DE", "25-34", "M", JAN),
    )
    payment_rows = [
        (user_id, "10", day)
        for user_id, day in values(users_df, "user_id", "registered_at")
    ]
    payment_rows += [
        ("same country", "1", "2026-03-20"),
        ("same age", "5", "2026-03-20"),
    ]
    payments_df = make.payments(
        *[
            (user_id + usd, user_id, usd, "completed", day)
            for user_id, usd, day in payment_rows
        ]
    )
    inputs = users_df, payments_df, [date(2026, 6, 1)]

    by_order_df = backtests.backtest_by_attribute_order(*inputs, Rules(min_buyers=1))
    for order, error in values(by_order_df, "attribute_order", "abs_error_usd"):
        assert error == (
            "1.00" if order.index("country") < order.index("age_group") else "5.00"
        )
    age_first_rules = Rules(min_buyers=1, attributes=("age_group", "country", "gender"))
    by_length_df = backtests.backtest_by_cohort_length(*inputs, [1, 2], age_first_rules)
    assert values(by_length_df, "cohort_months", "abs_error_usd") == [
        (1, "1.00"),
        (2, "5.00"),
    ]


def test_totals_reconcile_on_edge_case_data(spark, odd_dir):
    def compute_totals(query_name, *exprs, condition="true"):
        result_df = QUERIES[query_name](spark, odd_dir).where(condition)
        return tuple(result_df.selectExpr(*[f"sum({expr})" for expr in exprs]).first())

    n_payments = spark.read.parquet(f"{odd_dir}/payments.parquet").count()
    assert compute_totals("payment_exclusion_waterfall", "n_rows") == (n_payments,)

    change_expr = "new_share * new_growth - old_share * old_growth"
    total_effect, total_change = compute_totals(
        "coefficient_change_attribution", "mix_effect + rate_effect", change_expr
    )
    assert total_effect == pytest.approx(total_change) != 0

    metric_columns = "n_scored", "predicted_usd", "actual_usd", "abs_error_usd"
    tuning_totals = compute_totals(
        "tune_min_buyers", *metric_columns, condition="min_buyers = 100"
    )
    assert tuning_totals == compute_totals("coefficient_backtest", *metric_columns)

    remaining_usd = compute_totals("revenue_pacing", "double(remaining_usd)")
    assert compute_totals("revenue_phasing", "expected_usd") == pytest.approx(
        remaining_usd
    )
