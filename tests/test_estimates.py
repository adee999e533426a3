"""Tests for estimates with no SQL equivalent, using brute-force references on edge-case data."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.audits.queries import approx_input_profile
from cohortcast.estimates import horizons, margins, queries, ranges, uncertainty
from cohortcast.plans.fitting import first_month_buyers
from cohortcast.reports.queries import growth_curve
from cohortcast.rules import ATTRIBUTES
from cohortcast.schemas import COUNT, MONEY, schema
from cohortcast.sources.folder import DataFolder
from cohortcast.workspace import checkpoint
from tests.rows import values
from tests.sql_check import run_fitting_query, run_sql


def group_revenues_by_segment(rows: list[dict]) -> dict[tuple, np.ndarray]:
    """Map each segment to an array with one (`rev_1m`, `rev_3m`) row per buyer."""
    revenues_by_segment = defaultdict(list)
    for row in rows:
        segment = tuple(row[attribute] for attribute in ATTRIBUTES)
        revenues_by_segment[segment].append((row["rev_1m"], row["rev_3m"]))
    return {
        segment: np.array(revenues, dtype=float)
        for segment, revenues in revenues_by_segment.items()
    }


def sum_by_column(column: str, rows: list[dict], amounts) -> Counter:
    sums = Counter()
    for row, amount in zip(rows, amounts, strict=True):
        sums[row[column]] += amount
    return sums


@pytest.fixture(scope="module")
def buyers(spark, odd_dir):
    return checkpoint(first_month_buyers(spark, odd_dir))


@pytest.fixture(scope="module")
def intervals(spark, odd_dir):
    return values(queries.bootstrap_coefficient_intervals(spark, odd_dir))


def test_bootstrap_intervals_match_reference_simulation(intervals, odd_dir):
    reliable_segments = run_fitting_query(
        "SELECT * EXCLUDE (kpi_dt) FROM june_fit WHERE buyers >= 100", odd_dir
    )
    assert len(intervals) == len(reliable_segments) > 10
    revenues = group_revenues_by_segment(
        run_fitting_query("FROM june_members", odd_dir)
    )
    rng = np.random.default_rng(0)
    for *segment, n_buyers, _, lower, upper in intervals:
        rev_1m, rev_3m = (rng.poisson(1, (4000, n_buyers)) @ revenues[tuple(segment)]).T
        bounds = np.percentile(rev_3m / rev_1m - 1, [1, 12, 88, 99])
        assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_bootstrap_intervals_are_independent_of_partitioning_and_batch_size(
    intervals, buyers, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    assert values(uncertainty.bootstrap_intervals(buyers.repartition(5))) == intervals


def test_approx_quantiles_are_observed_revenues_within_rank_tolerance(spark, odd_dir):
    sql = """FROM (SELECT rev_1m, rev_3m, reg_date, {segment} FROM revenue, levels)
        WHERE rev_1m > 0 AND reg_date < '2026-04-01' AND country || age_group || gender NOTNULL"""
    revenues = group_revenues_by_segment(run_fitting_query(sql, odd_dir))
    actual = {
        row[:3]: row[3:]
        for row in values(queries.approx_revenue_quantiles(spark, odd_dir))
    }
    assert actual.keys() == revenues.keys()
    for segment, (n_buyers, *quantiles) in actual.items():
        sorted_revenues = np.sort(revenues[segment][:, 1])
        assert n_buyers == len(sorted_revenues)
        for probability, usd in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = np.flatnonzero(sorted_revenues == float(usd)) + 1
            assert (
                np.abs(ranks - math.ceil(probability * n_buyers)).min()
                <= n_buyers / 1000 + 1
            )


def test_full_sample_matches_full_fit_and_partial_sample_scales_buyer_count(
    spark, sample_dir
):
    sql = """SELECT buyers, rev_3m / rev_1m - 1 AS growth FROM segments
        WHERE country || age_group || gender = '' AND kpi_dt <= '2026-06-01' ORDER BY kpi_dt"""
    full_rows = values(
        queries.sampled_coefficient_preview(spark, sample_dir, fraction=1)
    )
    sampled_rows = values(queries.sampled_coefficient_preview(spark, sample_dir))
    for expected, full, sampled in zip(
        run_fitting_query(sql, sample_dir), full_rows, sampled_rows, strict=True
    ):
        assert full[1:] == (expected["buyers"], pytest.approx(expected["growth"]))
        assert sampled[1] == pytest.approx(full[1] / 10, abs=1.5 * math.sqrt(full[1]))


def test_input_profile_has_exact_counts_and_approx_distinct_within_tolerance(
    spark, odd_dir
):
    profile = values(approx_input_profile(spark, odd_dir))
    assert len(profile) == 13
    for table, column, *counts, approx_distinct in profile:
        sql = f"""SELECT count(*), count(*) FILTER ({column} IS NULL),
            count(*) FILTER (trim({column}::VARCHAR, ' ') = ''), count(DISTINCT {column})
            FROM {table}"""
        *exact_counts, exact_distinct = run_sql(sql, odd_dir).to_pylist()[0].values()
        assert counts == exact_counts
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.03)


def test_raking_matches_per_user_reweighting(spark, odd_dir):
    cohort = run_fitting_query(
        "FROM actuals WHERE reg_month IN ('2026-01-01', '2026-02-01')", odd_dir
    )
    new_users = run_fitting_query(
        "FROM accounts WHERE reg_month = '2026-06-01'", odd_dir
    )
    weights = np.ones(len(cohort))
    for attribute in ATTRIBUTES * 25:
        target_totals, current_totals = Counter(
            user[attribute] for user in new_users
        ), sum_by_column(attribute, cohort, weights)
        weights *= [
            target_totals[user[attribute]] / (current_totals[user[attribute]] or 1)
            for user in cohort
        ]
    revenue = np.array(
        [(user["rev_1m"], user["rev_3m"]) for user in cohort], dtype=float
    )
    rev_1m, rev_3m = (weights * (revenue[:, 0] > 0)) @ revenue
    cells = [tuple(user[attribute] for attribute in ATTRIBUTES) for user in cohort]

    actual = {
        row[:3]: row[3:] for row in values(queries.raked_coefficient(spark, odd_dir))
    }
    assert actual == {
        cell: pytest.approx((cells.count(cell), weight, rev_3m / rev_1m - 1))
        for cell, weight in zip(cells, weights, strict=True)
    }


def test_growth_factors_match_per_buyer_fit(spark, odd_dir):
    cohort = run_fitting_query(
        "FROM cohort_buyers WHERE kpi_dt = '2026-06-01'", odd_dir
    )
    rev_1m, rev_3m = np.array(
        [(user["rev_1m"], user["rev_3m"]) for user in cohort], dtype=float
    ).T
    incremental_rev = np.maximum(rev_3m - rev_1m, 0)
    base_growth = incremental_rev.sum() / rev_1m.sum()
    predicted_rev = rev_1m * base_growth
    factors = defaultdict(lambda: 1.0)
    for attribute in ATTRIBUTES * 25:
        observed_totals, predicted_totals = sum_by_column(
            attribute, cohort, incremental_rev
        ), sum_by_column(attribute, cohort, predicted_rev)
        adjustments = {
            value: observed_totals[value] / usd if usd else 1
            for value, usd in predicted_totals.items()
        }
        predicted_rev = predicted_rev * [
            adjustments[user[attribute]] for user in cohort
        ]
        for value, adjustment in adjustments.items():
            factors[attribute, value] *= adjustment

    actual = {
        row[:2]: row[2:] for row in values(queries.growth_factor_model(spark, odd_dir))
    }
    assert actual == {
        (attribute, value): pytest.approx(
            (sum(user[attribute] == value for user in cohort), factor, base_growth)
        )
        for (attribute, value), factor in factors.items()
    }


def test_growth_factors_match_for_broadcast_and_shuffle_joins(buyers, setting):
    broadcast_rows = values(margins.growth_factors(buyers, sweeps=2))
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffle_rows = values(margins.growth_factors(buyers, sweeps=2))
    assert shuffle_rows == [pytest.approx(row) for row in broadcast_rows]


def test_extrapolation_recovers_known_curve(spark):
    def curve(day):
        return 900 - 800 * np.exp(-day / 47)

    daily_usd = np.diff(curve(np.arange(90)), prepend=0).tolist()
    columns = [*ATTRIBUTES, "buyers", "daily_usd"]
    fitted_df = horizons.extrapolate(
        spark.createDataFrame([("", "", "", 100, daily_usd)], columns)
    )
    assert fitted_df.first()[4:] == pytest.approx(
        (47, 0, curve(364) / curve(30) - 1), abs=1e-6
    )


def test_fitted_time_constant_minimizes_rmse(spark, odd_dir):
    curves = defaultdict(lambda: np.zeros(90))
    for *segment, day, cumulative_usd, _ in values(growth_curve(spark, odd_dir)):
        curves[tuple(segment)][day] = cumulative_usd

    def rmse(curve, tau):
        design_matrix = np.column_stack([np.ones(90), np.exp(-np.arange(90) / tau)])
        return math.sqrt(np.linalg.lstsq(design_matrix, curve / curve[30])[1][0] / 90)

    fits = values(queries.growth_curve_extrapolation(spark, odd_dir))
    assert len(fits) == len(curves)
    for *segment, _, tau_days, error, _ in fits:
        curve = curves[tuple(segment)]
        assert error == pytest.approx(rmse(curve, tau_days))
        assert error <= min(rmse(curve, tau) for tau in range(5, 501)) + 1e-12


def test_prediction_intervals_cover_holdout_revenue_at_every_age(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    inputs = data.revisions, data.users, data.coefficients, data.payments
    snapshots_df = checkpoint(ranges.build_age_snapshots(*inputs, date(2026, 4, 1)))
    is_holdout = F.col("reg_date") >= date(2026, 3, 1)
    intervals_df = ranges.with_prediction_intervals(
        snapshots_df.where(is_holdout), snapshots_df.where(~is_holdout)
    )
    is_covered = F.col("rev_3m").between(F.col("lower_usd"), F.col("upper_usd"))
    metrics = F.avg(is_covered.cast("int")), F.avg(
        F.col("upper_usd") - F.col("lower_usd")
    )
    ages, coverage, widths = zip(
        *sorted(values(intervals_df.groupBy("age_days").agg(*metrics)))
    )
    assert ages == ranges.AGES and min(coverage) >= 0.75 and coverage[0] <= 0.92
    assert widths[0] > widths[ages.index(60)] > widths[-1] == 0


def test_sparse_projection_bucket_falls_back_to_age_level_interval(make):
    snapshot_schema = schema(
        age_days=COUNT, forecast_3m_usd=MONEY, paid_usd=MONEY, rev_3m=MONEY
    )
    typical_rows = [(7, "9", "0", str(usd)) for usd in range(1, 11)]
    history_df = make.frame(
        snapshot_schema,
        *typical_rows,
        (7, "99", "0", "9000"),
        *[(60, "9", "0", "0")] * 10,
    )
    open_projections = [
        (8, "9", "0"),
        (8, "99", "0"),
        (8, "-5", "0"),
        (9, "9", "19"),
        (61, "9", "4"),
    ]
    open_projections = make.frame(
        snapshot_schema, *[(*row, None) for row in open_projections]
    )
    intervals_df = ranges.with_prediction_intervals(
        open_projections, history_df, confidence=0.5, min_users=10
    )
    assert values(
        intervals_df, "age_days", "forecast_3m_usd", "lower_usd", "upper_usd"
    ) == [
        (61, "9.00", 4.0, 4.0),
        (8, "-5.00", 0.3, 0.9),
        (8, "9.00", 3.0, 8.0),
        (8, "99.00", 30.0, 90.0),
        (9, "9.00", 25.0, 37.0),
    ]


def test_every_open_projection_has_interval_bounded_below_by_paid_revenue(
    spark, odd_dir
):
    sql = """WITH {live} SELECT user_id FROM usable_scores JOIN accounts USING (user_id)
        WHERE DATE '2026-06-30' - reg_date BETWEEN 0 AND 89 ORDER BY user_id"""
    rows = queries.projection_ranges(spark, odd_dir).orderBy("user_id").collect()
    assert [row.user_id for row in rows] == run_sql(sql, odd_dir)["user_id"].to_pylist()
    assert all(float(row.paid_usd) <= row.lower_usd <= row.upper_usd for row in rows)
