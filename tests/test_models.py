"""Tests for the models: holdout accuracy, no future data leakage, and robustness to edge cases."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.backtests.queries import coefficient_backtest, segment_pool_backtest
from cohortcast.catalog import load_reference_sql
from cohortcast.models import groups, lifetime, purchases, queries, regression, spending
from cohortcast.models.pools import build_segment_pools
from cohortcast.schemas import MONEY_TOTAL, TEXT, schema
from cohortcast.sources.folder import DataFolder
from tests.rows import values
from tests.sql_check import assert_matches_sql, run_fitting_query, run_sql

MARCH, APRIL, MAY, JUNE = (date(2026, month, 1) for month in (3, 4, 5, 6))
BUYERS_SCHEMA = schema(
    **dict.fromkeys(["user_id", "country", "age_group", "gender"], TEXT),
    **dict.fromkeys(["rev_1m", "rev_3m"], MONEY_TOTAL),
)
KNOWN_COLUMNS = {
    queries.learn_first_month_forecast: """
        SELECT user_id, if(reg_month = '2026-05-01', rev_1m, NULL) AS actual_1m_usd
        FROM actuals WHERE reg_date BETWEEN '2026-05-01' AND '2026-06-24'""",
    queries.learn_three_month_revenue: """
        SELECT user_id, rev_1m, if(reg_month = '2026-03-01', rev_3m, NULL) AS actual_3m_usd,
            rev_1m * (SELECT sum(rev_3m) / sum(rev_1m) FROM revenue
                WHERE rev_1m > 0 AND reg_date < '2026-03-01') AS baseline_usd
        FROM revenue WHERE rev_1m > 0 AND reg_date BETWEEN '2026-03-01' AND '2026-05-31'""",
    queries.learn_later_payment: """
        SELECT user_id, CASE WHEN reg_month = '2026-03-01' THEN user_id IN (
            SELECT user_id FROM paid WHERE amount > 0 AND day_offset BETWEEN 31 AND 89
        ) END AS paid_later
        FROM accounts WHERE reg_date BETWEEN '2026-03-01' AND '2026-05-31'""",
    queries.learn_next_quarter_revenue: """
        SELECT user_id,
            coalesce(sum(amount) FILTER (date_trunc('quarter', pay_date) = '2026-01-01'), 0)
                ::DECIMAL(28, 2) AS last_quarter_usd,
            coalesce(sum(amount) FILTER (date_trunc('quarter', pay_date) = '2026-04-01'), 0)
                ::DECIMAL(28, 2) AS actual_usd
        FROM accounts LEFT JOIN counted USING (user_id) WHERE reg_date < '2026-04-01' GROUP BY 1""",
    queries.buyer_value_clusters: """
        SELECT user_id, rev_1m, rev_3m FROM revenue WHERE rev_1m > 0 AND reg_date < '2026-04-01'""",
}


def columns(df, *names) -> np.ndarray:
    """Return the named columns as float arrays, dropping rows where any of them is null."""
    return np.array(values(df.select(*names).dropna()), dtype=float).T


def error(predicted, actual) -> float:
    return np.abs(predicted - actual).sum()


def test_first_month_forecasts_beat_mean_baseline_on_holdout(spark, sample_dir):
    result = queries.learn_first_month_forecast(spark, sample_dir)
    forecast, actual = columns(result, "forecast_1m_usd", "actual_1m_usd")
    sql = "SELECT avg(rev_1m) AS usd FROM actuals WHERE reg_date < '2026-05-01'"
    assert error(forecast, actual) <= 0.6 * error(
        run_fitting_query(sql, sample_dir)[0]["usd"], actual
    )
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_three_month_predictions_match_or_beat_coefficient_baseline(spark, sample_dir):
    result = queries.learn_three_month_revenue(spark, sample_dir)
    predicted, baseline, actual = columns(
        result, "predicted_usd", "baseline_usd", "actual_3m_usd"
    )
    assert error(predicted, actual) <= error(baseline, actual)
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.1)


def test_payment_probabilities_meet_auc_and_calibration_thresholds(spark, sample_dir):
    result = queries.learn_later_payment(spark, sample_dir)
    probability, paid = columns(result, "pay_probability", "paid_later")
    auc = (
        np.sign(probability[paid == 1, None] - probability[paid == 0]).mean() + 1
    ) / 2
    assert auc >= 0.7
    assert probability.mean() == pytest.approx(paid.mean(), abs=0.05)


def test_next_quarter_predictions_beat_last_quarter_baseline(spark, sample_dir):
    result = queries.learn_next_quarter_revenue(spark, sample_dir)
    predicted, baseline, actual = columns(
        result, "predicted_usd", "last_quarter_usd", "actual_usd"
    )
    assert error(predicted, actual) <= 0.75 * error(baseline, actual)
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)


@pytest.mark.parametrize(
    ("model", "period", "output", "first_unseen_day"),
    [
        (spending.first_month_revenue, (MAY, JUNE), "forecast_1m_usd", "reg_date + 7"),
        (spending.three_month_revenue, (MARCH, JUNE), "predicted_usd", "reg_date + 31"),
        (
            spending.later_payment_chance,
            (MARCH, JUNE),
            "pay_probability",
            "reg_date + 31",
        ),
        (spending.next_period_revenue, (APRIL,), "predicted_usd", "date'2026-04-01'"),
    ],
)
def test_edge_case_predictions_are_valid_and_ignore_future_payments(
    spark, odd_dir, model, period, output, first_unseen_day
):
    data = DataFolder(spark, odd_dir)
    baseline = model(data.users, data.payments, *period)
    future_payments = (
        data.users.join(baseline, "user_id", "left_semi")
        .withColumn("reg_date", F.to_date("registered_at"))
        .selectExpr(
            "'windfall' || user_id",
            "user_id",
            "500.00",
            "'completed'",
            first_unseen_day,
        )
    )
    with_future_payments = model(
        data.users, data.payments.union(future_payments), *period
    )

    predictions = dict(values(baseline, "user_id", output))
    assert len(set(predictions.values())) > 50
    assert all(0 <= prediction < float("inf") for prediction in predictions.values())
    assert dict(values(with_future_payments, "user_id", output)) == pytest.approx(
        predictions
    )


@pytest.mark.parametrize("query", KNOWN_COLUMNS)
def test_model_users_and_actuals_match_reference_sql(spark, odd_dir, query):
    sql = "WITH {fitting} " + KNOWN_COLUMNS[query]
    result = query(spark, odd_dir).select(run_sql(sql, odd_dir).column_names)
    assert_matches_sql(result.toArrow(), sql, odd_dir)


def test_calibration_matches_pool_adjacent_violators_algorithm(spark, odd_dir):
    sql = """WITH {staged} SELECT user_id, forecast_1m_usd, rev_1m::DOUBLE AS actual, reg_month
        FROM latest JOIN actuals USING (user_id)
        WHERE forecast_1m_usd BETWEEN 0 AND 100000 AND reg_month NOTNULL ORDER BY 2, 3 DESC"""
    users = run_sql(sql, odd_dir).to_pylist()
    training = [user for user in users if user["reg_month"] < JUNE]
    pools = []
    for user in training:
        pools.append([user["actual"]])
        while len(pools) > 1 and np.mean(pools[-2]) >= np.mean(pools[-1]):
            pools[-2:] = [pools[-2] + pools[-1]]
    forecasts = [user["forecast_1m_usd"] for user in training]
    fitted_values = [np.mean(pool) for pool in pools for _ in pool]

    calibrated = queries.calibrate_staged_forecasts(spark, odd_dir)
    assert dict(values(calibrated, "user_id", "calibrated_usd")) == {
        user["user_id"]: pytest.approx(
            np.interp(user["forecast_1m_usd"], forecasts, fitted_values)
        )
        for user in users
        if user["reg_month"] == JUNE
    }


def test_clusters_are_compact_converged_and_ordered_by_spend(spark, sample_dir):
    result = queries.buyer_value_clusters(spark, sample_dir)
    rev_1m, rev_3m, cluster = columns(result, "rev_1m", "rev_3m", "cluster_no")
    points = np.log1p(np.column_stack([rev_1m, np.maximum(rev_3m - rev_1m, 0)]))
    centroids = np.array(
        [points[cluster == cluster_no].mean(axis=0) for cluster_no in range(1, 6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids.sum(axis=1)) > 0).all()
    assert (distances.argmin(axis=1) + 1 == cluster).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_small_input_gets_one_cluster_per_distinct_point(make):
    revenues = {"a": ("9", "90"), "b": ("1", "1"), "c": ("1", "-4")}
    buyers = make.frame(
        BUYERS_SCHEMA, *[(name, "", "", "", *usd) for name, usd in revenues.items()]
    )
    clusters = values(groups.cluster_buyers_by_value(buyers), "user_id", "cluster_no")
    assert clusters == [("a", 2), ("b", 1), ("c", 1)]


def test_small_countries_are_pooled_by_similar_growth(make):
    rev_3m_by_country = {"slow": "11", "slow too": "11", "fast": "20", None: "20"}
    rows = [
        (f"{country}{i}", country, "25-34", "FM"[i % 2], "10", usd)
        for country, usd in rev_3m_by_country.items()
        for i in range(60)
    ]
    inputs = make.frame(BUYERS_SCHEMA, *rows), make.similar_users("2026-06-01", "new")
    pools = build_segment_pools(
        *[users.withColumn("kpi_dt", F.lit(JUNE)) for users in inputs]
    )
    assert values(pools.where("country = 'US'"), "buyers", "pool_buyers") == [(0, 120)]
    pools = pools.where("buyers > 0")
    assert set(values(pools, "country", "pool_no", "pool_buyers", "pool_coeff")) == {
        ("slow", 1, 120, "0.1000"),
        ("slow too", 1, 120, "0.1000"),
        ("fast", 2, 120, "1.0000"),
        (None, 2, 120, "1.0000"),
    }


def test_edge_case_pools_cover_all_buyers_and_meet_minimum_size(spark, odd_dir):
    sizes, reported_sizes = Counter(), {}
    for segment in queries.learn_segment_pools(spark, odd_dir).collect():
        sizes[segment.pool_no] += segment.buyers
        reported_sizes[segment.pool_no] = segment.pool_buyers
    buyers = run_fitting_query(
        "FROM cohort_buyers WHERE kpi_dt = '2026-06-01'", odd_dir
    )
    assert sizes == reported_sizes and len(sizes) > 1 and min(sizes.values()) >= 100
    assert sizes.total() == len(buyers)


def test_pool_count_reflects_differences_confirmed_on_holdout(spark):
    buyers = spark.range(40 * 150).selectExpr(
        "string(id) AS user_id",
        "string(id % 40) AS country",
        "'' AS age_group",
        "'' AS gender",
        "10.00 AS rev_1m",
        "explode(array(date'2026-05-01', date'2026-06-01')) AS kpi_dt",
        "IF(month(kpi_dt) = 6, 10.00 + id % 40, 10.00 + pmod(hash(id), 40)) AS rev_3m",
    )
    pool_counts = build_segment_pools(buyers, buyers).groupBy("kpi_dt").max("pool_no")
    (_, n_noise_pools), (_, n_signal_pools) = values(pool_counts)
    assert n_noise_pools <= 4 and n_signal_pools == 40


def test_pool_backtest_reconciles_with_coefficient_backtest_and_cohorts(
    spark, sample_dir
):
    segments = {
        row[:4]: row for row in segment_pool_backtest(spark, sample_dir).collect()
    }
    pool_revenues = defaultdict(list)
    errors = Counter()
    columns = "country, age_group, gender, rev_1m, rev_3m"
    cohorts = run_fitting_query(
        f"SELECT kpi_dt, {columns} FROM cohort_buyers", sample_dir
    )
    scored = run_fitting_query(
        f"SELECT reg_month, {columns} FROM revenue WHERE rev_1m > 0", sample_dir
    )
    months = {month for month, *_ in segments}
    for month, *attributes, rev_1m, rev_3m in (row.values() for row in cohorts):
        if month in months:
            segment = segments[month, *attributes]
            pool_revenues[month, segment.pool_id, segment.pool_coeff].append(
                (rev_1m, rev_3m)
            )
    for (_, _, coefficient), revenues in pool_revenues.items():
        rev_1m, rev_3m = np.sum(revenues, axis=0)
        assert (
            len(revenues) >= 100 and abs(rev_3m / rev_1m - 1 - coefficient) <= 0.00005
        )
    for month, *attributes, rev_1m, rev_3m in (row.values() for row in scored):
        if month in months:
            errors[month] += abs(
                rev_1m * (1 + segments[month, *attributes].pool_coeff) - rev_3m
            )

    baseline = run_sql(load_reference_sql(coefficient_backtest), sample_dir).to_pylist()
    assert months == {row["kpi_dt"] for row in baseline if row["n_scored"]} != set()
    for row in (row for row in baseline if row["n_scored"]):
        month_segments = [
            segment for segment in segments.values() if segment.kpi_dt == row["kpi_dt"]
        ]
        assert sum(segment.served_buyers for segment in month_segments) == row["buyers"]
        assert (
            sum(segment.fixed_error_usd for segment in month_segments)
            == row["abs_error_usd"]
        )
        assert (
            abs(
                sum(segment.pooled_error_usd for segment in month_segments)
                / errors[row["kpi_dt"]]
                - 1
            )
            < 0.001
        )


def test_each_attribute_value_gets_its_own_coefficient(spark):
    users = spark.range(300).selectExpr(
        "id AS user_id",
        "nullif(string(id), '7') AS country",
        "'' AS age_group",
        "'' AS gender",
        "struct(0.5D AS habit) AS signals",
        "1.0D + id % 17 AS label",
        "1.0D AS weight",
    )
    result = regression.with_prediction(users, users, "poisson")
    by_label = sorted(set(values(result.select("label", F.round("prediction", 6)))))
    assert len(by_label) == 17 and (np.diff(by_label, axis=0) > 0).all()


def make_users_by_country(spark, n_countries):
    """Create four users per country, with `country % 5` of them labeled 1."""
    return spark.range(4 * n_countries).selectExpr(
        "id AS user_id",
        "string(id DIV 4) AS country",
        "'' AS age_group",
        "'' AS gender",
        "struct(0.5D AS habit) AS signals",
        "double(id % 4 < id DIV 4 % 5) AS label",
        "1.0D AS weight",
    )


@pytest.mark.parametrize("family", regression.FAMILIES)
def test_separately_fitted_values_approximate_joint_fit(spark, family):
    users = make_users_by_country(spark, 200)
    joint_df, separate_df = (
        regression.with_prediction(users, users, family, joint_values=n)[
            "user_id", "prediction"
        ]
        for n in (600, 30)
    )
    assert dict(separate_df.collect()) == pytest.approx(
        dict(joint_df.collect()), abs=0.04
    )


def test_attribute_cardinality_can_exceed_solver_limit(spark):
    users = make_users_by_country(spark, 5000)
    result = regression.with_prediction(users, users, "binomial")
    ranges = result.groupBy(F.expr("user_id DIV 4 % 5")).agg(
        F.min("prediction"), F.max("prediction")
    )
    _, min_predictions, max_predictions = np.array(sorted(ranges.collect())).T
    assert (
        result.count() == 20_000 and (max_predictions[:-1] < min_predictions[1:]).all()
    )


def test_steady_high_volume_account_is_predicted_to_keep_spending(
    spark, make, sample_dir
):
    data = DataFolder(spark, sample_dir)
    # Synthetic account that pays 25 USD every hour, beyond the date range of the sample data.
    hourly_payments = spark.range(24 * 400).selectExpr(
        "'steady' || id",
        "'steady'",
        "25.00",
        "'completed'",
        "timestamp_ntz'2025-08-01' + make_dt_interval(0, int(id))",
    )
    users = data.users.union(make.similar_users("2025-08-01", "steady"))
    payments = data.payments.union(hourly_payments)
    result = spending.next_period_revenue(users, payments, APRIL)
    # The other top payer is the reseller, which registered too recently to be in the training set.
    top_payers = (
        payments.dropna().groupBy("user_id").count().orderBy(F.desc("count")).limit(2)
    )
    predicted, actual = columns(
        result.join(top_payers, "user_id"), "predicted_usd", "future_usd"
    )
    assert predicted == pytest.approx(actual, rel=0.3)


def test_lifetime_values_predict_holdout_quarter(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    users = lifetime.predict_lifetime_values(
        data.users, data.payments, date(2026, 3, 31), 91
    ).collect()
    sql = """SELECT user_id, coalesce(sum(amount), 0) AS usd FROM paid
        WHERE pay_date BETWEEN '2026-04-01' AND '2026-06-30' GROUP BY user_id"""
    holdout_usd = defaultdict(
        int, [tuple(row.values()) for row in run_fitting_query(sql, sample_dir)]
    )
    rows = [
        (
            user.paid_usd,
            holdout_usd[user.user_id],
            user.lifetime_usd,
            user.lower_usd,
            user.upper_usd,
        )
        for user in users
    ]
    paid, actual, expected, lower, upper = np.array(rows, dtype=float).T
    assert (expected - paid).sum() == pytest.approx(actual.sum(), rel=0.3)
    assert error(expected - paid, actual) <= 0.75 * error(actual.mean(), actual)
    assert (
        (lower - 0.005 <= paid + actual) & (paid + actual <= upper + 0.005)
    ).mean() >= 0.88


def test_edge_case_lifetime_values_are_complete_and_within_bounds(spark, odd_dir):
    result = queries.learn_lifetime_value(spark, odd_dir)
    paid, rate, p_active, order_value, expected, lower, upper = columns(
        result, *result.columns[1:-1]
    )
    assert len(paid) == len(
        run_fitting_query("FROM accounts WHERE reg_date < '2026-07-01'", odd_dir)
    )
    assert np.isfinite([rate, order_value, expected, upper]).all()
    assert ((0 <= p_active) & (p_active <= 1) & (rate >= 0) & (order_value > 0)).all()
    assert ((paid <= lower) & (lower <= expected) & (expected <= upper)).all()


def test_predicted_purchases_match_monte_carlo_simulation(spark):
    model = purchases.PurchaseModel(
        shape=0.8, days=6, leave=1.5, stay=4, welcome=3, half_life=90
    )
    user = spark.sql("SELECT 3 AS purchases, 40 AS observed_days")
    prediction = user.select(purchases.predict_purchases(model, 200)).first()[0]

    rng, n_samples = np.random.default_rng(0), 400_000
    rates = rng.gamma(model.shape + 3, 1 / model.exposure(40), n_samples)
    purchases_in_horizon = rng.poisson(
        rates * (model.exposure(240) - model.exposure(40))
    )
    purchases_until_churn = rng.geometric(
        rng.beta(model.leave, model.stay + 4, n_samples)
    )
    samples = np.minimum(purchases_in_horizon, purchases_until_churn)
    assert prediction == pytest.approx(
        ((samples > 0).mean(), samples.mean(), (samples**2).mean()), rel=0.01
    )
