"""Backtests that isolate coefficient error by using actual first-month revenue.

Each month in `months` is fitted on its historical cohort and evaluated on the buyers who
registered in that month. Tuning backtests compare several values of one rule in a single pass
over the payments.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.frames import single_column_df, union_by_name, union_with_label
from cohortcast.functions.money import apply_growth, or_zero, total, total_where
from cohortcast.functions.segments import priority
from cohortcast.models.pools import build_segment_pools
from cohortcast.operators.coefficients import (
    aggregate_buyer_cells,
    monthly_coefficients,
)
from cohortcast.operators.cohorts import explode_fit_months
from cohortcast.operators.joins import join_lookup
from cohortcast.operators.matching import with_best_segment, with_matches
from cohortcast.operators.revenue import buyers_between
from cohortcast.periods import cohort_window, shift_month
from cohortcast.rules import RULES, Rules
from cohortcast.workspace import checkpoint


def _buyers(
    users: DataFrame, payments: DataFrame, months: Sequence[date], rules: Rules
) -> DataFrame:
    """Return buyers registered from the earliest training cohort through the last of `months`."""
    cohort_start, _ = cohort_window(min(months), rules)
    return checkpoint(
        buyers_between(
            users, payments, cohort_start, shift_month(max(months), 1), rules
        )
    )


def _build_train_test_sets(
    users: DataFrame, payments: DataFrame, months: Sequence[date], rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return aggregated buyer cells for training and buyers registered in `months` for testing."""
    buyers = _buyers(users, payments, months, rules)
    cells = aggregate_buyer_cells(buyers, ["reg_month", *rules.attributes])
    return cells, buyers.where(F.col("reg_month").isin(*months))


def _best_segment_where(condition: Column) -> Column:
    return F.max(F.when(condition, F.col("segment")))


def _predict_trials(
    test_buyers: DataFrame,
    coefficients: DataFrame,
    trials: Mapping[object, Column],
    rules: Rules,
) -> DataFrame:
    """Return one row per buyer and `trial` with the `segment`, `predicted` revenue and `error`.

    `trials` maps each trial to an aggregate expression that selects a buyer's best segment.
    """
    best_segments = [
        F.struct(F.lit(trial).alias("trial"), best_segment.alias("segment"))
        for trial, best_segment in trials.items()
    ]
    return (
        with_matches(
            test_buyers,
            coefficients,
            F.array(*best_segments).alias("winners"),
            rules,
            how="left",
        )
        .select("reg_month", "rev_1m", "rev_3m", F.inline_outer("winners"))
        .withColumn(
            "predicted", apply_growth(F.col("rev_1m"), "segment.coeff_1m_to_3m")
        )
        .withColumn("error", F.col("predicted") - F.col("rev_3m"))
    )


def _revenue_aggregates() -> list[Column]:
    return [
        total("predicted").alias("predicted_usd"),
        total_where(F.isnotnull("segment"), "rev_3m").alias("actual_usd"),
        total(F.abs("error")).alias("abs_error_usd"),
    ]


def _compare_trials(
    test_buyers: DataFrame,
    coefficients: DataFrame,
    trial_column: str,
    trials: Mapping[object, Column],
    rules: Rules,
) -> DataFrame:
    """Return each trial's coverage and error metrics across all months, keyed by `trial_column`."""
    scored = _predict_trials(test_buyers, coefficients, trials, rules).dropna(
        subset="segment"
    )
    return (
        union_by_name(
            [scored, single_column_df(test_buyers.sparkSession, "trial", trials)]
        )
        .groupBy(F.col("trial").alias(trial_column))
        .agg(
            F.count("segment").alias("n_scored"),
            F.count_if(F.col("segment.specificity") == len(rules.attributes)).alias(
                "n_full_match"
            ),
            *_revenue_aggregates(),
            F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"),
        )
    )


def backtest_by_month(
    users: DataFrame, payments: DataFrame, months: Sequence[date], rules: Rules = RULES
) -> DataFrame:
    """Evaluate each month's fit against the actual three-month revenue of that month's buyers."""
    cells, test_buyers = _build_train_test_sets(users, payments, months, rules)
    coefficients = monthly_coefficients(cells, months, rules)
    predictions = _predict_trials(
        test_buyers, coefficients, {"as scored": F.max("segment")}, rules
    )
    return predictions.groupBy(F.col("reg_month").alias("kpi_dt")).agg(
        F.count("*").alias("buyers"),
        F.count("segment").alias("n_scored"),
        *_revenue_aggregates(),
    )


def backtest_by_threshold(
    users: DataFrame,
    payments: DataFrame,
    months: Sequence[date],
    thresholds: Sequence[int],
    rules: Rules = RULES,
) -> DataFrame:
    """Compute error metrics for each candidate value of `min_buyers`."""
    rules = replace(rules, min_buyers=min(thresholds))
    cells, test_buyers = _build_train_test_sets(users, payments, months, rules)
    trials = {
        threshold: _best_segment_where(F.col("segment.buyers") >= threshold)
        for threshold in thresholds
    }
    return _compare_trials(
        test_buyers,
        monthly_coefficients(cells, months, rules),
        "min_buyers",
        trials,
        rules,
    )


def backtest_by_attribute_order(
    users: DataFrame, payments: DataFrame, months: Sequence[date], rules: Rules = RULES
) -> DataFrame:
    """Compute error metrics for each `attribute_order` used to break ties in segment specificity."""
    cells, test_buyers = _build_train_test_sets(users, payments, months, rules)
    trials = {}
    for order in permutations(rules.attributes):
        rank = F.struct(
            "segment.specificity", priority([f"segment.{name}" for name in order])
        )
        trials[" > ".join(order)] = F.max_by("segment", rank)
    coefficients = monthly_coefficients(cells, months, rules)
    return _compare_trials(test_buyers, coefficients, "attribute_order", trials, rules)


def backtest_by_cohort_length(
    users: DataFrame,
    payments: DataFrame,
    months: Sequence[date],
    lengths: Sequence[int],
    rules: Rules = RULES,
) -> DataFrame:
    """Compute error metrics for each cohort length (`cohort_months`), keeping the end date fixed.

    A longer cohort makes more segments reliable, but includes older data.
    """
    end_offset = rules.cohort_months[1]
    rules_by_length = {
        length: replace(rules, cohort_months=(end_offset + length, end_offset))
        for length in lengths
    }
    cells, test_buyers = _build_train_test_sets(
        users, payments, months, rules_by_length[max(lengths)]
    )
    cells = checkpoint(cells)
    fits = {
        length: monthly_coefficients(cells, months, rules_by_length[length])
        for length in lengths
    }
    trials = {
        length: _best_segment_where(F.col("segment.length") == length)
        for length in lengths
    }
    return _compare_trials(
        test_buyers, union_with_label("length", fits), "cohort_months", trials, rules
    )


def backtest_by_pool(
    users: DataFrame, payments: DataFrame, months: Sequence[date], rules: Rules = RULES
) -> DataFrame:
    """Compare errors of learned pools and the fallback order per month and attribute combination.

    Each month's pools are learned from its own cohort. A month is excluded if its entire cohort
    has fewer than `min_buyers` buyers.
    """
    buyers = _buyers(users, payments, months, rules)
    test_buyers = buyers.where(F.col("reg_month").isin(*months)).withColumn(
        "kpi_dt", F.col("reg_month")
    )
    cell_key = F.struct("kpi_dt", *rules.attributes).alias("cell")
    pools = build_segment_pools(
        explode_fit_months(buyers, months, rules), test_buyers, rules
    )
    pools = pools.where(F.col("pool_buyers") >= rules.min_buyers).withColumn(
        "cell", cell_key
    )

    cells = aggregate_buyer_cells(buyers, ["reg_month", *rules.attributes])
    baseline = with_best_segment(
        test_buyers, monthly_coefficients(cells, months, rules), rules
    )
    coefficient_columns = {
        "fixed_error_usd": "coeff_1m_to_3m",
        "pooled_error_usd": "pool_coeff",
    }
    error_aggs = [
        total(
            F.abs(apply_growth(F.col("rev_1m"), coefficient) - F.col("rev_3m"))
        ).alias(name)
        for name, coefficient in coefficient_columns.items()
    ]
    matched_buyers = join_lookup(
        baseline.withColumn("cell", cell_key), pools["cell", "pool_coeff"], ["cell"]
    )
    cell_errors = matched_buyers.groupBy("cell").agg(
        F.count("*").alias("served_buyers"), *error_aggs
    )
    return pools.join(cell_errors, "cell", "left").select(
        "cell.*",
        F.col("buyers").alias("cohort_buyers"),
        F.zeroifnull("served_buyers").alias("served_buyers"),
        F.col("pool_no").cast("long").alias("pool_id"),
        "pool_coeff",
        *[or_zero(name).alias(name) for name in coefficient_columns],
    )
