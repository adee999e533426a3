"""Trends in coefficients and user segment mix over time."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.money import growth, growth_coefficient, ratio
from cohortcast.operators.coefficients import TOTAL_COLUMNS, aggregate_buyer_cells
from cohortcast.operators.cohorts import (
    cohort_lags,
    explode_fit_months,
    filter_registered_users,
)
from cohortcast.operators.cube import unpivot_attributes, roll_up
from cohortcast.operators.revenue import buyers_between, cohort_buyers
from cohortcast.periods import cohort_window, shift_month
from cohortcast.rules import RULES, Rules


def fit_rolling_coefficients(
    users: DataFrame,
    payments: DataFrame,
    first_day: date,
    last_day: date,
    cohort_days: int = 60,
    group_col: str = "country",
    rules: Rules = RULES,
) -> DataFrame:
    """Fit a coefficient for each day on the latest `cohort_days` mature registration dates.

    Buyers are pre-aggregated by registration date, so only the totals are exploded across windows.
    """
    rules = replace(rules, attributes=(group_col,))
    min_lag = rules.target_day + 1
    max_lag = rules.target_day + cohort_days
    reg_start = first_day - timedelta(days=max_lag)
    reg_end = last_day - timedelta(days=min_lag - 1)
    totals_df = aggregate_buyer_cells(
        buyers_between(users, payments, reg_start, reg_end, rules),
        ["reg_date", group_col],
    )
    as_of_dates = F.sequence(
        F.date_add("reg_date", min_lag), F.date_add("reg_date", max_lag)
    )
    exploded_df = totals_df.withColumn("as_of_date", F.explode(as_of_dates))
    in_period_df = exploded_df.where(F.col("as_of_date").between(first_day, last_day))
    return roll_up(in_period_df, TOTAL_COLUMNS, [group_col], ["as_of_date"]).select(
        "as_of_date", group_col, growth_coefficient().alias("coeff_1m_to_3m"), "buyers"
    )


def change_attribution(
    users: DataFrame,
    payments: DataFrame,
    months: Sequence[date],
    group_col: str = "country",
    rules: Rules = RULES,
) -> DataFrame:
    """Decompose the month-over-month change in the overall coefficient by `group_col`.

    `mix_effect` comes from the change in a group's share of first-month revenue, and `rate_effect`
    from the change in its growth. Both use midpoint weights, so the decomposition has no residual.
    """
    rules = replace(rules, attributes=(group_col,))
    fit_months = sorted({*months, *(shift_month(month, -1) for month in months)})
    buyers_df = explode_fit_months(
        cohort_buyers(users, payments, fit_months, rules), fit_months, rules
    )
    month_window = Window.partitionBy("kpi_dt")
    share = ratio(F.col("rev_1m"), F.sum("rev_1m").over(month_window))
    metrics_df = aggregate_buyer_cells(buyers_df, ["kpi_dt", group_col]).withColumns(
        {"share": share, "growth": growth()}
    )

    # Each month is the "new" period in its own comparison and the "old" period in the next.
    periods = F.create_map(
        F.lit("new"), "kpi_dt", F.lit("old"), F.add_months("kpi_dt", 1)
    )
    pivot_exprs = [
        F.max(F.when(F.col("side") == side, F.col(metric))).alias(f"{side}_{metric}")
        for metric in ("share", "growth")
        for side in ("old", "new")
    ]
    old_share = F.col("old_share")
    new_share = F.col("new_share")
    has_old, has_new = (
        F.count(share_col).over(month_window) > 0
        for share_col in (old_share, new_share)
    )
    # If a group is missing from one month, fall back to its growth in the other.
    old_growth = F.coalesce("old_growth", "new_growth")
    new_growth = F.coalesce("new_growth", "old_growth")
    effects = {
        "old_growth": old_growth,
        "new_growth": new_growth,
        "mix_effect": (new_share - old_share) * (old_growth + new_growth) / 2,
        "rate_effect": (new_growth - old_growth) * (old_share + new_share) / 2,
    }
    return (
        metrics_df.select(
            group_col, "share", "growth", F.explode(periods).alias("side", "kpi_dt")
        )
        .where(F.col("kpi_dt").isin(*months))
        .groupBy("kpi_dt", group_col)
        .agg(*pivot_exprs)
        .withColumn("comparable", has_old & has_new)
        .where("comparable")
        .drop("comparable")
        .fillna(0.0, ["old_share", "new_share"])
        .withColumns(effects)
    )


def mix_shift(
    users: DataFrame, months: Sequence[date], rules: Rules = RULES
) -> DataFrame:
    """Measure the distribution shift between each month's new users and its fit cohort.

    `shift` is an attribute value's contribution to the population stability index (PSI). Counts
    are smoothed by adding 0.5, so it stays finite when a value is missing from one group.
    """
    reg_start, _ = cohort_window(min(months), rules)
    cohort_df = filter_registered_users(users, reg_start, shift_month(max(months), 1))
    counts_df = cohort_df.groupBy("reg_month", *rules.attributes).count()
    is_scored = F.col("lag") == 0
    attribute_counts_df = (
        unpivot_attributes(counts_df, ["reg_month", "count"], rules.attributes)
        .withColumn("lag", F.explode(F.lit([0, *cohort_lags(rules)])))
        .withColumn("kpi_dt", F.add_months("reg_month", "lag"))
        .where(F.col("kpi_dt").isin(*months))
        .groupBy("kpi_dt", "attribute_name", "attribute_value")
        .agg(
            F.sum(F.when(~is_scored, F.col("count")).otherwise(0)).alias("fit_users"),
            F.sum(F.when(is_scored, F.col("count")).otherwise(0)).alias("scored_users"),
        )
    )
    attribute_window = Window.partitionBy("kpi_dt", "attribute_name")
    fit_share, scored_share = (
        (F.col(count_col) + 0.5) / F.sum(F.col(count_col) + 0.5).over(attribute_window)
        for count_col in ("fit_users", "scored_users")
    )
    return attribute_counts_df.withColumn(
        "shift", (scored_share - fit_share) * F.ln(scored_share / fit_share)
    )
