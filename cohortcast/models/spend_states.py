"""A Markov chain over spend states that projects revenue per new user beyond the observed data."""

from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from cohortcast.frames import from_values
from cohortcast.functions.money import or_zero
from cohortcast.functions.times import day_offset
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.payments import counted_payments
from cohortcast.operators.revenue import user_days
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import schema

STATE_PROJECTION_SCHEMA = schema(
    period_no=IntegerType(),
    spend_state=IntegerType(),
    user_share=DoubleType(),
    expected_usd=DoubleType(),
)


def _spend_state(revenue: Column, thresholds: Sequence[float]) -> Column:
    return sum((revenue > threshold).cast("int") for threshold in thresholds)


def _count_transitions(
    users: DataFrame,
    payments: DataFrame,
    last_day: date,
    period_days: int,
    thresholds: Sequence[float],
    rules: Rules,
) -> DataFrame:
    """Count completed user periods and sum revenue by `is_first`, `state` and `next_state`."""
    before = last_day + timedelta(days=1)
    cohort = filter_registered_users(
        users, before=before - timedelta(days=period_days - 1)
    ).withColumn("n_periods", F.floor(day_offset(F.lit(before)) / period_days))
    revenue_entry = F.when(F.col("period") >= 0, F.struct("period", "amount"))
    periods = (
        user_days(cohort, counted_payments(payments, rules, before=before), how="left")
        .groupBy(
            "user_id",
            "n_periods",
            F.floor(F.col("day_offset") / period_days).alias("period"),
        )
        .agg(F.sum("amount").alias("amount"))
        .groupBy("user_id", "n_periods")
        .agg(F.map_from_entries(F.collect_list(revenue_entry)).alias("paid"))
        .withColumn("period", F.explode(F.sequence(F.lit(0), F.col("n_periods") - 1)))
    )
    period = F.col("period")
    revenue, next_revenue = (
        or_zero(F.try_element_at("paid", key)) for key in (period, period + 1)
    )
    return periods.groupBy(
        (period == 0).alias("is_first"),
        _spend_state(revenue, thresholds).alias("state"),
        F.when(
            period + 1 < F.col("n_periods"), _spend_state(next_revenue, thresholds)
        ).alias("next_state"),
    ).agg(F.count("*").alias("n"), F.sum(revenue).cast("double").alias("usd"))


def project_states(
    users: DataFrame,
    payments: DataFrame,
    last_day: date,
    n_periods: int = 12,
    period_days: int = 30,
    thresholds: Sequence[float] = (0, 10, 50),
    rules: Rules = RULES,
) -> DataFrame:
    """Project a new user's probability and expected revenue for each spend state and period.

    A period's state is the number of `thresholds` that its revenue exceeds. States with no observed
    outgoing transitions are absorbing. Spark aggregates all users to a few dozen counts, and the
    chain is computed from those on the driver.
    """
    n_states = len(thresholds) + 1
    initial_counts, period_counts, total_usd = np.zeros((3, n_states))
    transitions = np.zeros((n_states, n_states))
    for row in _count_transitions(
        users, payments, last_day, period_days, thresholds, rules
    ).collect():
        initial_counts[row.state] += row.n * row.is_first
        period_counts[row.state] += row.n
        total_usd[row.state] += row.usd
        if row.next_state is not None:
            transitions[row.state, row.next_state] += row.n
    transitions += np.diag(transitions.sum(axis=1) == 0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    mean_usd = total_usd / np.maximum(period_counts, 1)

    projection = []
    for period_no in range(n_periods if initial_counts.any() else 0):
        shares = (
            initial_counts
            @ np.linalg.matrix_power(transitions, period_no)
            / initial_counts.sum()
        )
        projection += [
            (period_no, state, share, share * mean_usd[state])
            for state, share in enumerate(shares)
        ]
    return from_values(users.sparkSession, projection, STATE_PROJECTION_SCHEMA)
