"""Prediction intervals for the three-month revenue of users who have not yet matured.

An interval is the user's revenue to date plus percentiles of the remaining revenue. The percentiles
come from snapshots of mature users at a similar account age and projection size, so they remain
valid even if the upstream model is biased.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.money import or_zero
from cohortcast.functions.times import day_offset
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.revenue import (
    horizon_payments,
    aggregate_per_user,
    revenue_through,
)
from cohortcast.operators.revisions import current_revisions, revisions_as_of
from cohortcast.operators.scoring import (
    match_users_to_segments,
    filter_valid_scores,
    with_projection,
)
from cohortcast.rules import RULES, Rules
from cohortcast.workspace import checkpoint

# Snapshot ages in days since registration. They are denser early on, when most revenue arrives.
AGES = (0, 1, 3, 7, 14, 21, 30, 45, 60, 75, 85, 89)
# The rank error of an interval bound is at most the number of users divided by this value.
QUANTILE_ACCURACY = 500
PEER_GROUP_KEY = ["age_band", "has_paid", "size_band"]


def build_age_snapshots(
    revisions: DataFrame,
    users: DataFrame,
    coefficients: DataFrame,
    payments: DataFrame,
    before: date,
    rules: Rules = RULES,
) -> DataFrame:
    """Build a snapshot at each age in `AGES` for every user registered before `before`.

    Each row has `age_days`, the valid `forecast_3m_usd` and the `paid_usd` as of that day, and
    the user's actual `rev_3m`.
    """
    matched_users = match_users_to_segments(
        filter_registered_users(users, before=before), coefficients, rules
    )
    revenue_aggs = {
        "paid": F.array(*[or_zero(revenue_through(age)) for age in AGES]),
        "rev_3m": or_zero(revenue_through(rules.target_day)),
    }
    eligible_payments = horizon_payments(payments, None, before, rules)
    mature_users = aggregate_per_user(
        matched_users["user_id", "reg_date", "coeff_1m_to_3m"],
        eligible_payments,
        revenue_aggs,
        "left",
    )
    # Only one revision per user per day is needed, and deduplicating avoids skew in the join.
    daily_revisions = current_revisions(
        revisions.withColumn("day", F.col("calc_dt").cast("date")), ["day"]
    )
    as_of_conditions = {age: day_offset("day") <= age for age in AGES}
    user_revisions = daily_revisions.join(mature_users, "user_id")
    effective_revisions = revisions_as_of(
        user_revisions, mature_users.columns, "age_days", as_of_conditions
    )
    paid_to_date = F.map_from_arrays(F.lit(list(AGES)), "paid")[F.col("age_days")]
    return (
        filter_valid_scores(with_projection(effective_revisions))
        .withColumn("paid_usd", paid_to_date)
        .drop("paid")
    )


def with_prediction_intervals(
    open_projections: DataFrame,
    age_snapshots: DataFrame,
    confidence: float = 0.8,
    min_users: int = 100,
) -> DataFrame:
    """Add `lower_usd` and `upper_usd` to `open_projections`, using `build_age_snapshots` output.

    Peer groups are defined by account age, payment status and revenue size. A group with fewer
    than `min_users` users falls back to a coarser rollup, dropping size first, then payment
    status, then age. Both bounds are null if there are no mature users.
    """
    tail_probability = (1 - confidence) / 2
    scaled_remainder = (F.col("rev_3m") - F.col("paid_usd")) / _revenue_scale()
    bounds = F.percentile_approx(
        scaled_remainder, [tail_probability, 1 - tail_probability], QUANTILE_ACCURACY
    )
    # Small enough to broadcast: at most two rows per age and log2 size band (a monetary total
    # spans 94 bands), plus rollups.
    peer_bounds = checkpoint(
        _with_peer_group(age_snapshots)
        .rollup(*PEER_GROUP_KEY)
        .agg(F.count("*").alias("n_users"), bounds.alias("found"))
        .where(F.isnull(PEER_GROUP_KEY[0]) | (F.col("n_users") >= min_users))
    )
    overall_bounds = (
        peer_bounds.where(F.isnull(PEER_GROUP_KEY[0])).select("found").scalar()
    )
    with_bounds = _with_peer_group(open_projections).withColumn("ends", overall_bounds)
    for depth in range(1, len(PEER_GROUP_KEY) + 1):
        level_bounds = peer_bounds.where(
            F.coalesce(*PEER_GROUP_KEY[depth:], F.lit(None)).isNull()
        )
        with_bounds = with_bounds.join(
            F.broadcast(level_bounds[*PEER_GROUP_KEY[:depth], "found"]),
            PEER_GROUP_KEY[:depth],
            "left",
        )
        with_bounds = with_bounds.withColumn("ends", F.coalesce("found", "ends")).drop(
            "found"
        )
    lower, upper = (
        F.col("paid_usd") + F.col("ends")[index] * _revenue_scale() for index in (0, 1)
    )
    return with_bounds.select(
        *open_projections.columns, lower.alias("lower_usd"), upper.alias("upper_usd")
    )


def _revenue_scale() -> Column:
    return F.greatest("forecast_3m_usd", "paid_usd", F.lit(0)).cast("double") + 1


def _with_peer_group(users: DataFrame) -> DataFrame:
    age_band = F.array_max(
        F.filter(F.lit(list(AGES)), lambda age: age <= F.col("age_days"))
    )
    key_columns = (
        age_band,
        (F.col("paid_usd") > 0).cast("int"),
        F.floor(F.log2(_revenue_scale())),
    )
    return users.withColumns(dict(zip(PEER_GROUP_KEY, key_columns, strict=True)))
