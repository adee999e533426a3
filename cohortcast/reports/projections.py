"""Revenue projection reports. `scored` always refers to the output of `scoring.scored_users`."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.frames import union_with_label
from cohortcast.functions.money import (
    exact_forecast,
    or_zero,
    ratio,
    total,
    total_where,
)
from cohortcast.functions.segments import fallback_level, fallback_order
from cohortcast.functions.times import day_offset
from cohortcast.operators.coefficients import filter_reliable_segments
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.cube import roll_up
from cohortcast.operators.joins import find_heavy_keys, join_null_safe, join_salted
from cohortcast.operators.matching import with_best_segment
from cohortcast.operators.payments import counted_payments
from cohortcast.operators.revenue import aggregate_per_user, revenue_through
from cohortcast.operators.revisions import revisions_as_of
from cohortcast.operators.scoring import (
    match_users_to_segments,
    filter_valid_scores,
    with_projection,
)
from cohortcast.operators.timelines import to_validity_intervals, build_timeline
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.schemas import COEFFICIENT, SCORES_SCHEMA


def revenue_cube(scored: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Aggregate projected revenue by registration month and user attributes, with all rollups."""
    forecast = F.when(F.isnotnull("forecast_3m_usd"), exact_forecast())
    base_aggregates = scored.groupBy("reg_month", *rules.attributes).agg(
        F.count("*").alias("n_users"),
        F.count("forecast_3m_usd").alias("n_projected"),
        F.sum(forecast).alias("total_1m_usd"),
        F.sum("forecast_3m_usd").alias("total_3m_usd"),
    )
    metric_cols = ["n_users", "n_projected", "total_1m_usd", "total_3m_usd"]
    return roll_up(
        base_aggregates, metric_cols, rules.attributes, ["reg_month"]
    ).withColumns(
        {
            "total_1m_usd": F.coalesce("total_1m_usd", F.lit(0)).cast("decimal(28,6)"),
            "total_3m_usd": or_zero("total_3m_usd"),
        }
    )


def top_users(
    scored: DataFrame, n_users: int = 20, dimension: str = "country"
) -> DataFrame:
    """Return the top users by projected revenue per registration month and `dimension`.

    Each row includes the user's share of the group total. Totals are aggregated separately so
    Spark can apply the per-group limit before the shuffle instead of sorting a whole country in
    one task.
    """
    group_cols = ["reg_month", dimension]
    positive_scores = scored.where(F.col("forecast_3m_usd") > 0)
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("forecast_3m_usd"), "user_id"
    )
    ranked = positive_scores.withColumn("user_rank", F.row_number().over(rank_window))
    totals = positive_scores.groupBy(*group_cols).agg(
        F.sum("forecast_3m_usd").alias("group_usd")
    )
    share = ratio(F.col("forecast_3m_usd"), F.col("group_usd"))
    return join_null_safe(
        ranked.where(F.col("user_rank") <= n_users), totals, group_cols
    ).select(
        "user_id",
        *group_cols,
        "user_rank",
        "forecast_3m_usd",
        share.alias("group_share"),
    )


def fallback_usage(
    users: DataFrame,
    coefficients: DataFrame,
    dimension: str = "country",
    rules: Rules = RULES,
) -> DataFrame:
    """Count users at each fallback level; unmatched users are assigned the last level plus one."""
    matched = with_best_segment(
        filter_registered_users(users), coefficients, rules, how="left"
    )
    unmatched_level = F.lit(len(fallback_order(rules.attributes)) + 1)
    level = F.coalesce(
        fallback_level(F.col("segment.priority"), rules.attributes), unmatched_level
    )
    counts = matched.groupBy("reg_month", dimension, level.alias("fallback_level")).agg(
        F.count("*").alias("n_users")
    )
    group_total = F.sum("n_users").over(Window.partitionBy("reg_month", dimension))
    return counts.withColumn("user_share", F.col("n_users") / group_total)


def compute_coefficient_drift(
    scored: DataFrame, coefficients: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Compute each applied coefficient's month-over-month change and affected users and revenue."""
    join_keys = ["kpi_dt", *rules.attributes]
    applied_coefficients = scored.groupBy(
        *[f"segment.{name}" for name in join_keys], "coeff_1m_to_3m"
    ).agg(F.count("*").alias("n_users"), total("forecast_3m_usd").alias("total_3m_usd"))
    previous_coefficients = filter_reliable_segments(coefficients, rules).select(
        F.add_months("kpi_dt", 1).alias("kpi_dt"),
        *rules.attributes,
        F.col("coeff_1m_to_3m").alias("previous_coeff"),
    )
    change = (F.col("coeff_1m_to_3m") - F.col("previous_coeff")).try_cast(COEFFICIENT)
    return applied_coefficients.join(previous_coefficients, join_keys, "left").select(
        *join_keys,
        "coeff_1m_to_3m",
        "previous_coeff",
        change.alias("coeff_change"),
        "n_users",
        "total_3m_usd",
    )


def history(
    revisions: DataFrame,
    users: DataFrame,
    coefficients: DataFrame,
    rules: Rules = RULES,
) -> DataFrame:
    """Build each user's projection history as SCD Type 2 rows with `valid_from` and `valid_to`.

    Consecutive revisions with the same forecast are merged into one interval.
    """
    user_coefficients = match_users_to_segments(users, coefficients, rules).select(
        "user_id", "coeff_1m_to_3m"
    )
    skewed_keys = find_heavy_keys(revisions, ["user_id"])
    timeline = join_salted(
        build_timeline(revisions),
        user_coefficients,
        skewed_keys,
        "left",
        spread_by="calc_dt",
    )
    intervals = with_projection(to_validity_intervals(timeline))
    return intervals.select(
        "user_id",
        F.col("calc_dt").alias("valid_from"),
        "valid_to",
        *SCORES_SCHEMA.names[1:],
    )


def build_projection_bridge(snapshots: DataFrame) -> DataFrame:
    """Break down the change in projected revenue between period closes, per registration month.

    `snapshots` holds each user's projection at each `closed_on`. The opening total plus the `new`,
    `raised` and `lowered` changes equals the closing total. Null projections are treated as 0.
    """
    user_window = Window.partitionBy("user_id").orderBy("closed_on")
    changes = (
        snapshots.withColumn("closing", or_zero("forecast_3m_usd"))
        .withColumn("opening", F.lag("closing").over(user_window))
        .withColumn("change", F.col("closing") - or_zero("opening"))
    )
    change_conditions = {
        "new": F.isnull("opening"),
        "raised": F.col("closing") > F.col("opening"),
        "lowered": F.col("closing") < F.col("opening"),
    }
    return changes.groupBy("closed_on", "reg_month").agg(
        total("opening").alias("opening_usd"),
        *[
            total_where(condition, "change").alias(f"{kind}_usd")
            for kind, condition in change_conditions.items()
        ],
        total("closing").alias("closing_usd"),
        *[
            F.count_if(condition).alias(f"n_{kind}")
            for kind, condition in change_conditions.items()
        ],
    )


def compute_revenue_pacing(
    scored: DataFrame, payments: DataFrame, end_date: date, rules: Rules = RULES
) -> DataFrame:
    """Compare revenue to date with the projection for users still within their first three months."""
    since = end_date - timedelta(days=rules.target_day)
    before = end_date + timedelta(days=1)
    recent_users = (
        filter_registered_users(scored, since, before)
        .dropna(subset="forecast_3m_usd")
        .select("user_id", "reg_date", "forecast_3m_usd")
    )
    revenue_agg = {"paid_usd": or_zero(revenue_through(rules.target_day))}
    remaining = F.col("forecast_3m_usd") - F.col("paid_usd")
    return aggregate_per_user(
        recent_users,
        counted_payments(payments, rules, since, before),
        revenue_agg,
        "left",
    ).select(
        "user_id",
        day_offset(F.lit(end_date)).alias("age_days"),
        "forecast_3m_usd",
        "paid_usd",
        or_zero(F.when(remaining > 0, remaining)).alias("remaining_usd"),
        (remaining < 0).alias("is_ahead"),
    )


def compare_feeds(
    live: DataFrame,
    staged: DataFrame,
    users: DataFrame,
    coefficients: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    rules: Rules = RULES,
) -> DataFrame:
    """Compare coverage and projected revenue of the live and staged feeds per registration month.

    Both feeds are scored in one pass. Revenue is compared only for users with a valid projection
    in both.
    """
    feeds = {"live": live, "staged": staged}
    feed_filters = {name: F.col("feed") == name for name in feeds}
    latest_revisions = revisions_as_of(
        union_with_label("feed", feeds), ["user_id"], "feed", feed_filters
    )
    scored = with_projection(
        latest_revisions.join(
            match_users_to_segments(users, coefficients, rules), "user_id"
        )
    )
    pivot_exprs = [
        F.max(F.when(feed_filters[name], F.col("forecast_3m_usd"))).alias(name)
        for name in feeds
    ]
    in_both = F.isnotnull("live") & F.isnotnull("staged")
    return (
        filter_valid_scores(scored, limits)
        .groupBy("user_id", "reg_month")
        .agg(*pivot_exprs)
        .groupBy("reg_month")
        .agg(
            F.count_if(F.isnull("staged")).alias("only_live"),
            F.count_if(F.isnull("live")).alias("only_staged"),
            F.count_if(in_both).alias("in_both"),
            total_where(in_both, "live").alias("live_usd"),
            total_where(in_both, "staged").alias("staged_usd"),
            total(F.abs(F.col("staged") - F.col("live"))).alias("abs_diff_usd"),
            F.count_if(F.col("staged") > F.col("live")).alias("staged_higher"),
        )
    )


def preview_upsert(scored: DataFrame, projections: DataFrame) -> DataFrame:
    """Return the per-user outcome of upserting `scored` into `projections`, without writing."""
    existing, incoming = (
        df.select("user_id", F.struct("forecast_3m_usd").alias(name))
        for name, df in {"old": projections, "new": scored}.items()
    )
    outcome = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "keep")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("change")
    )
    old_forecast = F.col("old.forecast_3m_usd")
    new_forecast = F.coalesce("new", "old")["forecast_3m_usd"]
    return existing.join(incoming, "user_id", "full").select(
        "user_id",
        outcome.alias("outcome"),
        old_forecast.alias("old_forecast_3m_usd"),
        new_forecast.alias("new_forecast_3m_usd"),
        or_zero(or_zero(new_forecast) - or_zero(old_forecast)).alias("delta_usd"),
    )
