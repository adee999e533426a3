"""Audits of a forecast feed's revision history."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.frames import single_column_df, union_by_name, union_with_label
from cohortcast.functions.forecasts import (
    is_valid_forecast,
    invalid_forecast_conditions,
)
from cohortcast.functions.money import total_where
from cohortcast.functions.times import (
    hour_start,
    hours_between,
    in_horizon,
    time_bucket,
    timestamp_ntz_literal,
)
from cohortcast.operators.cohorts import select_cohort_columns, filter_registered_users
from cohortcast.operators.payments import counted_payments
from cohortcast.operators.revenue import is_buyer, aggregate_per_user, revenue_through
from cohortcast.operators.revisions import current_revisions
from cohortcast.operators.timelines import build_timeline, with_previous_revision
from cohortcast.periods import as_utc
from cohortcast.rules import DEFAULT_LIMITS, RULES, Limits, Rules
from cohortcast.workspace import checkpoint


def replay_feed_checks(
    revisions: DataFrame,
    first_run: datetime,
    last_run: datetime,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Replay the feed's quality checks at every full hour from `first_run` to `last_run`.

    To avoid rebuilding each hourly batch, this computes each user's hourly delta to the counts,
    then takes a cumulative sum to get the totals at each run.
    """
    first_run = as_utc(first_run).replace(minute=0, second=0, microsecond=0)
    n_runs = (as_utc(last_run) - first_run) // timedelta(hours=1) + 1
    first_run_ts = timestamp_ntz_literal(first_run)
    runs = revisions.sparkSession.range(n_runs, numPartitions=1).select(
        (first_run_ts + F.make_dt_interval(hours=F.col("id").cast("int"))).alias(
            "run_at"
        )
    )
    history = revisions.where(
        F.col("calc_dt") <= hour_start(timestamp_ntz_literal(last_run))
    )
    next_hour = hour_start(
        F.col("calc_dt") + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND")
    )
    # Keep one row per user and run, so each user's window partition has at most `n_runs` rows.
    hourly_revisions = current_revisions(
        history.withColumn("run_at", F.greatest(next_hour, first_run_ts)), ["run_at"]
    )

    counters = {"batch_users": F.lit(True), **invalid_forecast_conditions(limits)}
    user_window = Window.partitionBy("user_id").orderBy("run_at")
    deltas = hourly_revisions.withColumns(
        {
            name: condition.eqNullSafe(True).cast("int")
            for name, condition in counters.items()
        }
    ).withColumns(
        {name: F.col(name) - F.lag(name, 1, 0).over(user_window) for name in counters}
    )
    run_deltas = (
        union_by_name([deltas, runs])
        .groupBy("run_at")
        .agg(
            *[F.sum(name).alias(name) for name in counters],
            F.max("calc_dt").alias("calc_dt"),
        )
    )
    # An unpartitioned window is safe here: there is one row per hour, regardless of feed size.
    cumulative_window = Window.orderBy("run_at")
    age_hours = hours_between(F.col("newest_calc_dt"), F.col("run_at"))
    all_valid = F.greatest(*invalid_forecast_conditions(limits)) == 0
    has_min_rows = F.col("batch_users") >= limits.min_rows
    return (
        run_deltas.fillna(0)
        .select(
            "run_at",
            *[F.sum(name).over(cumulative_window).alias(name) for name in counters],
            F.max("calc_dt").over(cumulative_window).alias("newest_calc_dt"),
        )
        .withColumn("is_stale", (age_hours > limits.stale_hours).eqNullSafe(True))
        .withColumn("passed", has_min_rows & all_valid & ~F.col("is_stale"))
    )


def find_feed_outages(
    feeds: Mapping[str, DataFrame],
    as_of: datetime,
    min_hours: int = 2,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find gaps longer than `min_hours` in each feed, including any still open at `as_of`.

    Such a gap cannot fit within a time bucket of `min_hours`, so only the first and last
    timestamps of each bucket need to be sorted.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    revisions = union_with_label("feed", feeds).where(F.col("calc_dt") <= as_of_ts)
    end_markers = single_column_df(revisions.sparkSession, "feed", feeds).withColumn(
        "calc_dt", as_of_ts
    )
    buckets = (
        union_by_name([revisions, end_markers])
        .groupBy("feed", time_bucket(F.col("calc_dt"), min_hours * 3600))
        .agg(F.min("calc_dt").alias("gap_end"), F.max("calc_dt").alias("last"))
    )
    gap_start = F.lag("last").over(Window.partitionBy("feed").orderBy("last"))
    gaps = checkpoint(
        buckets.select("feed", gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_hours", hours_between(F.col("gap_start"), F.col("gap_end")))
        .where(F.col("gap_hours") > min_hours)
        .withColumn("is_stale", F.col("gap_hours") > limits.stale_hours)
    )
    # The gaps are small enough to broadcast: each feed has at most one per `min_hours`.
    resumed = revisions.withColumnRenamed("calc_dt", "gap_end").join(
        F.broadcast(gaps), ["feed", "gap_end"]
    )
    user_count = F.count_distinct("user_id").alias("users_at_resume")
    return union_by_name([resumed, gaps]).groupBy(gaps.columns).agg(user_count)


def find_forecast_jumps(
    revisions: DataFrame, factor: float = 2, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find valid revisions that move a user's forecast `up` or `down` by more than `factor`."""
    valid_timeline = build_timeline(revisions.where(is_valid_forecast(limits)))
    forecast = F.col("forecast_1m_usd")
    previous = F.col("previous.forecast_1m_usd")
    direction = F.when(forecast > previous * factor, "up").when(
        forecast * factor < previous, "down"
    )
    changes = with_previous_revision(valid_timeline).select(
        "user_id",
        "calc_dt",
        "forecast_1m_usd",
        F.col("previous.calc_dt").alias("previous_calc_dt"),
        previous.alias("previous_usd"),
        direction.alias("direction"),
    )
    return changes.dropna(subset="direction")


def coverage(
    revisions: DataFrame,
    users: DataFrame,
    payments: DataFrame,
    by: str = "country",
    rules: Rules = RULES,
) -> DataFrame:
    """Summarize missing and outdated forecasts per registration month and `by` column.

    The quality gate only checks users in the feed and the age of the feed's latest revision.
    It misses buyers with no forecast (their first-month revenue is `unforecast_usd`) and users
    with a first-month charge dated after their last revision (counted in `n_behind`).
    """
    is_charge = in_horizon(rules.base_day) & (F.col("n_charges") > 0)
    measures = {
        "rev_1m": revenue_through(rules.base_day),
        "last_charge": F.max(F.when(is_charge, F.col("pay_date"))),
    }
    cohort = select_cohort_columns(filter_registered_users(users), [by])
    revision_stats = revisions.groupBy("user_id").agg(
        F.count("*").alias("n_revisions"),
        F.max("calc_dt").cast("date").alias("last_revision"),
    )
    is_buyer_without_forecast = is_buyer() & F.isnull("n_revisions")
    return (
        aggregate_per_user(
            cohort, counted_payments(payments, rules), measures, how="left"
        )
        .join(revision_stats, "user_id", "left")
        .groupBy("reg_month", by)
        .agg(
            F.count("*").alias("n_users"),
            F.count("n_revisions").alias("n_forecast"),
            F.count_if(F.col("last_charge") > F.col("last_revision")).alias("n_behind"),
            F.count_if(is_buyer()).alias("buyers"),
            F.count_if(is_buyer_without_forecast).alias("unforecast_buyers"),
            total_where(is_buyer(), "rev_1m").alias("buyer_usd"),
            total_where(is_buyer_without_forecast, "rev_1m").alias("unforecast_usd"),
        )
    )
