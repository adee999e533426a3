"""Revenue outlook for users still within their first three months."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.money import growth, growth_coefficient, ratio
from cohortcast.functions.segments import ANY
from cohortcast.functions.times import day_offset, in_horizon, month_start
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.cube import roll_up
from cohortcast.operators.payments import counted_payments
from cohortcast.operators.revenue import buyer_days, horizon_payments, user_days
from cohortcast.rules import RULES, Rules


def _build_development_triangle(
    users: DataFrame, payments: DataFrame, end_date: date, dimension: str, rules: Rules
) -> DataFrame:
    """Build a revenue development triangle by registration month, `dimension` and `day`.

    Days start at the end of the first month, and a rollup across `dimension` is included.
    `later_usd` is that day's revenue. `buyers` and `rev_1m` cover all buyers, while `seen_buyers`
    and `seen_1m` cover only those observed through that day.
    """
    before = end_date + timedelta(days=1)
    cohort = filter_registered_users(
        users, before=before - timedelta(days=rules.base_day)
    )
    is_first_month = in_horizon(rules.base_day)
    age_days = F.least(day_offset(F.lit(end_date)), F.lit(rules.target_day))
    # Group first-month revenue by current account age, and later revenue by payment day offset.
    base_aggregates = (
        buyer_days(cohort, counted_payments(payments, rules, before=before), rules)
        .withColumn("age", F.when(is_first_month, age_days))
        .groupBy(
            "reg_month",
            dimension,
            "age",
            F.when(~is_first_month, F.col("day_offset")).alias("day"),
        )
        .agg(
            F.count_if("is_first_day").alias("buyers"), F.sum("amount").alias("amount")
        )
    )
    is_later = F.isnull("age")
    is_observed = F.col("day") <= F.col("age")
    day_offsets = F.sequence(F.lit(rules.base_day), F.lit(rules.target_day))
    metrics = {
        "later_usd": F.when(is_later, F.col("amount")).otherwise(0),
        "rev_1m": F.when(is_later, 0).otherwise(F.col("amount")),
        "seen_1m": F.when(is_observed, F.col("amount")).otherwise(0),
        "seen_buyers": F.when(is_observed, F.col("buyers")).otherwise(0),
    }
    exploded = base_aggregates.withColumn(
        "day", F.explode(F.when(is_later, F.array("day")).otherwise(day_offsets))
    )
    return roll_up(
        exploded.withColumns(metrics),
        ["buyers", *metrics],
        [dimension],
        ["reg_month", "day"],
    )


def nowcast(
    users: DataFrame,
    payments: DataFrame,
    end_date: date,
    dimension: str = "country",
    rules: Rules = RULES,
) -> DataFrame:
    """Estimate the final growth coefficient of each registration cohort before it matures.

    The monthly fit lags registration by at least four months. This estimate uses the additive
    loss reserving method: each unobserved day adds the growth that earlier buyers had on that
    day. If a `dimension` value has too few buyers observed through a day, it falls back to the
    overall rate. Users are included once their first month is complete. For a mature cohort,
    `nowcast_coeff` equals `coeff_so_far`.
    """
    segment_window = Window.partitionBy("day", dimension)
    overall_window = Window.partitionBy("day")
    rate = ratio(
        F.sum("later_usd").over(segment_window), F.sum("seen_1m").over(segment_window)
    )
    segment_rate = F.when(
        F.sum("seen_buyers").over(segment_window) >= rules.min_buyers, F.col("rate")
    )
    overall_rate = F.max(F.when(F.col(dimension) == ANY, F.col("rate"))).over(
        overall_window
    )
    unobserved_share = 1 - ratio(F.col("seen_1m"), F.col("rev_1m"))
    cohort_totals = (
        _build_development_triangle(users, payments, end_date, dimension, rules)
        .withColumn("rate", rate)
        .withColumn(
            "to_come",
            unobserved_share * F.coalesce(segment_rate, overall_rate, F.lit(0.0)),
        )
        .groupBy("reg_month", dimension, "buyers", "rev_1m")
        .agg(F.sum("later_usd").alias("later_usd"), F.sum("to_come").alias("to_come"))
        .withColumn("rev_3m", F.col("rev_1m") + F.col("later_usd"))
    )
    return cohort_totals.select(
        "reg_month",
        dimension,
        "buyers",
        growth_coefficient().alias("coeff_so_far"),
        (growth() + F.col("to_come")).alias("nowcast_coeff"),
    )


def _daily_revenue(
    users: DataFrame, payments: DataFrame, before: date, rules: Rules
) -> DataFrame:
    """Sum mature users' three-month revenue by `day_offset`, keeping only positive totals."""
    clean_payments = horizon_payments(payments, None, before, rules)
    return (
        user_days(filter_registered_users(users, before=before), clean_payments)
        .where(in_horizon(rules.target_day))
        .groupBy("day_offset")
        .agg(F.sum("amount").alias("usd"))
        .where(F.col("usd") > 0)
    )


def phase_remaining_revenue(
    pacing: DataFrame,
    users: DataFrame,
    payments: DataFrame,
    end_date: date,
    dimension: str = "country",
    rules: Rules = RULES,
) -> DataFrame:
    """Allocate `remaining_usd` from `pacing` to the calendar months in which it is expected.

    Each user's remaining revenue is distributed over their remaining days in proportion to mature
    users' daily revenue, so the monthly amounts sum to the remaining total. If no days remain, or
    none has historical revenue, the full amount goes to the last day of the three-month horizon.
    """
    before = end_date - timedelta(days=rules.target_day - 1)
    # Small enough to broadcast: at most one row per day of the horizon.
    daily_weights = F.broadcast(_daily_revenue(users, payments, before, rules))
    group_cols = ["reg_date", "reg_month", "age_days", dimension]
    is_last_day = F.col("day_offset") == rules.target_day
    share = ratio(
        F.zeroifnull("usd"), F.sum("usd").over(Window.partitionBy(group_cols))
    )
    pay_month = month_start(F.date_add("reg_date", "day_offset"))
    return (
        pacing.join(filter_registered_users(users), "user_id")
        .groupBy(group_cols)
        .agg(F.sum("remaining_usd").alias("remaining_usd"))
        .withColumn(
            "day_offset", F.explode(F.sequence(F.lit(0), F.lit(rules.target_day)))
        )
        .where((F.col("day_offset") > F.col("age_days")) | is_last_day)
        .join(daily_weights, "day_offset", "left")
        .withColumn("share", F.coalesce(share, is_last_day.cast("double")))
        .groupBy(pay_month.alias("pay_month"), "reg_month", dimension)
        .agg(F.sum(F.col("remaining_usd") * F.col("share")).alias("expected_usd"))
    )
