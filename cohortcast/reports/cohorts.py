"""Cohort conversion and cumulative revenue reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.money import growth_coefficient, or_zero, total_where
from cohortcast.functions.times import (
    day_offset,
    in_horizon,
    month_start,
    timestamp_ntz_literal,
)
from cohortcast.operators.coefficients import filter_reliable_segments
from cohortcast.operators.cohorts import (
    select_cohort_columns,
    mature_cohort,
    filter_registered_users,
)
from cohortcast.operators.cube import roll_up
from cohortcast.operators.payments import completed, counted_payments
from cohortcast.operators.revenue import (
    buyer_days,
    daily_totals,
    horizon_payments,
    is_buyer,
    aggregate_per_user,
    user_days,
    with_actuals,
)
from cohortcast.periods import cohort_window, month_of
from cohortcast.rules import RULES, Rules


def daily_segment_revenue(
    users: DataFrame, payments: DataFrame, kpi_dt: date, rules: Rules = RULES
) -> DataFrame:
    """Return each reliable segment's buyer count and `daily_usd` revenue array, from day 0."""
    clean_payments = horizon_payments(payments, *cohort_window(kpi_dt, rules), rules)
    base_aggregates = (
        buyer_days(mature_cohort(users, kpi_dt, rules), clean_payments, rules)
        .groupBy("day_offset", *rules.attributes)
        .agg(
            F.count_if("is_first_day").alias("buyers"), F.sum("amount").alias("amount")
        )
    )
    revenue_by_day = F.map_from_entries(
        F.collect_list(F.struct("day_offset", "amount"))
    )
    segments = (
        roll_up(base_aggregates, ["buyers", "amount"], rules.attributes, ["day_offset"])
        .groupBy(*rules.attributes)
        .agg(F.sum("buyers").alias("buyers"), revenue_by_day.alias("by_day"))
    )
    day_offsets = F.sequence(F.lit(0), F.lit(rules.target_day))
    daily_usd = F.transform(
        day_offsets, lambda day: or_zero(F.try_element_at("by_day", day))
    )
    return (
        filter_reliable_segments(segments, rules)
        .withColumn("daily_usd", daily_usd)
        .drop("by_day")
    )


def growth_curves(
    users: DataFrame, payments: DataFrame, kpi_dt: date, rules: Rules = RULES
) -> DataFrame:
    """Compute `cumulative_usd` and `growth` by day for each reliable segment.

    Growth is relative to first-month revenue: it is 0 on the last day of the first month and
    equals the segment's coefficient at the end of the horizon.
    """
    daily_revenue = daily_segment_revenue(users, payments, kpi_dt, rules).select(
        *rules.attributes, F.posexplode("daily_usd").alias("day_offset", "amount")
    )
    segment_window = Window.partitionBy(*rules.attributes)
    revenue_exprs = {
        "cumulative_usd": or_zero(
            F.sum("amount").over(segment_window.orderBy("day_offset"))
        ),
        "rev_1m": F.sum(F.when(in_horizon(rules.base_day), F.col("amount"))).over(
            segment_window
        ),
    }
    curves = daily_revenue.withColumns(revenue_exprs).withColumn(
        "growth", growth_coefficient("cumulative_usd")
    )
    return curves.drop("amount", "rev_1m")


def revenue_triangle(
    users: DataFrame,
    payments: DataFrame,
    start_month: date,
    end_date: date,
    rules: Rules = RULES,
) -> DataFrame:
    """Aggregate payers and revenue by registration month and calendar month through `end_date`."""
    since = month_of(start_month)
    before = end_date + timedelta(days=1)
    cohort = filter_registered_users(users, since, before)
    month_offset = F.months_between(month_start("pay_date"), "reg_month").cast("int")
    monthly_revenue = (
        user_days(cohort, counted_payments(payments, rules, since, before))
        .where(F.col("day_offset") >= 0)
        .groupBy("user_id", "reg_month", month_offset.alias("month_offset"))
        .agg(F.sum("n_charges").alias("n_charges"), F.sum("amount").alias("amount"))
        .groupBy("reg_month", "month_offset")
        .agg(
            F.count_if(F.col("n_charges") > 0).alias("payers"),
            F.sum("amount").alias("amount"),
        )
    )
    age_months = F.months_between(F.lit(month_of(end_date)), "reg_month").cast("int")
    cohort_sizes = cohort.groupBy("reg_month").agg(F.count("*").alias("cohort_users"))
    month_spine = cohort_sizes.withColumn(
        "month_offset", F.explode(F.sequence(F.lit(0), age_months))
    )
    cumulative_window = Window.partitionBy("reg_month").orderBy("month_offset")
    return month_spine.join(
        monthly_revenue, ["reg_month", "month_offset"], "left"
    ).select(
        "reg_month",
        "month_offset",
        "cohort_users",
        F.coalesce("payers", F.lit(0)).alias("payers"),
        or_zero("amount").alias("revenue_usd"),
        or_zero(F.sum("amount").over(cumulative_window)).alias("cumulative_usd"),
    )


def conversion(
    users: DataFrame,
    payments: DataFrame,
    before: date,
    dimension: str = "country",
    rules: Rules = RULES,
) -> DataFrame:
    """Summarize buyers and late payers by registration month and `dimension`.

    Late payers convert after their first month and are excluded from the fit.
    """
    cohort = select_cohort_columns(
        filter_registered_users(users, before=before), [dimension]
    )
    revenue = with_actuals(cohort, payments, before, rules)
    is_late_payer = ~is_buyer() & (F.col("rev_3m") > 0)
    summary = revenue.groupBy("reg_month", dimension).agg(
        F.count("*").alias("n_users"),
        F.count_if(is_buyer()).alias("buyers"),
        F.count_if(is_late_payer).alias("late_payers"),
        total_where(is_buyer(), "rev_3m").alias("buyer_rev_3m"),
        total_where(is_late_payer, "rev_3m").alias("late_rev_3m"),
    )
    return summary.withColumn("buyer_share", F.col("buyers") / F.col("n_users"))


def time_to_first_payment(
    users: DataFrame,
    payments: DataFrame,
    end_date: date,
    dimension: str = "age_group",
    rules: Rules = RULES,
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of users yet to pay, by day and `dimension`.

    Users who have not paid by `end_date` are right-censored, so recent cohorts contribute their
    observed days without biasing the estimate.
    """
    before = end_date + timedelta(days=1)
    is_charge = in_horizon(rules.target_day) & (F.col("n_charges") > 0)
    first_payment_agg = {"first_day": F.min(F.when(is_charge, F.col("day_offset")))}
    clean_payments = counted_payments(payments, rules, before=before)
    cohort = select_cohort_columns(
        filter_registered_users(users, before=before), [dimension]
    )
    exit_day = F.least(
        "first_day", day_offset(F.lit(end_date)), F.lit(rules.target_day)
    )
    exit_counts = (
        aggregate_per_user(cohort, clean_payments, first_payment_agg, how="left")
        .groupBy(dimension, exit_day.alias("exit_day"))
        .agg(F.count("*").alias("n_users"), F.count("first_day").alias("n_paid"))
    )
    first_payers = F.when(
        F.col("day_offset") == F.col("exit_day"), F.col("n_paid")
    ).otherwise(0)
    risk_table = (
        exit_counts.withColumn(
            "day_offset", F.explode(F.sequence(F.lit(0), "exit_day"))
        )
        .groupBy(dimension, "day_offset")
        .agg(
            F.sum("n_users").alias("at_risk"), F.sum(first_payers).alias("first_payers")
        )
    )
    daily_survival_rate = 1 - F.col("first_payers") / F.col("at_risk")
    cumulative_window = Window.partitionBy(dimension).orderBy("day_offset")
    return risk_table.withColumn(
        "unpaid_share", F.product(daily_survival_rate).over(cumulative_window)
    )


def active_payers(
    users: DataFrame,
    payments: DataFrame,
    start_date: date,
    end_date: date,
    window_days: int = 31,
    dimension: str = "country",
    rules: Rules = RULES,
) -> DataFrame:
    """Compute a rolling distinct count of payers for each `as_of_date`, by `dimension` and overall.

    Each payment date starts an active interval that ends after `window_days` or on the user's next
    payment date, whichever comes first. A user's intervals never overlap, so summing them gives an
    exact distinct count without an approximate sketch.
    """
    since = start_date - timedelta(days=window_days - 1)
    charges = completed(payments, rules).where(
        (F.col("amount") > 0)
        & (F.col("created_at") >= timestamp_ntz_literal(since))
        & (F.col("created_at") < timestamp_ntz_literal(end_date + timedelta(days=1)))
    )
    next_pay_date = F.lead("pay_date").over(
        Window.partitionBy("user_id").orderBy("pay_date")
    )
    active_intervals = (
        daily_totals(charges)
        .join(users, "user_id")
        .withColumn(
            "spell_end", F.least(next_pay_date, F.date_add("pay_date", window_days))
        )
        .groupBy(dimension, "pay_date", "spell_end")
        .agg(F.count("*").alias("payers"))
    )
    active_date = F.explode(F.sequence("pay_date", F.date_sub("spell_end", 1)))
    daily_payers = active_intervals.withColumn("as_of_date", active_date)
    payers_in_period = daily_payers.where(
        F.col("as_of_date").between(start_date, end_date)
    )
    return roll_up(payers_in_period, ["payers"], [dimension], ["as_of_date"])
