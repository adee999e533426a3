"""Audits that support the review and sign-off of a month's coefficients."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.frames import single_column_df, union_by_name
from cohortcast.functions.money import growth_coefficient, or_zero, total, total_where
from cohortcast.functions.times import (
    day_offset,
    in_horizon,
    seconds_between,
    timestamp_ntz_literal,
)
from cohortcast.operators.coefficients import (
    aggregate_buyer_cells,
    cell_coefficients,
    differs,
    compare_coefficient_tables,
)
from cohortcast.operators.cohorts import (
    select_cohort_columns,
    mature_cohort,
    filter_registered_users,
    with_registration,
)
from cohortcast.operators.payments import (
    DEDUP_ORDER,
    group_by_payment_id,
    completed,
    is_completed,
    payment_rank,
    with_pay_date,
)
from cohortcast.operators.revenue import horizons, is_buyer, aggregate_per_user
from cohortcast.periods import cohort_window
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import COEFFICIENT

SECONDS_PER_DAY = 86_400


def reconcile(fitted: DataFrame, stored: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Compare a month's refitted and stored coefficients, with a `verdict` per segment."""
    tables = {
        source: df.withColumnRenamed("kpi_dt", f"{source}_month")
        for source, df in {"fitted": fitted, "stored": stored}.items()
    }
    verdict = (
        F.when(F.isnull("stored_month"), "only_fitted")
        .when(F.isnull("fitted_month"), "only_stored")
        .when(differs("fitted", "stored"), "differs")
        .otherwise("match")
    )
    return compare_coefficient_tables(rules.attributes, **tables).select(
        *rules.attributes,
        "fitted_coeff",
        "stored_coeff",
        (F.col("fitted_coeff") - F.col("stored_coeff"))
        .try_cast(COEFFICIENT)
        .alias("coeff_diff"),
        "fitted_buyers",
        "stored_buyers",
        verdict.alias("verdict"),
    )


def _in_cohort(kpi_dt: date, rules: Rules) -> Column:
    cohort_start, cohort_end = cohort_window(kpi_dt, rules)
    return (
        (F.col("reg_date") >= cohort_start) & (F.col("reg_date") < cohort_end)
    ).eqNullSafe(True)


def _aggregate_daily_payments(payments: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate all events by the user and date of the row kept when deduplicating their id.

    `kept_rows` and `kept_usd` cover the deduplicated rows; `all_rows` and `all_usd` include
    duplicates. Events that are not `completed` are aggregated into a single row.
    """
    events = with_pay_date(payments).withColumn("completed", is_completed(rules))
    per_payment = group_by_payment_id(events, "completed").agg(
        F.min(F.when(F.col("completed"), payment_rank())).alias("kept"),
        F.count("*").alias("n_rows"),
        F.sum("amount").alias("amount"),
    )
    return per_payment.groupBy("completed", "kept.user_id", "kept.pay_date").agg(
        F.count("kept").alias("kept_rows"),
        total("kept.amount").alias("kept_usd"),
        F.sum("n_rows").alias("all_rows"),
        total("amount").alias("all_usd"),
    )


def exclusion_waterfall(
    users: DataFrame, payments: DataFrame, kpi_dt: date, rules: Rules = RULES
) -> DataFrame:
    """Summarize all raw payment rows by the first reason, if any, that excludes them from a fit.

    The last two output rows cover the included payments and determine the all-users coefficient.
    """
    in_first_month = in_horizon(rules.base_day)
    rev_1m = F.sum(F.when(in_first_month, F.col("kept_usd"))).over(
        Window.partitionBy("user_id")
    )
    reasons = {
        "not_completed": ~F.col("completed"),
        "duplicate": F.col("is_repeat"),
        "unknown_user": F.isnull("known"),
        "outside_cohort": ~_in_cohort(kpi_dt, rules),
        "undated": F.isnull("pay_date"),
        "before_registration": F.col("day_offset") < 0,
        "after_horizon": F.col("day_offset") > rules.target_day,
        "not_buyer": ~is_buyer(),
        "first_month": in_first_month,
        "later_months": F.lit(True),
    }
    first_reason = F.coalesce(
        *[F.when(condition, name) for name, condition in reasons.items()]
    )
    deduplicated_columns = [F.lit(False), "kept_rows", "kept_usd"]
    duplicate_columns = [
        F.lit(True),
        F.col("all_rows") - F.col("kept_rows"),
        or_zero(F.col("all_usd") - F.col("kept_usd")),
    ]
    classified = (
        _aggregate_daily_payments(payments, rules)
        .join(
            with_registration(users).withColumn("known", F.lit(True)), "user_id", "left"
        )
        .withColumn("day_offset", day_offset())
        .withColumn("rev_1m", rev_1m)
        .select(
            "*",
            F.stack(F.lit(2), *deduplicated_columns, *duplicate_columns).alias(
                "is_repeat", "n_rows", "usd"
            ),
        )
        .select(first_reason.alias("reason"), "n_rows", "usd")
    )
    all_reasons = single_column_df(users.sparkSession, "reason", reasons).withColumn(
        "n_rows", F.lit(0)
    )
    reason_order = F.array_position(F.lit(list(reasons)), F.col("reason")).cast("int")
    return (
        union_by_name([classified, all_reasons])
        .groupBy(reason_order.alias("reason_order"), "reason")
        .agg(F.sum("n_rows").alias("n_rows"), total("usd").alias("total_usd"))
        .orderBy("reason_order")
    )


def _counted_payments_with_daily_totals(
    payments: DataFrame, in_date_range: Column, rules: Rules
) -> DataFrame:
    """Return deduplicated completed payments, plus per-user daily totals flagged `is_total`.

    The totals cover completed rows matching `in_date_range`, including duplicates. A single
    aggregation groups rows both by payment id and by user and day, so the payments are read and
    shuffled only once.
    """
    dedup_order = (*DEDUP_ORDER, "created_at")
    is_total = F.col("is_total")
    total_flags = F.when(in_date_range, F.lit([False, True])).otherwise(F.lit([False]))
    group_key = F.when(is_total, F.col("user_id")).otherwise(F.col("payment_id"))
    aggregated = (
        completed(payments, rules)
        .withColumn("is_total", F.explode(total_flags))
        .groupBy(
            F.hash(group_key), group_key, F.when(is_total, F.col("pay_date")), is_total
        )
        .agg(
            F.min(payment_rank(dedup_order)).alias("kept"),
            F.sum("amount").alias("total"),
        )
    )
    amount = (
        F.when(is_total, F.col("total")).otherwise(F.col("kept.amount")).alias("amount")
    )
    return aggregated.select(
        "kept.user_id", "kept.pay_date", "kept.created_at", is_total, amount
    )


def rule_impact(
    users: DataFrame, payments: DataFrame, kpi_dt: date, rules: Rules = RULES
) -> DataFrame:
    """Compute the baseline all-users coefficient and four variants that each change one rule.

    `no_cohort` uses all registered users, `duplicates_kept` skips deduplication,
    `late_payers_kept` includes users who first pay after the first month, and `elapsed_time`
    counts 24-hour periods from the registration timestamp instead of calendar days.
    """
    cohort_start, cohort_end = cohort_window(kpi_dt, rules)
    in_date_range = F.col("pay_date").between(
        cohort_start, cohort_end + timedelta(days=rules.target_day)
    )
    elapsed_seconds = seconds_between(F.col("registered_at"), F.col("created_at")).cast(
        "double"
    )
    day_offsets = {
        "kept": F.when(~F.col("is_total"), day_offset()),
        "all": F.when(F.col("is_total"), day_offset()),
        "elapsed": F.when(
            ~F.col("is_total"), F.floor(elapsed_seconds / SECONDS_PER_DAY)
        ),
    }
    revenue_aggs = [
        total_where(offset.between(0, last_day)).alias(f"{basis}_{horizon}")
        for basis, offset in day_offsets.items()
        for horizon, last_day in {"1m": rules.base_day, "3m": rules.target_day}.items()
    ]
    # Group by a struct so the aggregation does not reuse the join's partitioning. This lets
    # adaptive query execution split partitions skewed by a high-volume account.
    revenue = (
        _counted_payments_with_daily_totals(payments, in_date_range, rules)
        .join(filter_registered_users(users), "user_id")
        .groupBy(F.struct("user_id"), _in_cohort(kpi_dt, rules).alias("in_cohort"))
        .agg(*revenue_aggs)
    )
    variants = {
        "baseline": ("kept", "in_cohort AND kept_1m > 0"),
        "no_cohort": ("kept", "kept_1m > 0"),
        "late_payers_kept": ("kept", "in_cohort AND greatest(kept_1m, kept_3m) > 0"),
        "duplicates_kept": ("all", "in_cohort AND all_1m > 0"),
        "elapsed_time": ("elapsed", "in_cohort AND elapsed_1m > 0"),
    }
    variant_aggs = [
        F.struct(
            F.lit(variant).alias("fit_variant"),
            F.count_if(F.expr(condition)).alias("n_users"),
            total_where(F.expr(condition), f"{basis}_1m").alias("rev_1m"),
            total_where(F.expr(condition), f"{basis}_3m").alias("rev_3m"),
        )
        for variant, (basis, condition) in variants.items()
    ]
    variant_totals = revenue.agg(F.array(*variant_aggs).alias("variants")).select(
        F.inline("variants")
    )
    return variant_totals.withColumn("coeff_1m_to_3m", growth_coefficient())


def refund_impact(
    users: DataFrame, payments: DataFrame, kpi_dt: date, rules: Rules = RULES
) -> DataFrame:
    """Fit each segment with (`gross_`) and without (`net_`) refunded payments.

    A refund event shares the original payment's id, so the deduplication aggregate also detects
    refunds and both fits are computed in a single pass.
    """
    cohort_start, cohort_end = cohort_window(kpi_dt, rules)
    is_before_cutoff = F.col("created_at") < timestamp_ntz_literal(
        cohort_end + timedelta(days=rules.target_day)
    )
    is_refund = F.col("status").eqNullSafe("refunded") & F.isnotnull("payment_id")
    events = with_pay_date(
        payments.where(is_refund | (is_completed(rules) & is_before_cutoff))
    )
    per_payment = group_by_payment_id(events).agg(
        F.min(F.when(is_completed(rules), payment_rank())).alias("kept"),
        F.max(is_refund).alias("refunded"),
    )
    fit_names = ["gross", "net"]
    applicable_fits = F.when(F.col("refunded"), F.lit(["gross"])).otherwise(
        F.lit(fit_names)
    )
    fit_payments = per_payment.where(F.col("kept.pay_date") >= cohort_start).select(
        "kept.*", F.explode(applicable_fits).alias("fit")
    )
    cohort = select_cohort_columns(
        mature_cohort(users, kpi_dt, rules), rules.attributes
    )
    revenue = aggregate_per_user(cohort, fit_payments, horizons(rules), by=["fit"])
    cells = aggregate_buyer_cells(revenue.where(is_buyer()), ["fit", *rules.attributes])
    pivot_aggs = [
        F.max(F.when(F.col("fit") == fit_name, F.col(column))).alias(
            f"{fit_name}_{metric}"
        )
        for fit_name in fit_names
        for metric, column in {"coeff": "coeff_1m_to_3m", "buyers": "buyers"}.items()
    ]
    coefficients = cell_coefficients(cells, "fit", fit_names, rules.attributes)
    return coefficients.groupBy(*rules.attributes).agg(*pivot_aggs)
