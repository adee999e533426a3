"""Audits of the payment events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.money import or_zero, total
from cohortcast.functions.times import seconds_between, time_bucket
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.payments import (
    group_by_payment_id,
    completed,
    counted_payments,
    is_completed,
    deduplicate_by_payment_id,
    payment_rank,
    with_pay_date,
)
from cohortcast.operators.revenue import user_days
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import MONEY_TOTAL, PAYMENTS_SCHEMA


def find_duplicate_payment_ids(payments: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Find payment ids with multiple rows and the revenue overcounted without deduplication.

    `kind` is `exact_copy` if all rows are identical, `conflict` if completed rows differ, and
    `other_state` otherwise (e.g. a payment that was pending before it completed).
    """
    versions = (
        payments.dropna(subset="payment_id").groupBy(PAYMENTS_SCHEMA.names).count()
    )
    completed_count = F.when(is_completed(rules), F.col("count")).otherwise(0)
    per_payment = group_by_payment_id(with_pay_date(versions)).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.sum(completed_count).alias("n_completed"),
        F.count_if(is_completed(rules)).alias("completed_versions"),
        total(F.col("amount") * completed_count).alias("completed_usd"),
        F.min(F.when(is_completed(rules), payment_rank())).alias("kept"),
    )
    kind = (
        F.when(F.col("n_versions") == 1, "exact_copy")
        .when(F.col("completed_versions") > 1, "conflict")
        .otherwise("other_state")
    )
    return per_payment.where(F.col("n_rows") > 1).select(
        "payment_id",
        "n_rows",
        "n_versions",
        "n_completed",
        kind.alias("kind"),
        (F.col("completed_usd") - or_zero("kept.amount"))
        .cast(MONEY_TOTAL)
        .alias("overcount_usd"),
    )


def _merge_bursts(bursts: DataFrame, scope: Column, gap_seconds: int) -> DataFrame:
    """Merge bursts with the same user, amount and `scope` that are at most `gap_seconds` apart."""
    partition_keys = ["user_id", "amount", "scope"]
    window = Window.partitionBy(*partition_keys).orderBy("last_at")
    seconds_since_previous = seconds_between(
        F.lag("last_at").over(window), F.col("first.created_at")
    )
    return (
        bursts.withColumn("scope", scope)
        .withColumn("starts", seconds_since_previous > gap_seconds)
        .withColumn("burst_no", F.count_if("starts").over(window))
        .groupBy(*partition_keys, "burst_no")
        .agg(
            F.min("first").alias("first"),
            F.max("last_at").alias("last_at"),
            F.sum("n_payments").alias("n_payments"),
        )
    )


def find_double_charges(
    payments: DataFrame, gap_seconds: int = 60, rules: Rules = RULES
) -> DataFrame:
    """Find bursts of charges with the same user and amount but different payment ids.

    A burst is a sequence of payments at most `gap_seconds` apart. Sessionization takes three
    steps so that no task sorts all payments of a high-volume account: aggregate into buckets of
    `gap_seconds`, merge buckets within each day, then merge only bursts near midnight across days.
    """
    charges = completed(payments.dropna().where(F.col("amount") > 0), rules)
    buckets = (
        deduplicate_by_payment_id(charges, ("created_at", "user_id", "amount"))
        .groupBy("user_id", "amount", time_bucket(F.col("created_at"), gap_seconds))
        .agg(
            F.min(F.struct("created_at", "payment_id")).alias("first"),
            F.max("created_at").alias("last_at"),
            F.count("*").alias("n_payments"),
        )
    )
    day = F.col("last_at").cast("date")
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    padded_start = F.col("first.created_at") - gap
    padded_end = F.col("last_at") + gap
    is_within_day = padded_start.cast("date") == padded_end.cast("date")
    is_repeated = F.col("n_payments") > 1
    daily_bursts = _merge_bursts(buckets, day, gap_seconds).where(
        is_repeated | ~is_within_day
    )
    bursts = _merge_bursts(daily_bursts, F.when(is_within_day, day), gap_seconds).where(
        is_repeated
    )
    return bursts.select(
        F.col("first.payment_id").alias("first_payment_id"),
        "user_id",
        "amount",
        F.col("first.created_at").alias("first_at"),
        "last_at",
        "n_payments",
        (F.col("amount") * (F.col("n_payments") - 1))
        .cast(MONEY_TOTAL)
        .alias("excess_usd"),
    )


def find_pre_registration_payers(
    users: DataFrame, payments: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Find users with payments before their registration date, which all horizons exclude."""
    daily_payments = user_days(
        filter_registered_users(users), counted_payments(payments, rules)
    )
    return (
        daily_payments.where(F.col("day_offset") < 0)
        .groupBy("user_id", "reg_date")
        .agg(
            F.sum("n_payments").alias("n_early"),
            total("amount").alias("early_usd"),
            (-F.min("day_offset")).alias("max_days_early"),
        )
    )
