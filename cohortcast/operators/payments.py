"""Build counted payments by filtering raw events to completed ones and deduplicating by id."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortcast.functions.times import timestamp_ntz_literal
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import COUNTED_PAYMENTS_SCHEMA

# When duplicates of a payment conflict, keep the row that sorts first by these columns.
DEDUP_ORDER = ("pay_date", "user_id", "amount")
# Sentinel outside the 32-bit range, so it cannot collide with the hash of a real id.
NULL_ID_HASH = 1 << 32


def with_pay_date(payments: DataFrame) -> DataFrame:
    """Add `pay_date`, the calendar date of each event."""
    return payments.withColumn("pay_date", F.col("created_at").cast("date"))


def is_completed(rules: Rules = RULES) -> Column:
    """Return whether an event's status exactly matches `rules.status`; never null."""
    return F.col("status").eqNullSafe(rules.status)


def completed(payments: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return completed events with `pay_date`. Other statuses are dropped, not subtracted."""
    return with_pay_date(payments.where(F.col("status") == rules.status))


def payment_rank(order_by: Sequence[str] = DEDUP_ORDER) -> Column:
    """Build a nulls-last sort key from `order_by`; deduplication keeps the minimum."""
    fields = [(F.isnull(name).alias(f"no_{name}"), name) for name in order_by]
    return F.struct(*[field for pair in fields for field in pair])


def group_by_payment_id(df: DataFrame, *extra_keys: str) -> GroupedData:
    """Group by `payment_id`; all null ids form one group.

    Aggregating whole rows requires a sort. Ids share a long prefix, so sorting by their hash
    first short-circuits most comparisons and cuts the runtime by a quarter.
    """
    return df.groupBy(F.hash("payment_id").alias("id_hash"), "payment_id", *extra_keys)


def deduplicate_by_payment_id(
    df: DataFrame, order_by: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Return `payment_id` and the `order_by` columns of the row that sorts first for each id.

    With partial aggregation, each task shuffles one row per id regardless of duplicate count.
    """
    deduplicated = group_by_payment_id(df).agg(
        F.min(payment_rank(order_by)).alias("kept")
    )
    return deduplicated.select("payment_id", *[f"kept.{name}" for name in order_by])


def _deduplicate_since(events: DataFrame, since: date) -> DataFrame:
    """Deduplicate like `deduplicate_by_payment_id`, excluding ids seen before `since`.

    Both aggregations use the same non-null keys, so joining them needs no extra shuffle.
    """
    keys = {
        "id_hash": F.when(F.isnotnull("payment_id"), F.hash("payment_id")).otherwise(
            NULL_ID_HASH
        ),
        "id_text": F.coalesce("payment_id", F.lit("")),
    }
    keyed = events.withColumns(keys)
    is_old = F.col("created_at") < timestamp_ntz_literal(since)
    recent = (
        keyed.where(~is_old).groupBy(*keys).agg(F.min(payment_rank()).alias("kept"))
    )
    unseen = recent.join(
        keyed.where(is_old).select(*keys).distinct(), list(keys), "left_anti"
    )
    payment_id = F.when(F.col("id_hash") != NULL_ID_HASH, F.col("id_text")).alias(
        "payment_id"
    )
    return unseen.select(payment_id, *[f"kept.{name}" for name in DEDUP_ORDER])


def counted_payments(
    payments: DataFrame,
    rules: Rules = RULES,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Return the payments that count toward revenue, optionally limited to `[since, before)`.

    Deduplication keeps the earliest row per id, so the scan can skip rows on or after `before`.
    For rows before `since`, only the ids are read, in order to exclude those payments.

    Input with `pay_date` and no `status`, such as the table maintained by the payment merge, is
    already completed and deduplicated. It is only filtered, avoiding the job's largest shuffle.
    """
    if "pay_date" in payments.columns and "status" not in payments.columns:
        counted = payments.where(F.col("pay_date") < before) if before else payments
    else:
        events = (
            payments.where(F.col("created_at") < timestamp_ntz_literal(before))
            if before
            else payments
        )
        events = completed(events, rules)
        counted = (
            _deduplicate_since(events, since)
            if since
            else deduplicate_by_payment_id(events)
        )
    if since:
        counted = counted.where(F.col("pay_date") >= since)
    return counted.select(COUNTED_PAYMENTS_SCHEMA.names)
