"""Per-user revenue by days since registration."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.functions.money import or_zero
from cohortcast.functions.times import day_offset, in_horizon
from cohortcast.operators.cohorts import select_cohort_columns, filter_registered_users
from cohortcast.operators.joins import find_heavy_keys, join_salted
from cohortcast.operators.payments import counted_payments
from cohortcast.periods import cohort_window
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import MONEY_TOTAL


def daily_totals(payments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate `amount`, `n_payments` and `n_charges` (amount > 0) per user and `pay_date`.

    Pre-aggregating before the join to users prevents skew: each account has one row per calendar
    day, so even an account with most of the payments cannot overload a join task.
    """
    return payments.groupBy("user_id", "pay_date", *by).agg(
        F.sum("amount").alias("amount"),
        F.count("*").alias("n_payments"),
        F.count_if(F.col("amount") > 0).alias("n_charges"),
    )


def user_days(
    cohort: DataFrame, payments: DataFrame, how: str = "inner", by: Sequence[str] = ()
) -> DataFrame:
    """Join `cohort` to its users' `daily_totals` and add `day_offset`.

    With `how="left"`, a user without payments gets one row with null payment columns.
    """
    daily = cohort.join(daily_totals(payments, by), "user_id", how)
    return daily.withColumn("day_offset", day_offset())


def join_user_payments(
    cohort: DataFrame, payments: DataFrame, events: DataFrame
) -> DataFrame:
    """Join like `user_days`, but at payment granularity for the few results that need it.

    `events` are the raw source rows of `payments`, where skewed user ids are cheaper to detect.
    """
    heavy_keys = find_heavy_keys(events, ["user_id"])
    joined = join_salted(payments, cohort, heavy_keys, "inner", spread_by="payment_id")
    return joined.withColumn("day_offset", day_offset())


def revenue_through(last_day: int, first_day: int = 0) -> Column:
    """Sum `amount` over a range of day offsets; null if the range has no amounts."""
    return F.sum(F.when(in_horizon(last_day, first_day), F.col("amount"))).cast(
        MONEY_TOTAL
    )


def horizons(rules: Rules = RULES) -> dict[str, Column]:
    """Return the aggregate expressions for `rev_1m` and `rev_3m`, which includes `rev_1m`."""
    return {
        "rev_1m": revenue_through(rules.base_day),
        "rev_3m": revenue_through(rules.target_day),
    }


def aggregate_per_user(
    cohort: DataFrame,
    payments: DataFrame,
    measures: Mapping[str, Column],
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `cohort` with `measures` aggregated over each user's daily totals.

    `by` lists additional grouping columns from `payments`. The aggregation reuses the join's
    partitioning, so it adds no shuffle. Grouping by every column of `cohort` prevents column
    pruning, so pass only the columns that are needed.
    """
    daily = user_days(cohort, payments, how, by)
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return daily.groupBy(*cohort.columns, *by).agg(*aggregates)


def is_buyer() -> Column:
    """Return whether a user has positive first-month revenue; never null."""
    return F.coalesce(F.col("rev_1m") > 0, F.lit(False))


def buyer_days(
    cohort: DataFrame, payments: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return buyers' `user_days` within the three-month horizon.

    `is_first_day` flags each buyer's earliest row.
    """
    user_window = Window.partitionBy("user_id")
    rev_1m = F.sum(F.when(in_horizon(rules.base_day), F.col("amount"))).over(
        user_window
    )
    is_first_day = F.col("day_offset") == F.min("day_offset").over(user_window)
    return (
        user_days(cohort, payments)
        .where(in_horizon(rules.target_day))
        .withColumns({"rev_1m": rev_1m, "is_first_day": is_first_day})
        .where(is_buyer())
    )


def horizon_payments(
    payments: DataFrame, since: date | None, before: date, rules: Rules = RULES
) -> DataFrame:
    """Return counted payments that can fall in a horizon for registrations in `[since, before)`."""
    return counted_payments(
        payments, rules, since, before + timedelta(days=rules.target_day)
    )


def with_actuals(
    cohort: DataFrame, payments: DataFrame, before: date, rules: Rules = RULES
) -> DataFrame:
    """Add `rev_1m` and `rev_3m` for every user in `cohort`, defaulting to 0.

    All users must have registered earlier than `before`.
    """
    actuals = {name: or_zero(revenue) for name, revenue in horizons(rules).items()}
    return aggregate_per_user(
        cohort, horizon_payments(payments, None, before, rules), actuals, how="left"
    )


def buyers_between(
    users: DataFrame,
    payments: DataFrame,
    since: date | None,
    before: date,
    rules: Rules = RULES,
) -> DataFrame:
    """Return first-month buyers registered in `[since, before)`, with `rev_1m` and `rev_3m`."""
    counted = horizon_payments(payments, since, before, rules)
    cohort = select_cohort_columns(
        filter_registered_users(users, since, before), rules.attributes
    )
    return aggregate_per_user(cohort, counted, horizons(rules)).where(is_buyer())


def cohort_buyers(
    users: DataFrame, payments: DataFrame, months: Sequence[date], rules: Rules = RULES
) -> DataFrame:
    """Return first-month buyers from the earliest through the latest cohort of `months`."""
    since, _ = cohort_window(min(months), rules)
    _, before = cohort_window(max(months), rules)
    return buyers_between(users, payments, since, before, rules)
