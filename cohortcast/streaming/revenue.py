"""Incrementally update coefficients and revenue from a stream of payment events.

A payment that arrives before its account is buffered until the account appears in a later batch.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortcast.frames import conform_to_schema, union_by_name
from cohortcast.functions.money import or_zero, total_where
from cohortcast.functions.times import day_offset, in_horizon
from cohortcast.operators.coefficients import TOTAL_COLUMNS, monthly_coefficients
from cohortcast.operators.cohorts import filter_registered_users
from cohortcast.operators.revenue import horizons, is_buyer
from cohortcast.periods import month_of
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import (
    COUNT,
    DATE,
    HISTORY_TABLE,
    MONEY_TOTAL,
    PAYMENTS_SCHEMA,
    TEXT,
    USERS_SCHEMA,
    TableSpec,
    schema,
)
from cohortcast.sinks.table import Table
from cohortcast.streaming.job import StreamingJob
from cohortcast.streaming.state import (
    AccountDays,
    CountedPayments,
    Journal,
    RunningTotals,
    UserSums,
    net_days,
    signed,
)


class LiveCoefficients(StreamingJob):
    """Maintains `history`, the coefficients for `months` fitted on all payments received so far.

    For each user whose revenue changes in a micro-batch, the old totals are retracted from their
    segment and the new totals are added, which avoids re-aggregating other users' payments.
    Months whose cohort is not yet mature are provisional.
    """

    def __init__(
        self,
        read_users: Callable[[], DataFrame],
        months: Sequence[date],
        folder: str,
        rules: Rules = RULES,
    ):
        super().__init__(folder)
        self._rules = rules
        self._months = sorted({month_of(day) for day in months})
        self._days = AccountDays(read_users, folder, rules)
        spark = self._days.spark
        segment_fields = {"reg_month": DATE, **dict.fromkeys(rules.attributes, TEXT)}
        revenue_fields = dict.fromkeys(["rev_1m", "rev_3m"], MONEY_TOTAL)
        self._revenue = UserSums(
            spark,
            f"{folder}/user_revenue",
            schema(user_id=TEXT, **segment_fields),
            schema(**revenue_fields),
        )
        self._cells = RunningTotals(
            spark,
            f"{folder}/cells",
            schema(**segment_fields),
            schema(buyers=COUNT, **revenue_fields),
        )
        self.history = Table(spark, f"{folder}/coefficients", HISTORY_TABLE)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        within_1m, within_3m = map(
            in_horizon, (self._rules.base_day, self._rules.target_day)
        )
        amount = F.col("amount")
        increments_df = (
            self._days.advance(batch_id, batch_df)
            .where(within_3m & amount.isNotNull())
            .withColumns({"rev_1m": F.when(within_1m, amount), "rev_3m": amount})
        )
        buyers_df = self._revenue.advance(batch_id, increments_df).where(is_buyer())
        self._cells.add(
            batch_id, signed(buyers_df.withColumn("buyers", F.lit(1)), *TOTAL_COLUMNS)
        )
        self.history.overwrite(
            monthly_coefficients(self._cells.read(), self._months, self._rules)
        )


class DailyCohortRevenue(StreamingJob):
    """Maintains `daily`: payments, payers and revenue per `pay_date` and registration month.

    Revenue is split by account age into first month, months two and three, and beyond.
    Payments dated before registration are excluded.
    """

    DAY = {"pay_date": DATE, "reg_month": DATE}
    PARTS = dict.fromkeys(["first_month_usd", "later_usd", "beyond_usd"], MONEY_TOTAL)
    FIGURES = schema(n_payments=COUNT, payers=COUNT, **PARTS)

    def __init__(
        self, read_users: Callable[[], DataFrame], folder: str, rules: Rules = RULES
    ):
        super().__init__(folder)
        self._rules = rules
        self._days = AccountDays(read_users, folder, rules)
        spark = self._days.spark
        self._user_days = UserSums(
            spark,
            f"{folder}/user_days",
            schema(user_id=TEXT, **self.DAY),
            schema(n_payments=COUNT),
        )
        self.daily = RunningTotals(
            spark, f"{folder}/daily", schema(**self.DAY), self.FIGURES
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        within_1m, within_3m = map(
            in_horizon, (self._rules.base_day, self._rules.target_day)
        )
        age_buckets = [within_1m, within_3m & ~within_1m, ~within_3m]
        bucket_amounts = [
            or_zero(F.when(in_bucket, F.col("amount"))) for in_bucket in age_buckets
        ]
        increments_df = (
            self._days.advance(batch_id, batch_df)
            .where(F.col("day_offset") >= 0)
            .withColumns(dict(zip(self.PARTS, bucket_amounts, strict=True)))
        )
        payers_df = self._user_days.advance(batch_id, increments_df).where(
            F.col("n_payments") > 0
        )
        # Amounts are additive; only the distinct payer count depends on a user's previous state.
        payers_df = signed(payers_df.withColumn("payers", F.lit(1)), "payers").drop(
            "n_payments"
        )
        self.daily.add(batch_id, union_by_name([increments_df, payers_df]))


class AccountRevenue(StreamingJob):
    """Maintains `revenue` per payer from the payment and account streams combined by `events`.

    A payer's amounts are reported as `held_usd` until their account arrives with a registration
    time. A small micro-batch recomputes only the payers affected by either stream, using their
    daily totals. If an account has multiple registration times, the earliest is used.
    """

    TABLE = TableSpec(
        schema(
            user_id=TEXT,
            reg_date=DATE,
            n_payments=COUNT,
            **dict.fromkeys(["rev_1m", "rev_3m", "held_usd"], MONEY_TOTAL),
        ),
        bucket_by="user_id",
    )
    FACTS = schema(
        user_id=TEXT, pay_date=DATE, n_payments=COUNT, amount=MONEY_TOTAL, reg_date=DATE
    )

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = RULES):
        super().__init__(folder)
        self._rules = rules
        self._payments = CountedPayments(spark, f"{folder}/counted_payments", rules)
        self._facts = Journal(
            spark, f"{folder}/user_facts", self.FACTS, ["user_id"], self._fold
        )
        self.revenue = Table(spark, f"{folder}/revenue", self.TABLE)

    @staticmethod
    def events(payments_df: DataFrame, users_df: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks the offsets of both."""
        accounts_df = filter_registered_users(
            conform_to_schema(users_df, USERS_SCHEMA)
        ).select("user_id", "reg_date")
        return union_by_name(
            [conform_to_schema(payments_df, PAYMENTS_SCHEMA), accounts_df]
        )

    @staticmethod
    def _fold(facts_df: DataFrame) -> DataFrame:
        return facts_df.groupBy("user_id", "pay_date").agg(
            F.sum("n_payments").alias("n_payments"),
            F.sum("amount").alias("amount"),
            F.min("reg_date").alias("reg_date"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_payments_df = net_days(self._payments.advance(batch_id, batch_df))
        accounts_df = batch_df.select("user_id", "reg_date").dropna()
        accounts_df = accounts_df.groupBy("user_id").agg(
            F.min("reg_date").alias("reg_date")
        )
        self._facts.record(batch_id, union_by_name([daily_payments_df, accounts_df]))
        self._facts.publish(batch_id, self.revenue, self._payers)

    def _payers(self, facts_df: DataFrame) -> DataFrame:
        return (
            facts_df.withColumn(
                "reg_date", F.min("reg_date").over(Window.partitionBy("user_id"))
            )
            .withColumn("day_offset", day_offset())
            .groupBy("user_id", "reg_date")
            .agg(
                F.sum("n_payments").alias("n_payments"),
                *[
                    or_zero(revenue).alias(name)
                    for name, revenue in horizons(self._rules).items()
                ],
                total_where(F.isnull("reg_date")).alias("held_usd"),
            )
            .where(F.col("n_payments") > 0)
        )
