"""Table profiling, referential integrity and cross-table consistency audits."""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cohortcast.frames import (
    group_by_task_range,
    single_column_df,
    union_by_name,
    union_with_label,
)
from cohortcast.functions.money import exact_forecast, projection, to_cents
from cohortcast.functions.times import to_utc_timestamp_ntz
from cohortcast.schemas import TEXT

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with 0.8% standard error.
SKETCH_BITS = 14


def _normalized_user_id() -> Column:
    """Trim `user_id` and lowercase its ASCII letters so that manually entered ids can match."""
    return F.translate(
        F.trim("user_id"), string.ascii_uppercase, string.ascii_lowercase
    )


def find_orphan_user_ids(
    users: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find user ids in `tables` that are missing from `users`, which inner joins silently drop.

    Each key of `tables` names the output column with the id's row count in that table.
    `likely_user_id` is an existing id that differs only in case and surrounding spaces.
    """
    orphans = (
        union_with_label("table", tables)
        .where(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(*[F.count_if(F.col("table") == name).alias(name) for name in tables])
        .join(users, "user_id", "left_anti")
    )
    accounts = users.select(
        _normalized_user_id().alias("plain_id"), F.col("user_id").alias("account")
    )
    id_lookup = accounts.groupBy("plain_id").agg(
        F.min("account").alias("likely_user_id")
    )
    return orphans.join(
        id_lookup, _normalized_user_id() == F.col("plain_id"), "left"
    ).drop("plain_id")


def audit_projections(
    projections: DataFrame, users: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return one row per published projection and failed check, named in `finding`."""
    accounts = users.select("user_id", F.lit(True).alias("is_account"))
    revision_stats = revisions.groupBy("user_id").agg(
        F.count("*").alias("n_revisions"), F.max("calc_dt").alias("newest_calc_dt")
    )
    published = F.col("forecast_3m_usd")
    has_inputs = exact_forecast().isNotNull() & F.isnotnull("coeff_1m_to_3m")
    failure_conditions = {
        "unknown_user": F.isnull("is_account"),
        "left_feed": F.isnull("n_revisions"),
        "outdated": F.col("newest_calc_dt") > to_utc_timestamp_ntz(F.col("updated_at")),
        "null_projection": published.isNull(),
        "arithmetic": published.isNotNull()
        & has_inputs
        & ~published.eqNullSafe(projection()),
        "below_input": published < to_cents(exact_forecast()),
    }
    finding = F.explode(
        F.array(
            *[F.when(condition, name) for name, condition in failure_conditions.items()]
        )
    )
    return (
        projections.join(accounts, "user_id", "left")
        .join(revision_stats, "user_id", "left")
        .select("user_id", finding.alias("finding"), "forecast_3m_usd", "updated_at")
        .dropna(subset="finding")
    )


def _partial_profile(field: StructField) -> Column:
    value = F.col(field.name)
    is_blank = F.trim(value) == "" if field.dataType == TEXT else F.lit(False)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(is_blank).alias("n_blank"),
        F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        ).alias("sketch"),
    )


def _partial_profiles(df: DataFrame) -> DataFrame:
    """Profile each column per group of scan tasks, adding placeholder rows in case `df` is empty."""
    partial_stats = group_by_task_range(df).agg(
        F.array(*map(_partial_profile, df.schema)).alias("all")
    )
    all_columns = single_column_df(df.sparkSession, "column_name", df.columns)
    return union_by_name([partial_stats.select(F.inline("all")), all_columns]).fillna(0)


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, blank and approximate distinct counts per column in one scan per table."""
    return (
        union_with_label(
            "table_name", {name: _partial_profiles(df) for name, df in tables.items()}
        )
        .groupBy("table_name", "column_name")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", "n_null", "n_blank")],
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
