"""Change detection for upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.operators.joins import join_null_safe


def with_stored_values(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `old`, a struct of the matching stored row's non-key columns, or null if unmatched."""
    old_values = F.struct(*[name for name in stored.columns if name not in keys])
    return join_null_safe(
        incoming, stored.select(*keys, old_values.alias("old")), keys, "left"
    )


def detect_changes(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return incoming rows that are new or differ in `compare_cols`, with `old` and `outcome`.

    `outcome` is `inserted` or `updated`. Key and value comparisons are null-safe; NaN equals NaN.
    """
    is_unchanged = F.struct(*compare_cols) == F.struct(
        *[f"old.{name}" for name in compare_cols]
    )
    outcome = F.when(F.isnull("old"), "inserted").when(~is_unchanged, "updated")
    compared_rows = with_stored_values(incoming, stored, keys).withColumn(
        "outcome", outcome
    )
    return compared_rows.dropna(subset="outcome")


def with_outcome(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each row's `outcome` from `changes`, defaulting to `unchanged`."""
    joined = join_null_safe(df, changes.select(*keys, "outcome"), keys, "left")
    return joined.fillna("unchanged", "outcome")
