"""Validation of primary key and not-null constraints, which Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.schemas import TableSpec

MAX_ERROR_EXAMPLES = 5


class ConstraintViolation(ValueError):
    """Raised when a write violates the table's primary key or not-null constraints."""


def find_violations(
    df: DataFrame, key_cols: Sequence[str], required_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key and `violation`, with the number of offending rows in `n_rows`.

    A violation is `repeated_key` for a duplicate key with no null columns, or `null_<column>`
    for a null in a key or required column.
    """
    null_counts = {
        f"null_{name}": F.count_if(F.isnull(name))
        for name in [*key_cols, *required_cols]
    }
    non_null_key_count = F.call_function("count", *key_cols) if key_cols else F.lit(0)
    counts = {
        "repeated_key": F.when(non_null_key_count > 1, non_null_key_count),
        **null_counts,
    }
    return (
        df.groupBy(*key_cols)
        .agg(*[count.alias(name) for name, count in counts.items()])
        .unpivot(list(key_cols), list(counts), "violation", "n_rows")
        .where(F.col("n_rows") > 0)
    )


def enforce_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise `ConstraintViolation`, with a few examples, if `df` violates the table constraints."""
    violations_df = find_violations(df, spec.key, spec.required)
    examples = violations_df.orderBy("violation", *spec.key).take(MAX_ERROR_EXAMPLES)
    if examples:
        raise ConstraintViolation(
            f"write refused, e.g. for {[row.asDict() for row in examples]}"
        )
