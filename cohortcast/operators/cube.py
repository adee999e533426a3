"""Segment aggregations over every combination of specified and rolled-up attributes.

A row with a null or empty attribute contributes only to segments that roll up that attribute,
so the wildcard never collides with a real value and segment keys stay unique.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.segments import (
    ANY,
    fallback_order,
    labels,
    priority,
    attribute_bit_weights,
)
from cohortcast.rules import ATTRIBUTES


def cube(
    df: DataFrame,
    aggregates: Sequence[Column],
    attributes: Sequence[str] = ATTRIBUTES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `aggregates` per segment, additionally grouped by the `by` columns."""
    bit_weights = attribute_bit_weights(attributes)
    grouping_sets = [
        [*by, *[name for name, bit in bit_weights.items() if mask & bit]]
        for mask in fallback_order(attributes)
    ]
    grouped = (
        df.withColumns(dict(zip(attributes, labels(attributes), strict=True)))
        .groupingSets(grouping_sets, *by, *attributes)
        .agg(*aggregates)
    )
    # At this point, null marks a roll-up and the wildcard marks a missing attribute value.
    has_missing_attribute = F.array_contains(F.array(*attributes), ANY).eqNullSafe(True)
    return grouped.where(~has_missing_attribute).fillna(ANY, list(attributes))


def roll_up(
    df: DataFrame,
    sum_cols: Sequence[str],
    attributes: Sequence[str] = ATTRIBUTES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum `sum_cols` per segment.

    The cube replicates its input for every grouping set, so `df` should be pre-aggregated.
    """
    return cube(df, [F.sum(name).alias(name) for name in sum_cols], attributes, by)


def explode_segments(
    df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Explode each row into one row per matching segment, adding the segment's `priority`.

    The attribute columns are overwritten with the segment's labels.
    """
    masked_cols = {
        name: F.when(F.col("priority").bitwiseAND(bit) > 0, F.col(name)).otherwise(ANY)
        for name, bit in attribute_bit_weights(attributes).items()
    }
    return (
        df.withColumns(dict(zip(attributes, labels(attributes), strict=True)))
        .withColumn("priority", F.explode(F.lit(fallback_order(attributes))))
        .where(F.col("priority").bitwiseAND(priority(attributes)) == F.col("priority"))
        .withColumns(masked_cols)
    )


def unpivot_attributes(
    df: DataFrame, id_cols: Sequence[str], attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Unpivot `attributes` into `attribute_name` and `attribute_value`, keeping `id_cols`."""
    return df.unpivot(
        list(id_cols), list(attributes), "attribute_name", "attribute_value"
    )
