"""Exact percentiles of buyers' three-month revenue per segment, without sorting whole segments.

A histogram of narrow revenue bands locates the band containing each percentile and the cumulative
totals below it. Only the distinct amounts in that band are then sorted. Unlike a quantile sketch,
the histogram is additive across tasks and rollups, so no single task has to merge all the partial
results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.coefficients import (
    TOTAL_COLUMNS,
    aggregate_buyer_cells,
    segment_totals,
)
from cohortcast.operators.cube import explode_segments
from cohortcast.operators.joins import join_lookup
from cohortcast.rules import RULES, Rules
from cohortcast.workspace import checkpoint

BANDS_PER_DOUBLING = 16


def _find_percentile_bands(
    banded_buyers: DataFrame, percents: Sequence[int], attributes: list[str]
) -> DataFrame:
    """Find the rank (`position`), its band and the totals below it per segment and `percent`."""
    segment_window = Window.partitionBy(*attributes)
    totals_below = {
        f"{name}_below": F.sum(name).over(segment_window.orderBy("band")) - F.col(name)
        for name in TOTAL_COLUMNS
    }
    return (
        segment_totals(banded_buyers, attributes, ["band"])
        .withColumns({"size": F.sum("buyers").over(segment_window), **totals_below})
        .withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("position", F.expr("(size * percent + 99) div 100"))
        .where((F.col("position") - F.col("buyers_below")).between(1, F.col("buyers")))
        .drop(*TOTAL_COLUMNS)
    )


def cutoffs(
    buyers: DataFrame, percents: Sequence[int], rules: Rules = RULES
) -> DataFrame:
    """Return `size`, the percentile `cutoff_usd` and the `kept_` totals per segment and `percent`.

    The cutoff is the revenue at ascending rank `ceil(size * percent / 100)`. The `kept_` columns
    are the `aggregate_buyer_cells` totals for buyers at or below the cutoff, including all ties.
    """
    attributes = list(rules.attributes)
    magnitude = F.floor(F.log2(1 + F.abs("rev_3m")) * BANDS_PER_DOUBLING)
    band = (F.signum("rev_3m") * magnitude).cast("int").alias("band")
    banded_buyers = checkpoint(
        buyers.select("user_id", *attributes, "rev_1m", "rev_3m", band)
    )
    bands = _find_percentile_bands(banded_buyers, percents, attributes)

    buyers_in_bands = join_lookup(
        explode_segments(banded_buyers, attributes), bands, [*attributes, "band"]
    )
    totals_by_amount = aggregate_buyer_cells(
        buyers_in_bands.withColumn("cutoff_usd", F.col("rev_3m")),
        [*bands.columns, "cutoff_usd"],
    )
    cumulative_window = Window.partitionBy(*attributes, "percent").orderBy("cutoff_usd")
    cumulative_totals = {
        f"kept_{name}": F.col(f"{name}_below") + F.sum(name).over(cumulative_window)
        for name in TOTAL_COLUMNS
    }
    return (
        totals_by_amount.withColumns(cumulative_totals)
        .where(
            (F.col("kept_buyers") - F.col("position")).between(0, F.col("buyers") - 1)
        )
        .select(*attributes, "percent", "size", "cutoff_usd", *cumulative_totals)
    )


def revenue_percentiles(
    buyers: DataFrame, percents: Sequence[int] = (50, 90, 99), rules: Rules = RULES
) -> DataFrame:
    """Return each segment's `buyers` count and one column per percentile, such as `p50_usd`."""
    percentile_columns = [
        F.max(F.when(F.col("percent") == percent, F.col("cutoff_usd"))).alias(
            f"p{percent}_usd"
        )
        for percent in percents
    ]
    segment_cutoffs = cutoffs(buyers, percents, rules)
    return segment_cutoffs.groupBy(
        *rules.attributes, F.col("size").alias("buyers")
    ).agg(*percentile_columns)
