"""Weighted sampling of sources into a data mix, with a cap on the number of epochs per source.

Uses only native Spark expressions. Sizes are word counts, and a null text has size zero. A null
source is treated as a separate source. Texts are never truncated. Rows with a null id are dropped,
and duplicate ids keep the maximum text value. Other columns do not affect sampling, and empty
input produces empty output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.frames import get_slice_count
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.text import deduplicate_by_id, text_or_empty, split_words
from cohortcast.operators.joins import join_null_safe
from cohortcast.operators.ordering import with_position
from cohortcast.workspace import checkpoint


def cycling_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources = with_position(
        documents.select("source").distinct(), F.asc_nulls_last("source")
    )
    weight = F.lit([float(value) for value in cycle])[
        (F.col("position") - 1) % len(cycle)
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document to include in the mix.

    `water_fill` allocates `budget` times the corpus size across sources by their `weight` in
    `weights`. Sources without a positive weight get nothing, and duplicate entries are summed.
    Each full epoch includes every document of a source. The final partial epoch takes documents
    in a random order determined by `seed`, up to the one that ends closest to the target, so a
    source misses its target by at most half a document. Ties in that order are broken by id.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken`, which is
    `size` times `copies`. The result does not depend on partitioning.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget cannot be negative, and max_epochs must be positive"
        )
    documents = deduplicate_by_id(documents.select("doc_id", "source", "text"))
    with ScratchSpace() as scratch:
        doc_sizes = scratch.keep(
            documents.select(
                "doc_id",
                # Wrap the source in a struct to make the join key null-safe.
                F.struct("source").alias("origin"),
                F.size(split_words(text_or_empty())).cast("long").alias("size"),
                F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
            )
        )
        source_sizes = doc_sizes.groupBy("origin.source").agg(
            F.sum("size").alias("source_size")
        )
        positive_weights = weights.where(
            F.nanvl(F.col("weight").cast("double"), F.lit(0.0)) > 0
        )
        source_weights = positive_weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted_sources = scratch.keep(
            join_null_safe(source_sizes, source_weights, ["source"], "left")
        )
        targets = water_fill(weighted_sources, budget, max_epochs)
        return checkpoint(
            _sample(doc_sizes, targets.withColumn("origin", F.struct("source")))
        )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its `copies` in `plan`, leaving its columns unchanged."""
    rows = deduplicate_by_id(documents).select("doc_id", F.struct("*").alias("row"))
    sampled = rows.join(
        plan.select("doc_id", "copies").where(F.col("copies") > 0), "doc_id"
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a `target` column with each source's share of the budget by `weight`, capped at
    `max_epochs` times `source_size`.

    Each iteration clamps the sources that exceed their cap and redistributes the remainder, until
    none exceeds it. If the caps sum to less than the budget, all sources are clamped.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    total_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        capped_size, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (total_budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(cap, F.zeroifnull(weight) * level)
            )
        level = next_level


def _sample(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Sample each source in `draw` order, using hash bands so no task holds an entire source."""
    band_bits = get_slice_count(doc_sizes).bit_length()
    banded = doc_sizes.withColumn("band", F.shiftright("draw", 64 - band_bits))
    bands = banded.groupBy("origin", "band").agg(F.sum("size").alias("band_size"))
    band_end = F.sum("band_size").over(Window.partitionBy("origin").orderBy("band"))
    band_starts = bands.select(
        "origin", "band", (band_end - F.col("band_size")).alias("before")
    )
    band_window = Window.partitionBy("origin", "band").orderBy("draw", "doc_id")
    midpoint = F.col("before") + F.sum("size").over(band_window) - F.col("size") / 2
    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remainder = F.col("target") - full_epochs * F.col("source_size")
    return (
        banded.join(band_starts.join(targets, "origin"), ["origin", "band"])
        .withColumn("copies", full_epochs + (midpoint < remainder).cast("long"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
    )
