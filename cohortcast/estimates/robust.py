"""Coefficient estimates that are robust to outlier accounts and small segments.

`buyers` is one row per buyer with `rev_1m` and `rev_3m`.
"""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.estimates.percentiles import cutoffs
from cohortcast.functions.money import cents, growth, growth_coefficient
from cohortcast.functions.segments import (
    fallback_order,
    priority,
    attribute_bit_weights,
)
from cohortcast.operators.coefficients import filter_reliable_segments, segment_totals
from cohortcast.operators.cube import explode_segments
from cohortcast.operators.joins import join_lookup
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import MONEY
from cohortcast.workspace import checkpoint


def find_most_influential_buyers(buyers: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the buyer whose removal changes each reliable segment's coefficient the most.

    Leave-one-out coefficients are derived from the segment totals, so no refit is needed.
    """
    buyers = checkpoint(buyers.select("user_id", *rules.attributes, "rev_1m", "rev_3m"))
    totals = filter_reliable_segments(
        segment_totals(buyers, rules.attributes), rules
    ).select(
        *rules.attributes,
        F.col("rev_1m").alias("all_1m"),
        F.col("rev_3m").alias("all_3m"),
    )
    # Absolute leave-one-out change in growth, scaled by a per-segment constant.
    influence = F.try_divide(
        F.abs(cents("all_3m") * cents("rev_1m") - cents("all_1m") * cents("rev_3m")),
        cents("all_1m") - cents("rev_1m"),
    )
    candidate = F.struct(
        (-influence).alias("order"), "user_id", "rev_1m", "rev_3m", "all_1m", "all_3m"
    )
    most_influential = (
        join_lookup(
            explode_segments(buyers, rules.attributes), totals, rules.attributes
        )
        .groupBy(*rules.attributes)
        .agg(F.min(candidate).alias("buyer"))
        .select(*rules.attributes, "buyer.*")
        .withColumn("rest_1m", F.col("all_1m") - F.col("rev_1m"))
        .withColumn("rest_3m", F.col("all_3m") - F.col("rev_3m"))
    )
    return most_influential.select(
        *rules.attributes,
        "user_id",
        "rev_1m",
        "rev_3m",
        growth_coefficient("all_3m", "all_1m").alias("coeff_with"),
        growth_coefficient("rest_3m", "rest_1m").alias("coeff_without"),
    )


def trimmed(
    buyers: DataFrame, keep_percent: int = 99, rules: Rules = RULES
) -> DataFrame:
    """Compute reliable segments' coefficients, excluding buyers above an exact revenue percentile."""
    segments = cutoffs(buyers, [keep_percent], rules).select(
        *rules.attributes,
        F.col("size").alias("buyers"),
        F.col("cutoff_usd").try_cast(MONEY),
        "kept_buyers",
        growth_coefficient("kept_rev_3m", "kept_rev_1m").alias("trimmed_coeff"),
    )
    return filter_reliable_segments(segments, rules)


def shrink_coefficients(
    buyers: DataFrame, prior_buyers: int = 100, rules: Rules = RULES
) -> DataFrame:
    """Shrink each segment's growth toward its parents, which roll up one more attribute.

    The prior is the mean of the parents' shrunk coefficients, weighted as `prior_buyers` buyers.
    A single join attaches all ancestors to each segment, then shrinkage is applied top-down.
    """
    attributes = list(rules.attributes)
    totals = segment_totals(buyers, attributes)
    segments = checkpoint(
        totals.select(*attributes, "buyers", growth().alias("raw_coeff"))
    )
    # A parent's priority is lower than its children's, so ascending order visits parents first.
    masks = sorted(fallback_order(attributes))
    bits = attribute_bit_weights(attributes).values()
    segment_stats = F.struct("buyers", "raw_coeff")
    ancestor_aggs = [
        F.max(F.when(F.col("priority") == mask, segment_stats)).alias(f"raw_{mask}")
        for mask in masks
    ]
    with_ancestors = (
        explode_segments(
            segments.select(*attributes, F.struct("*").alias("own")), attributes
        )
        .join(segments, attributes)
        .groupBy("own")
        .agg(*ancestor_aggs)
        .withColumn("shrunk_0", F.col("raw_0.raw_coeff"))
    )
    for mask in masks[1:]:
        parent_coeffs = [F.col(f"shrunk_{mask ^ bit}") for bit in bits if mask & bit]
        prior = reduce(add, parent_coeffs) / len(parent_coeffs)
        raw = F.col(f"raw_{mask}")
        shrunk = (raw.buyers * raw.raw_coeff + prior_buyers * prior) / (
            raw.buyers + prior_buyers
        )
        with_ancestors = with_ancestors.withColumn(f"shrunk_{mask}", shrunk)
    coeffs_by_mask = F.array(*[f"shrunk_{mask}" for mask in masks])
    return with_ancestors.select(
        "own.*", coeffs_by_mask.alias("shrunk_coeff")
    ).withColumn("shrunk_coeff", F.get("shrunk_coeff", priority(attributes)))
