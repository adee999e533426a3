"""Uncertainty estimates for growth coefficients.

`buyers` is one row per buyer with `rev_1m` and `rev_3m`.
"""

import math
from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from cohortcast.frames import single_column_df, union_by_name
from cohortcast.functions.money import cents, growth, growth_coefficient
from cohortcast.functions.segments import labels
from cohortcast.operators.coefficients import (
    TOTAL_COLUMNS,
    aggregate_buyer_cells,
    filter_reliable_segments,
    segment_totals,
)
from cohortcast.operators.cohorts import explode_fit_months
from cohortcast.operators.cube import roll_up
from cohortcast.operators.revenue import cohort_buyers
from cohortcast.rules import RULES, Rules
from cohortcast.schemas import TEXT, schema
from cohortcast.workspace import checkpoint

HASH_RANGE = 1 << 40


def _hash_to_uniform(column: str) -> Column:
    """Hash `column` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(HASH_RANGE)) / HASH_RANGE


def standard_errors(
    buyers: DataFrame, min_buyers: int = 30, rules: Rules = RULES
) -> DataFrame:
    """Compute each segment's unrounded `growth` and the `std_error` of that ratio estimate.

    Squared residuals are expanded into sums that are additive across segments, so one pass suffices.
    """
    base_rev = F.col("rev_1m").cast("double")
    later_rev = (F.col("rev_3m") - F.col("rev_1m")).cast("double")
    products = {
        "first_sq": base_rev * base_rev,
        "cross": base_rev * later_rev,
        "later_sq": later_rev * later_rev,
    }
    cells = aggregate_buyer_cells(buyers, rules.attributes, **products)
    segments = roll_up(cells, [*TOTAL_COLUMNS, *products], rules.attributes)
    n, rate = F.col("buyers"), growth()
    residual_ss = (
        F.col("later_sq") - 2 * rate * F.col("cross") + rate * rate * F.col("first_sq")
    )
    std_error = (
        F.sqrt(F.try_divide(n, n - 1) * F.greatest(residual_ss, F.lit(0.0))) / base_rev
    )
    return segments.where(n >= min_buyers).select(
        *rules.attributes, "buyers", rate.alias("growth"), std_error.alias("std_error")
    )


def _resampled_cells(
    buyers: DataFrame, attributes: list[str], resamples: int
) -> DataFrame:
    """Compute partial sums of both revenues per `resample` and combination of attribute values.

    Each Poisson weight uses 16 bits of a hash of the buyer's id, so resamples are computed by
    matrix multiplication within each Arrow batch and never materialized. Summing whole cents
    keeps the results independent of row order.
    """
    poisson_cdf = np.cumsum(
        [1 / (math.e * math.factorial(count)) for count in range(12)]
    )
    weight_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(float)
    seed_offsets = np.arange(math.ceil(resamples / 4), dtype=np.uint64)

    def draw_weights(seeds: np.ndarray) -> np.ndarray:
        draws = pd.util.hash_array((seeds[:, None] + seed_offsets).ravel()).view(
            np.uint16
        )
        return weight_lookup[draws.reshape(len(seeds), -1)[:, :resamples]]

    def compute_weighted_sums(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cell_keys, seeds = batch[
                attributes
            ].to_numpy(), batch.seed.to_numpy().astype(np.uint64)
            amounts = batch[["rev_1m", "rev_3m"]].to_numpy()
            boundaries = (
                np.flatnonzero((cell_keys[1:] != cell_keys[:-1]).any(axis=1)) + 1
            )
            yield pd.DataFrame(
                (
                    *cell_keys[indices[0]],
                    *(amounts[indices].T @ draw_weights(seeds[indices])),
                )
                for indices in np.split(np.arange(len(batch)), boundaries)
            )

    revenue_fields = {name: ArrayType(DoubleType()) for name in ("rev_1m", "rev_3m")}
    seeded = buyers.select(
        *labels(attributes),
        F.xxhash64("user_id").alias("seed"),
        *[cents(name).alias(name) for name in revenue_fields],
    )
    # Range partitioning keeps a small cell in one batch and splits a large one across tasks.
    return (
        seeded.repartitionByRange(*attributes, "seed")
        .sortWithinPartitions(*attributes)
        .mapInPandas(
            compute_weighted_sums,
            schema(**dict.fromkeys(attributes, TEXT), **revenue_fields),
        )
        .select(
            *attributes,
            F.posexplode(F.arrays_zip(*revenue_fields)).alias("resample", "sums"),
        )
        .select(*attributes, "resample", "sums.*")
    )


def bootstrap_intervals(
    buyers: DataFrame,
    resamples: int = 500,
    confidence: float = 0.9,
    rules: Rules = RULES,
) -> DataFrame:
    """Compute a confidence interval (`lower_coeff`, `upper_coeff`) for each reliable coefficient.

    Uses the Poisson bootstrap: in each resample every buyer gets an independent weight with
    mean 1, so tasks can resample without seeing the rest of the segment.
    """
    attributes = list(rules.attributes)
    buyers = checkpoint(buyers.select("user_id", *attributes, "rev_1m", "rev_3m"))
    cells = _resampled_cells(buyers, attributes, resamples)
    tail_prob = (1 - confidence) / 2
    intervals = (
        roll_up(cells, ["rev_1m", "rev_3m"], attributes, ["resample"])
        .groupBy(*attributes)
        .agg(F.percentile(growth(), [tail_prob, 1 - tail_prob]).alias("ends"))
    )
    segments = filter_reliable_segments(segment_totals(buyers, attributes), rules)
    return segments.join(intervals, attributes, "left").select(
        *attributes,
        "buyers",
        growth_coefficient().alias("coeff_1m_to_3m"),
        F.col("ends")[0].alias("lower_coeff"),
        F.col("ends")[1].alias("upper_coeff"),
    )


def sampled_growth(
    users: DataFrame,
    payments: DataFrame,
    months: Sequence[date],
    fraction: float = 0.1,
    rules: Rules = RULES,
) -> DataFrame:
    """Estimate each month's overall growth from a deterministic sample of users.

    The sampling predicate uses only `user_id`, so Spark pushes it through the join to the payments.
    Payments are filtered only after deduplication, since another user's row may supersede one.
    """
    sample = users.where(_hash_to_uniform("user_id") < fraction)
    buyers = explode_fit_months(
        cohort_buyers(sample, payments, months, rules), months, rules
    )
    totals = (
        union_by_name([buyers, single_column_df(users.sparkSession, "kpi_dt", months)])
        .groupBy("kpi_dt")
        .agg(
            F.count("user_id").alias("sampled_buyers"),
            F.sum("rev_1m").alias("rev_1m"),
            F.sum("rev_3m").alias("rev_3m"),
        )
    )
    return totals.select("kpi_dt", "sampled_buyers", growth().alias("approx_coeff"))
