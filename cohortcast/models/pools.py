"""Pool attribute combinations with similar growth, as an alternative to the fixed fallback order.

Pools are the leaves of a regression tree on growth, weighted by first-month revenue, so a pool's
mean is a ratio of sums like any coefficient. The tree is built on cells, one per combination, and
has no maximum depth: a pool is split as long as both children have enough buyers and the split is
validated on the holdout half of its buyers.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.frames import union_by_name
from cohortcast.functions.money import growth, growth_coefficient, total_where
from cohortcast.operators.coefficients import TOTAL_COLUMNS
from cohortcast.operators.cube import unpivot_attributes
from cohortcast.operators.joins import join_null_safe
from cohortcast.rules import RULES, Rules
from cohortcast.workspace import checkpoint, frozen

POOL_KEYS = ["kpi_dt", "path"]
SUM_COLUMNS = ["buyers", "fit_1m", "fit_3m", "held_1m", "held_3m"]


def build_segment_pools(
    buyers: DataFrame, scoring_users: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """For each `kpi_dt`, assign every combination of attribute values to a pool of its `buyers`.

    Combinations in `scoring_users` are also assigned a pool, even if no buyer shares any of their
    values, but do not affect training. Null and the empty string are distinct values. Every pool
    has at least `rules.min_buyers` buyers unless its month has fewer in total. Pools are numbered
    from 1 in order of growth.
    """
    cell_keys = ["kpi_dt", *rules.attributes]
    is_holdout = F.xxhash64("user_id") < 0
    revenue_aggs = [
        total_where(in_subset, f"rev_{horizon}").alias(f"{subset}_{horizon}")
        for subset, in_subset in {"fit": ~is_holdout, "held": is_holdout}.items()
        for horizon in ("1m", "3m")
    ]
    grouped = union_by_name([buyers, scoring_users.select(cell_keys)]).groupBy(
        cell_keys
    )
    root_cells = grouped.agg(
        F.count("rev_1m").alias("buyers"), *revenue_aggs, F.lit("").alias("path")
    )
    with ExitStack() as stack:
        cells, depth = stack.enter_context(frozen(root_cells)), 0
        while True:
            frontier = cells.where(F.length("path") == depth)
            splits = stack.enter_context(frozen(_find_best_splits(frontier, rules)))
            if splits.isEmpty():
                return checkpoint(
                    _number_pools(cells).select(*cell_keys, "buyers", "pool.*")
                )
            cells, depth = (
                stack.enter_context(frozen(_split(cells, splits, rules))),
                depth + 1,
            )


def _find_best_splits(cells: DataFrame, rules: Rules) -> DataFrame:
    """For each splittable pool, return the `side` of each value of its best split attribute.

    An attribute's values are ranked by growth, shrunk towards the pool's growth if they have few
    buyers, and split at the threshold with the highest gain. A split is accepted if it lowers the
    holdout squared error, i.e. the holdout shows more than half of the training growth difference.
    """
    attribute_window = Window.partitionBy(*POOL_KEYS, "attribute_name")
    cumulative_window = attribute_window.orderBy("lift")

    def side_total(side: str, name: str) -> Column:
        low = F.col(f"low_{name}")
        return (low if side == "low" else F.col(f"all_{name}") - low).cast("double")

    def growth_diff(subset: str) -> Column:
        low, high = (
            F.try_divide(
                side_total(side, f"{subset}_3m"), side_total(side, f"{subset}_1m")
            )
            for side in ("low", "high")
        )
        return high - low

    shrinkage_factor = F.try_divide("buyers", F.col("buyers") + rules.min_buyers)
    lift = shrinkage_factor * (
        growth("fit_3m", "fit_1m") - growth("all_fit_3m", "all_fit_1m")
    )
    split_weight = F.try_divide(
        side_total("low", "fit_1m") * side_total("high", "fit_1m"), "all_fit_1m"
    )
    is_reliable = (
        F.least(side_total("low", "buyers"), side_total("high", "buyers"))
        >= rules.min_buyers
    )
    candidate_split = F.struct(
        (split_weight * growth_diff("fit") ** 2).alias("gain"),
        (F.try_divide(growth_diff("held"), growth_diff("fit")) > 0.5).alias(
            "is_confirmed"
        ),
        "attribute_name",
        "lift",
    )
    return (
        unpivot_attributes(cells, [*POOL_KEYS, *SUM_COLUMNS], rules.attributes)
        .groupBy(*POOL_KEYS, "attribute_name", "attribute_value")
        .agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS])
        .withColumns(
            {f"all_{name}": F.sum(name).over(attribute_window) for name in SUM_COLUMNS}
        )
        .withColumn("lift", F.zeroifnull(lift))
        .withColumns(
            {f"low_{name}": F.sum(name).over(cumulative_window) for name in SUM_COLUMNS}
        )
        .withColumn(
            "cut", F.max(F.when(is_reliable, candidate_split)).over(attribute_window)
        )
        .where("cut.is_confirmed")
        .withColumn("cut", F.max("cut").over(Window.partitionBy(POOL_KEYS)))
        .where("attribute_name = cut.attribute_name")
        .withColumn(
            "side", F.when(F.col("lift") > F.col("cut.lift"), "1").otherwise("0")
        )
        .select(*POOL_KEYS, "attribute_name", "attribute_value", "side")
    )


def _split(cells: DataFrame, splits: DataFrame, rules: Rules) -> DataFrame:
    """Append each cell's `side` to its `path` if its pool is split."""
    keyed_cells = cells.join(
        splits.select(*POOL_KEYS, "attribute_name").distinct(), POOL_KEYS, "left"
    )
    values = [
        F.when(F.col("attribute_name") == name, F.col(name))
        for name in rules.attributes
    ]
    keyed_cells = keyed_cells.withColumn("attribute_value", F.coalesce(*values))
    joined = join_null_safe(keyed_cells, splits, splits.drop("side").columns, "left")
    return joined.withColumn("path", F.concat_ws("", "path", "side")).select(
        cells.columns
    )


def _number_pools(cells: DataFrame) -> DataFrame:
    """Add the `pool` struct. Months without buyers have no pool and are dropped."""
    revenue = {
        f"rev_{horizon}": F.col(f"fit_{horizon}") + F.col(f"held_{horizon}")
        for horizon in ("1m", "3m")
    }
    pools = (
        cells.withColumns(revenue)
        .groupBy(POOL_KEYS)
        .agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
    )
    growth_window = Window.partitionBy("kpi_dt").orderBy(growth(), "path")
    pool = F.struct(
        F.row_number().over(growth_window).alias("pool_no"),
        F.col("buyers").alias("pool_buyers"),
        growth_coefficient().alias("pool_coeff"),
    )
    return cells.join(
        pools.where(F.col("buyers") > 0).select(*POOL_KEYS, pool.alias("pool")),
        POOL_KEYS,
    )
