"""Distributed connected components, without collecting edges to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.skew import heavy_keys_from_counts
from cohortcast.operators.joins import join_salted


def connected_components(pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root `node` in `pairs` to its `root`, the smallest ID in its component.

    `pairs` is an edge list with two ID columns. A node's parent is its smallest neighbour with a
    lower ID. Each iteration moves every edge to its endpoints' parents and points each node at
    its grandparent, so the number of iterations is logarithmic in a component's diameter.
    """
    cols = pairs.columns
    edges = scratch.keep(
        pairs.select(F.greatest(*cols).alias("high"), F.least(*cols).alias("low"))
    )
    while True:
        nodes = scratch.keep(_nodes(edges))
        if nodes.where(F.isnotnull("parent") & (F.col("n_rows") > 1)).isEmpty():
            return edges.toDF("node", "root")
        edges = scratch.keep(_contract_edges(edges, nodes))


def _nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `parent` (null if it has none) and its degree as `n_rows`."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min(F.nullif("low", "node")).alias("parent"), F.count("*").alias("n_rows")
    )


def _contract_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    heavy_keys = heavy_keys_from_counts(nodes, "node")
    for end, other_end in (("high", "low"), ("low", "high")):
        parents = nodes.select("node", F.coalesce("parent", "node")).toDF(
            end, f"above_{end}"
        )
        edges = join_salted(
            edges, parents, heavy_keys.toDF(end, "salts"), "inner", other_end
        )
    is_parent_edge = F.col("low") == F.col("above_high")
    cols = (
        F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high")),
        "above_low",
    )
    contracted = edges.select(
        F.greatest(*cols).alias("high"), F.least(*cols).alias("low")
    )
    return contracted.where(F.col("high") != F.col("low")).distinct()
