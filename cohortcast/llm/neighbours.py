"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

Inputs have `vec_id` and `embedding` columns. Vectors that are null, empty or zero, or that contain
a null or non-finite value, are dropped. So are vectors whose squared norm is outside the range of
a double, which cannot happen with 32-bit values. Only vectors of the same dimension are compared.
Ids are deduplicated with `deduplicate_by_id`, other columns are ignored, and empty input produces
empty output.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.frames import get_shuffle_partitions
from cohortcast.llm.text import deduplicate_by_id
from cohortcast.llm.vantage_tree import KnnSearch, VantagePointTree, build_tree
from cohortcast.operators.joins import join_lookup
from cohortcast.workspace import checkpoint

NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    embeddings: DataFrame, shard_numbers: int = 1 << 20, leaf_size: int = 256
) -> DataFrame:
    """Build an index with one serialized tree per shard. It can be saved as a table and reused.

    Valid vectors are hash-partitioned by id, so duplicate vectors do not cause skew.
    Each shard holds about `shard_numbers` vector elements.
    """
    if leaf_size < 2:
        raise ValueError("a leaf holds at least two vectors")

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(*_as_arrays(shard), leaf_size)
        return _serialize_arrays(shard, tree._asdict())

    schema = "dimension int, part long, ids binary, vectors binary, nodes binary"
    shards = _partition_vectors(embeddings, shard_numbers).groupBy("dimension", "part")
    return checkpoint(
        shards.applyInArrow(build_shard_tree, schema).withColumnRenamed("part", "shard")
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_numbers: int = 1 << 19,
) -> DataFrame:
    """Return the top `k` `vec_id`s by `score` for each `query_id`, with a 1-based `rank`.

    Ties go to the smaller id, and the row with the query's own id is excluded. `score` is the
    inner product in double precision. A `relaxation` of 1 is exact. Larger values prune more of
    each tree; any missed neighbour is at most that many times closer than the last result.

    Queries are batched into blocks of about `block_numbers` vector elements, and each task
    searches one tree with one block at a time.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation are at least 1")

    def serialize_block(block: pa.Table) -> pa.Table:
        return _serialize_arrays(
            block, dict(zip(("query_ids", "queries"), _as_arrays(block), strict=True))
        )

    blocks = checkpoint(
        _partition_vectors(queries, block_numbers)
        .groupBy("dimension", "part")
        .applyInArrow(
            serialize_block,
            "dimension int, part long, query_ids binary, queries binary",
        )
        .withColumnRenamed("part", "block")
    )
    join_keys = ["dimension", "shard", "block"]

    def replicate_by(
        partition_col: str, other_df: DataFrame, df: DataFrame
    ) -> DataFrame:
        partition_ids = other_df.select("dimension", partition_col)
        replicated = join_lookup(
            df, partition_ids, ["dimension"], spread_by=df.columns[1]
        )
        return replicated.repartition(get_shuffle_partitions(df), *join_keys)

    tasks = replicate_by("block", blocks, index).join(
        replicate_by("shard", index, blocks), join_keys
    )
    candidates = tasks.mapInArrow(partial(_search, k, relaxation), NEIGHBOURS_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if there are none."""
    hits = exact.join(retrieved, ["query_id", "vec_id"], "left_semi").count()
    return hits / total if (total := exact.count()) else 1.0


def _partition_vectors(embeddings: DataFrame, elements_per_partition: int) -> DataFrame:
    """Return valid vectors with their `dimension` and hash partition (`part`) within it."""
    deduplicated = deduplicate_by_id(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    vector = F.col("embedding").cast("array<double>")
    squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_vectors = deduplicated.where(
        squared_norm.between(np.finfo(float).tiny, np.finfo(float).max)
    ).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimension"),
    )
    n_parts = F.ceil(F.count("*") * F.col("dimension") / elements_per_partition).alias(
        "n_parts"
    )
    partition_counts = valid_vectors.groupBy("dimension").agg(n_parts)
    joined = join_lookup(
        valid_vectors, partition_counts, ["dimension"], spread_by="vec_id"
    )
    return joined.withColumn("part", F.pmod(F.xxhash64("vec_id"), "n_parts"))


def _as_arrays(partition: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = partition["embedding"].combine_chunks().flatten().cast(pa.float64())
    return partition["vec_id"].to_numpy(), values.to_numpy().reshape(len(partition), -1)


def _serialize_arrays(partition: pa.Table, arrays: dict[str, np.ndarray]) -> pa.Table:
    key_columns = {name: partition[name][:1] for name in ("dimension", "part")}
    return pa.table(
        key_columns | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _deserialize_array(
    task: pa.StructScalar, name: str, width: int | None = None
) -> np.ndarray:
    """Deserialize a binary field as an id array, or as a float matrix if `width` is given."""
    buffer = task[name].as_buffer()
    return (
        np.frombuffer(buffer).reshape(-1, width)
        if width
        else np.frombuffer(buffer, np.int64)
    )


def _search(
    k: int, relaxation: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for task in (task for batch in batches for task in batch.to_struct_array()):
        dimension = task["dimension"].as_py()
        read_field = partial(_deserialize_array, task)
        tree = VantagePointTree(
            read_field("ids"),
            read_field("vectors", dimension),
            read_field("nodes", dimension + 3),
        )
        top_k = KnnSearch(
            tree,
            read_field("query_ids"),
            read_field("queries", dimension),
            k,
            relaxation,
        )
        query_indices, result_indices = np.nonzero(top_k.scores > -np.inf)
        yield pa.record_batch(
            {
                "query_id": read_field("query_ids")[query_indices],
                "vec_id": top_k.ids[query_indices, result_indices],
                "score": top_k.scores[query_indices, result_indices],
            }
        )
