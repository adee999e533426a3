"""Test the vantage-point tree search against brute-force k-nearest neighbours."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortcast.llm import neighbours, queries
from cohortcast.llm.vantage_tree import KnnSearch, build_tree
from tests.llm.corpus import table

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [math.nan, 1, 1],
    [1, -math.inf, 1],
]


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        scores = [
            (-np.cumsum(query * vector)[-1], vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        rows += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(rows)


def test_unrelaxed_search_is_exact_with_ties_mixed_dimensions_and_invalid_rows(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(500, 3)) * rng.lognormal(size=(500, 1))
    edge_cases = [[1e-30, 0, 0], [3e30, 1, 1], [1, 2], [2, 1], [5] * 2000]
    raw_vectors = [*random_vectors, *[[4, 4, 0.1]] * 150, *edge_cases]
    vectors = {
        n - 50: np.float32(vector).tolist() for n, vector in enumerate(raw_vectors)
    }
    rows = [
        *vectors.items(),
        (7, vectors[7]),
        (None, vectors[7]),
        *enumerate(INVALID_VECTORS, 1000),
    ]
    input_df = table(
        spark, SCHEMA, rows, ("score", "rank", "part", "dimension", "query_id")
    )
    index_df = neighbours.build_index(input_df, shard_numbers=500, leaf_size=4)
    actual_df = neighbours.search(index_df, input_df, k=7, block_numbers=700)
    assert index_df.count() > 4
    assert sorted(actual_df.collect()) == brute_force_knn(vectors, vectors, 7)


def test_production_search_has_at_least_90_percent_recall(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    expected = spark.createDataFrame(
        [row[::2] for row in expected], "query_id long, vec_id long"
    )
    assert (
        neighbours.recall(queries.nearest_neighbours(spark, sample_dir), expected)
        >= 0.9
    )


@pytest.mark.parametrize(
    "stretched", [[2], [3], [100, 10, 3], np.geomspace(0.2, 5, 4000)]
)
def test_production_search_maintains_recall_with_varying_vector_norms(
    spark, tmp_path, stretched
):
    vectors = np.random.default_rng(2).normal(size=(4000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[: len(stretched)] *= np.float32(stretched)[:, None]
    ids = np.arange(len(vectors))
    pq.write_table(
        pa.table([ids, list(vectors)], SCHEMA.names), tmp_path / "embeddings.parquet"
    )
    scores = np.where(
        ids[::20, None] != ids, vectors[::20].astype(float) @ vectors.T, -np.inf
    )
    top_k = np.argsort(-scores)[:, :20]
    expected = {
        (query_id, vec_id)
        for query_id, neighbour_ids in zip(ids[::20], top_k)
        for vec_id in neighbour_ids
    }
    actual = queries.nearest_neighbours(spark, str(tmp_path))[
        "query_id", "vec_id"
    ].collect()
    recall = len(expected.intersection(actual)) / len(expected)
    assert recall >= 0.99


def test_relaxation_reduces_comparisons_within_approximation_bound():
    vectors = np.random.default_rng(1).normal(size=(6000, 5))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(len(vectors))
    tree = build_tree(ids, vectors, leaf_size=8)
    exact, relaxed = (
        KnnSearch(tree, ids[:99], vectors[:99], 5, factor) for factor in (1, 2)
    )
    assert relaxed.n_compared < 0.6 * exact.n_compared < 0.06 * 99 * len(vectors)
    assert (np.sqrt(1 - relaxed.scores) <= 2 * np.sqrt(1 - exact.scores)[:, -1:]).all()


def test_search_returns_no_rows_without_valid_vectors(spark):
    for rows in ([], enumerate(INVALID_VECTORS)):
        input_df = table(spark, SCHEMA, rows)
        assert neighbours.search(
            neighbours.build_index(input_df), input_df, 3
        ).isEmpty()
    with pytest.raises(ValueError):
        neighbours.search(input_df, input_df, 3, relaxation=0.5)
