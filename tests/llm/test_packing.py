"""Test that sequence packing round-trips token IDs, and check the planner against brute force."""

import random
from bisect import bisect_left, insort
from collections import Counter
from itertools import combinations, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortcast.llm import packing
from cohortcast.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    prose,
    unpack_ids,
)

CAPACITY = 64
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100 + n, " ".join(prose(n, n))) for n in range(70)],
    *[(200 + n, " a" * n) for n in (62, 63, 64, 127)],
    *[(300 + n, "the same few words") for n in range(90)],
    (400, " ".join(prose("long", 30_000))),
    *[(500, "a row that repeats")] * 2,
    (None, "a row without an id"),
]


def cut(spark, rows):
    input_df = documents(spark, rows, ("length", "ids", "piece"))
    return packing.tokenize_and_split(
        input_df, resolve_tokenizer_path("byte_bpe_50k.json"), 2, CAPACITY
    )


@pytest.fixture(scope="module")
def packed(spark):
    conflicting_columns_df = cut(spark, ROWS).selectExpr(
        "*", "1 AS offset", "2 AS row_id", "3 AS position"
    )
    return packing.pack(conflicting_columns_df, CAPACITY)


def test_chunks_preserve_token_ids_and_only_first_chunk_is_partial(packed):
    expected = Counter()
    all_ids = reference_token_ids(
        resolve_tokenizer_path("byte_bpe_50k.json"), [text for _, text in ROWS], 2
    )
    for (doc_id, _), ids in zip(ROWS, all_ids):
        for chunk_index, end in enumerate(range(len(ids), 0, -CAPACITY)[::-1]):
            start = max(0, end - CAPACITY)
            expected[doc_id, chunk_index, start, end - start, *ids[start:end]] += 1
    assert (
        Counter((*row[:4], *unpack_ids(row.ids)) for row in packed.collect())
        == expected
    )


def test_packing_is_contiguous_and_no_worse_than_best_fit_decreasing(packed):
    rows = sorted(packed.collect(), key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    for sequence_id, chunks in groupby(rows, lambda row: row.sequence_id):
        ids = []
        for chunk in chunks:
            assert (chunk.offset, chunk.row_id, chunk.position) == (len(ids), 2, 3)
            ids += unpack_ids(chunk.ids)
        assert unpack_ids(sequences[sequence_id].ids) == ids
        assert sum(sequences[sequence_id].lengths) == len(ids) <= CAPACITY
    free_space = []
    for length in sorted((row.length for row in rows), reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else CAPACITY) - length,
        )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= len(free_space)


def test_chunk_placement_is_independent_of_partitioning(spark, packed):
    repacked_df = packing.pack(cut(spark, ROWS[::-1]).repartition(7), CAPACITY)
    assert Counter(repacked_df.collect()) == Counter(
        packed.select(repacked_df.columns).collect()
    )


def test_empty_input_produces_no_sequences(spark):
    assert packing.assemble_sequences(packing.pack(cut(spark, []))).isEmpty()


@pytest.mark.parametrize("length", ["0", "65", "CAST(NULL AS LONG)"])
def test_pack_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, {length} AS length"), CAPACITY
        )


@given(st.lists(st.integers(1, 30), max_size=10), st.integers(0, 60))
def test_fullest_combination_matches_brute_force_subset_sum(lengths, capacity):
    sums = {
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    }
    actual = packing.fullest_combination(Counter(lengths), capacity)
    assert actual <= Counter(lengths)
    assert sum(actual.elements()) == max(total for total in sums if total <= capacity)


def test_least_slack_plan_outperforms_greedy_best_fit():
    plan = packing.least_slack_plan(Counter([5, 4, 3, 3, 3, 2]), 10)
    assert [sorted(lengths.elements()) for lengths, _ in plan] == [[2, 3, 5], [3, 3, 4]]


def test_plan_size_is_bounded_for_billions_of_chunks():
    counts = {
        length: random.Random(length).randrange(10**8) for length in range(1, 1025)
    }
    plan = list(packing.least_slack_plan(counts, 1024))
    planned_counts = Counter()
    for lengths, repeats in plan:
        planned_counts.update({length: n * repeats for length, n in lengths.items()})
    assert planned_counts == counts
    assert len(plan) < 3 * 1024
