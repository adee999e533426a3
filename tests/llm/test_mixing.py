"""Test source mixing against a reference water-filling implementation."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from cohortcast.llm import mixing
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, lower_words, table

SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("source", pa.string()))
CONFLICTING_COLUMNS = ("size", "copies", "weight", "draw", "row", "position")
N_DOCUMENTS = {"": 3, "B": 40, "a": 12, "hot": 300, "z": 60, "é": 25, None: 90}
RNG = random.Random(0)
TEXTS = [
    ("w " * RNG.randint(1, 60), name)
    for name, n in N_DOCUMENTS.items()
    for _ in range(n)
]
TEXTS += [(text, "hot") for text in [*EDGE_CASE_TEXTS, "w " * 3000]] + [
    (None, "wordless")
]
ROWS = [(doc_id, *row) for doc_id, row in enumerate(TEXTS)]
WEIGHTS = {"": 3, "B": 1, "a": 2, "hot": 3, "wordless": 1, "z": 2, "é": 3, None: 1}


@pytest.fixture(scope="module")
def corpus(spark):
    return table(
        spark, SCHEMA, [*ROWS, *ROWS[:5], (None, "no id", "a")], CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="module")
def weights(corpus):
    return mixing.cycling_weights(corpus, (3, 1, 2))


@pytest.fixture(scope="module")
def plan(corpus, weights):
    return mixing.plan_mix(corpus, weights, budget=1.5, max_epochs=2)


def test_weights_cycle_in_code_point_order_with_nulls_last(weights):
    assert dict(weights.collect()) == WEIGHTS


def test_targets_match_water_filling_and_are_met_within_half_a_document(plan):
    sizes, capped = Counter(), set()
    for _, text, source in ROWS:
        sizes[source] += len(lower_words(text))
    for _ in sizes:
        remaining_budget = 1.5 * sizes.total() - sum(
            2 * sizes[source] for source in capped
        )
        level = remaining_budget / sum(
            WEIGHTS[source] for source in sizes.keys() - capped
        )
        capped |= {
            source for source in sizes if level * WEIGHTS[source] > 2 * sizes[source]
        }
    rows = plan.collect()
    assert 1 < len(capped) < len(sizes)
    assert sorted((row.doc_id, row.size) for row in rows) == [
        (doc_id, len(lower_words(text))) for doc_id, text, _ in ROWS
    ]
    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source == source]
        target = min(2 * size, level * WEIGHTS[source])
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_sample_depends_on_seed_but_not_partitioning(corpus, weights, plan, setting):
    setting("spark.sql.shuffle.partitions", "3")
    same_seed_df, other_seed_df = (
        mixing.plan_mix(corpus.coalesce(1), weights, 1.5, 2, seed) for seed in (0, 1)
    )
    assert (
        sorted(same_seed_df.collect())
        == sorted(plan.collect())
        != sorted(other_seed_df.collect())
    )


def test_apply_mix_replicates_whole_rows(corpus, plan):
    mixed_df = mixing.apply_mix(corpus, plan)
    assert mixed_df.columns == corpus.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == +Counter(
        {ROWS[row.doc_id]: row.copies for row in plan.collect()}
    )


@pytest.mark.parametrize(
    ("budget", "targets"), [(0, [0, 0]), (0.1, [30, 10]), (9, [250, 250])]
)
def test_unweighted_sources_are_excluded_for_any_budget(spark, budget, targets):
    rows = [(n, "ten " * 10, "abcd"[n % 4]) for n in range(40)]
    weight_rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", 1.0),
        ("c", float("nan")),
        ("c", None),
        ("c", -1.0),
    ]
    weights = spark.createDataFrame(weight_rows, "source string, weight double")
    plan = mixing.plan_mix(table(spark, SCHEMA, rows), weights, budget, max_epochs=2.5)
    source_totals = plan.groupBy("source", "target").sum("taken").collect()
    assert sorted(source_totals) == [
        (name, n, n) for name, n in zip("abcd", [*targets, 0, 0])
    ]


def test_empty_input_produces_empty_plan(spark):
    empty_df = table(spark, SCHEMA, [])
    assert mixing.plan_mix(empty_df, mixing.cycling_weights(empty_df, [1])).isEmpty()
