"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from cohortcast.llm import jaccard, own_shingles
from cohortcast.llm.components import connected_components
from cohortcast.llm.scratch import ScratchSpace
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_words, prose

CONFLICTING_COLUMNS = (
    "n_shingles",
    "component_id",
    "set_id",
    "size",
    "n_own",
    "count",
    "row",
)


def shingles(text, width):
    words = lower_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_links(texts, config):
    shingle_sets = {
        doc_id: shingles(text, config.width) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(sorted(shingle_sets.items()), 2)
        if set_a and len(set_a & set_b) >= config.threshold * len(set_a | set_b)
    ]
    return shingle_sets, edges


@pytest.fixture(scope="module")
def texts():
    """Generate near-threshold clusters, a long chain, boilerplate, duplicates and edge cases."""
    rng, word_lists = random.Random(1), []
    for cluster_id in range(6):
        base = prose(cluster_id, rng.choice([12, 40, 120]))
        for _ in range(35):
            words = base[
                rng.choice([0, 0, 2]) : len(base) - rng.randrange(len(base) // 4)
            ]
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y", "z"])
            word_lists.append(words)
    chain_words = prose("river", 500)
    boilerplate = prose("footer", 80)
    long_doc = prose("huge", 60_000)
    word_lists += [chain_words[start : start + 100] for start in range(0, 400, 10)]
    word_lists += [prose(("own", n), n) + boilerplate for n in range(8, 30)]
    word_lists += [prose("edge", n_words) for n_words in (34, 44)]
    word_lists += [prose("short of it", n_words) for n_words in (33, 44)]
    word_lists += [long_doc, long_doc[5000:], ["la"] * 300, ["la"] * 5] + [
        prose("copied", 30)
    ] * 60
    doc_texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-1000, 1000), len(doc_texts)), doc_texts))


def test_groups_match_brute_force_connected_components(spark, texts):
    shingle_sets, edges = brute_force_links(texts, jaccard.NEAR_DUPLICATE)
    roots = find_component_roots(texts, edges)
    rows = list(texts.items())
    input_df = documents(
        spark,
        [*rows, *rows[:9], (rows[0][0], "!"), (None, "no id")],
        CONFLICTING_COLUMNS,
    )
    assert sorted(jaccard.near_duplicate_groups(input_df).collect()) == [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in sorted(texts)
    ]


@pytest.mark.parametrize(
    "rule", [jaccard.NEAR_DUPLICATE, jaccard.SimilarityConfig(Fraction(2, 5), 2)]
)
def test_similar_pairs_and_membership_match_brute_force(spark, texts, rule):
    shingle_sets, edges = brute_force_links(texts, rule)
    members, pairs = jaccard.similar_pairs(documents(spark, texts.items()), rule)
    members, pairs = {row.doc_id: row for row in members.collect()}, pairs.collect()
    set_id_pairs = {frozenset((members[a].set_id, members[b].set_id)) for a, b in edges}
    assert sorted(sorted(pair[:2]) for pair in pairs) == sorted(
        sorted(pair) for pair in set_id_pairs if len(pair) == 2
    )
    assert all(
        j
        == len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b, j in pairs
    )
    for doc_id, row in members.items():
        assert shingle_sets[row.set_id] == shingle_sets[doc_id]
        assert row.n_links == sum(doc_id in edge for edge in edges)


def test_large_cluster_with_outliers_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    base = prose("crowd", 150)
    cluster = []
    for doc_id in range(1500):
        edits = dict.fromkeys(rng.sample(range(150), doc_id % 9), f"edit{doc_id}")
        cluster.append(
            (doc_id, " ".join(edits.get(i, word) for i, word in enumerate(base)))
        )
    original_verified = jaccard._PrefixIndex._verified
    match_counts = []

    def count_and_verify(index, matches_df):
        match_counts.append(matches_df.count())
        return original_verified(index, matches_df)

    monkeypatch.setattr(jaccard._PrefixIndex, "_verified", count_and_verify)
    groups_df = jaccard.near_duplicate_groups(documents(spark, cluster))
    assert groups_df.where("doc_id % 9 <= 4 AND component_id > 0").isEmpty()
    assert sum(match_counts) < 40 * len(cluster)


def test_adaptive_prefix_extends_over_rare_shingles_only(spark):
    doc_freqs = {
        1: [3] * 100,
        2: [3] * 26 + [9000] * 74,
        3: [3] * 28 + [9000] * 72,
        4: [3] * 74,
    }
    rows = [
        (key, 100, i, n)
        for key, counts in doc_freqs.items()
        for i, n in enumerate(counts)
    ]
    counts_df = spark.createDataFrame(
        rows, "set_id long, size long, shingle long, n_rows long"
    )
    prefixes_df = jaccard.adaptive_prefixes(counts_df, jaccard.NEAR_DUPLICATE)
    assert dict(prefixes_df["set_id", "n_matches"].collect()) == {
        1: jaccard.MAX_MATCHES,
        2: 1,
        3: 3,
    }


@pytest.mark.parametrize(("piles_per_pass", "n_passes"), [(4096, 1), (12, 2), (6, 3)])
def test_unshared_shingle_counts_are_independent_of_pass_count(
    spark, texts, monkeypatch, piles_per_pass, n_passes
):
    monkeypatch.setattr(own_shingles, "PILES_PER_PASS", piles_per_pass)
    assert len(own_shingles._plan_passes(own_shingles.MIN_BUCKETS)) == n_passes
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    doc_freqs = Counter(
        shingle for shingle_set in shingle_sets.values() for shingle in shingle_set
    )
    expected = Counter(
        doc_id
        for doc_id, shingle_set in shingle_sets.items()
        for shingle in shingle_set
        if doc_freqs[shingle] == 1
    )
    input_df = (
        documents(spark, texts.items()).fillna("", "text").repartition(5, "doc_id")
    )
    with ScratchSpace() as scratch:
        assert (
            dict(own_shingles.count_unshared_shingles(input_df, 5, scratch).collect())
            == expected
        )


def test_drop_near_duplicates_handles_empty_input(spark):
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, [], CONFLICTING_COLUMNS)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert deduplicated_df.isEmpty()


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *[(2000, leaf) for leaf in range(1000, 1400)] * 2]
    with ScratchSpace() as scratch:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch
        ).collect()
    star = [*range(1001, 1400), 2000]
    assert sorted(actual) == [(n, 0) for n in range(1, 300)] + [(n, 1000) for n in star]
