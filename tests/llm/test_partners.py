"""Test candidate pair filtering against brute-force alignment of all matches in all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cohortcast.llm import partners
from cohortcast.llm.chaining import Run, find_repeat_through_run
from cohortcast.llm.overlap import Bounds
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.shared_kmers import find_shared_kmer_starts
from tests.llm.corpus import documents, prose

EMPTY_SPANS_TYPE = "array<struct<start_word: int, end_word: int>>"


def generate_near_duplicate_groups(min_words, min_identity):
    # The words and their edits are synthetic; many pairs fall near the `min_identity` threshold.
    rng = random.Random(min_words)
    texts = []
    length = min_words * 3 // 2
    for group_id in range(5):
        original = prose(group_id, length)
        original[length // 2 : length // 2] = prose("phrase", min_words // 4)
        for _ in range(6):
            words = list(original)
            n_edits = round(length * (1 - min_identity) * rng.uniform(0.4, 1.3)) + 1
            for pos in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
                new_word = str(rng.random())
                words[pos : pos + 1] = rng.choice(
                    [[], [new_word], [new_word, words[pos]]]
                )
            texts.append(prose((len(texts), "head"), rng.choice([0, 5, 200])) + words)
    return texts


def leading_matches_in_repeats(texts, bounds):
    k = bounds.k
    limits = (bounds.min_words, bounds.min_identity, bounds.reach)
    for (source_id, source), (doc_id, words) in combinations(enumerate(texts), 2):
        positions = {tuple(source[n : n + k]): n for n in range(len(source) - k + 1)}
        kmers = (tuple(words[n : n + k]) for n in range(len(words) - k + 1))
        runs = [
            Run(n, positions[kmer], k)
            for n, kmer in enumerate(kmers)
            if kmer in positions
        ]
        for run, later_run in zip(runs, runs[bounds.n_kept - 1 :]):
            is_leading = later_run.end - run.start <= bounds.reach
            if is_leading and find_repeat_through_run(run, words, source, *limits):
                yield doc_id, source_id, run.start, run.source_start


@pytest.mark.parametrize(
    ("min_words", "min_identity", "words_per_part"),
    [
        (50, 0.8, partners.WORDS_PER_PART),
        (50, 0.8, 600),
        (20, 0.45, 5000),
        (16, 1.0, 5000),
    ],
)
def test_candidate_pairs_cover_all_leading_matches_in_repeats(
    spark, monkeypatch, min_words, min_identity, words_per_part
):
    monkeypatch.setattr(partners, "WORDS_PER_PART", words_per_part)
    bounds = Bounds.of(min_words, min_identity)
    texts = generate_near_duplicate_groups(min_words, min_identity)
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    shared_kmers_df = find_shared_kmer_starts(
        corpus_df, bounds.k, min_words, traced=True
    )
    shared_kmers_df = shared_kmers_df.withColumn(
        "spans", F.lit(None).cast(EMPTY_SPANS_TYPE)
    )
    with ScratchSpace() as scratch:
        rows = partners.find_candidate_pairs(
            corpus_df, shared_kmers_df, bounds, scratch
        ).collect()
    candidates = {(doc_id, source_id): ranges for doc_id, source_id, ranges in rows}
    expected = list(leading_matches_in_repeats(texts, bounds))
    assert expected and all(
        doc_id // 6 == source_id // 6 for doc_id, source_id in candidates
    )
    for doc_id, source_id, start, source_start in expected:
        assert any(
            a <= start <= b and c <= source_start <= d
            for a, b, c, d in candidates[doc_id, source_id]
        )


def test_skewed_kmer_is_assigned_consistently_across_slices(spark):
    # Synthetic texts ending in a repeated word, which makes one k-mer a hot key.
    texts = [
        " ".join([*prose(n, 60), *["la"] * (2000 if n == 3 else 4)]) for n in range(9)
    ]
    rows = find_shared_kmer_starts(
        documents(spark, enumerate(texts)), 4, 50, traced=True
    ).collect()
    assert sorted(len(row.starts) for row in rows) == [1] * 8 + [1997]
    assert len({home for row in rows for home in row.homes}) == 1
    assert all(min(row.n_matches) > 0 for row in rows if row.doc_id)
