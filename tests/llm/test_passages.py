"""Tests for duplicate passage detection and its components against brute-force references."""

import random
from collections import defaultdict
from itertools import product
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortcast.llm import chaining
from cohortcast.llm.batches import ragged_ranges
from cohortcast.llm.hashing import hash_words, word_keys
from cohortcast.llm.passages import FUZZY, find_passages, remove_passages
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.seeds import remaining_runs, seed_runs
from cohortcast.llm.shared_kmers import find_repeated_seeds, find_shared_kmer_starts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lower_words, prose
from tests.query_runs import sum_operator_metric

CONFLICTING_COLUMNS = ("start", "seed", "spans", "row", "source_doc_id")
PASSAGE = prose("passage", 120)
SHADOWED = prose("shadowed", 60)
HUGE = prose("huge", 50_000)
SCRAPPED = prose("scrapped", 60)
# Each ID below is an edited copy of the previous ID. SPACINGS holds (length, edit interval) pairs.
SPACINGS = [(60, 10), (100, 10), (200, 9), (404, 8), (64, 6), (54, 5)] * 5
EVENLY_EDITED_SPACINGS = {2001 + 2 * n: spacing for n, spacing in enumerate(SPACINGS)}
RANDOMLY_EDITED_IDS = range(3001, 3300, 2)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def has_near_duplicate_span(a, b):
    """Return whether any two spans of 50+ words have matching end words and identity >= 0.8."""
    for start, source_start in product(range(len(a) - 49), range(len(b) - 49)):
        if a[start] == b[source_start]:
            row = list(range(len(b) - source_start + 1))
            for i, x in enumerate(a[start:], 1):
                prev_row, row = row, [i]
                for j, y in enumerate(b[source_start:], 1):
                    row.append(
                        min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                    )
                    if x == y and min(i, j) >= 50 and 5 * row[j] <= max(i, j):
                        return True
    return False


def generate_edited_pairs():
    # The words and edits are synthetic.
    bodies, rng = {}, random.Random(0)
    for doc_id, (length, interval) in EVENLY_EDITED_SPACINGS.items():
        bodies[doc_id - 1], bodies[doc_id] = prose(doc_id, length), prose(
            doc_id, length
        )
        for pos in range(4, length, interval):
            bodies[doc_id][pos] = "x"
    for doc_id in RANDOMLY_EDITED_IDS:
        bodies[doc_id - 1], bodies[doc_id] = prose(doc_id, 60), prose(doc_id, 60)
        for pos in sorted(rng.sample(range(60), rng.randint(10, 16)), reverse=True):
            edit = rng.choice([[], ["x"], ["x", bodies[doc_id][pos]]])
            bodies[doc_id][pos : pos + 1] = edit
    return bodies


def within(doc_id, words):
    return " ".join(
        [*prose((doc_id, "head"), 30), *words, *prose((doc_id, "tail"), 30)]
    )


@pytest.fixture(scope="module")
def texts():
    # Synthetic edits: one substitution, one deletion and two insertions.
    edited = [
        *PASSAGE[:30],
        "x",
        *PASSAGE[31:60],
        *PASSAGE[61:90],
        "y",
        "z",
        *PASSAGE[90:],
    ]
    bodies = {
        1: PASSAGE,
        2: [word.upper() for word in PASSAGE],
        3: edited,
        4: PASSAGE[:49],
        5: PASSAGE[10:60],
        6: PASSAGE[:60] + prose("aside", 70) + PASSAGE[60:],
        7: PASSAGE[60:] + PASSAGE[:60],
        10: SHADOWED[:40],
        11: SHADOWED[20:],
        12: SHADOWED,
        13: SHADOWED,
        14: SCRAPPED[:40],
        15: SCRAPPED[20:],
        16: SCRAPPED,
        17: [*SCRAPPED[:30], "x", *SCRAPPED[31:]],
        20: prose("twice", 80) * 2,
        21: ["la", "di", "da"] * 70,
        22: ["la", "di", "da"] * 90,
        30: HUGE,
        31: HUGE[700:45_000],
    } | {doc_id: PASSAGE[20:100] for doc_id in range(1000, 1150)}
    bodies |= generate_edited_pairs()
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS * 2, 100))
    return {
        doc_id: within(doc_id, words) for doc_id, words in bodies.items()
    } | edge_cases


@pytest.fixture(scope="module")
def corpus(spark, texts):
    return documents(
        spark, [*texts.items(), (1, texts[1]), (None, texts[1])], CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="module")
def passages(corpus):
    return find_passages(corpus)


@pytest.fixture(scope="module")
def found(passages, texts):
    rows = sorted(passages.collect())
    return {
        doc_id: [row[1:7] for row in rows if row.doc_id == doc_id] for doc_id in texts
    }


def test_maps_exact_and_near_duplicates_to_earliest_document(found):
    assert found[2] == [(30, 150, 1, 30, 150, 0)]
    assert found[3] == [(30, 151, 1, 30, 150, 4)]
    assert found[5] == [(30, 80, 1, 40, 90, 0)]
    assert found[31] == [(30, 44_330, 30, 730, 45_030, 0)]
    assert all(
        found[doc_id] == [(30, 110, 1, 50, 130, 0)] for doc_id in range(1000, 1150)
    )


def test_insertion_or_reordering_splits_passage(found):
    assert found[6] == [(30, 90, 1, 30, 90, 0), (160, 220, 1, 90, 150, 0)]
    assert found[7] == [(30, 90, 1, 90, 150, 0), (90, 150, 1, 30, 90, 0)]


def test_finds_duplicate_when_seeds_first_occur_in_short_fragments(found):
    assert found[13] == [(30, 90, 12, 30, 90, 0)]


def test_finds_near_duplicate_when_seeds_first_occur_in_short_fragments(found):
    assert found[17] == [(30, 90, 16, 30, 90, 1)]
    assert not any(found[doc_id] for doc_id in [14, 15, 16])


def test_finds_near_duplicates_with_evenly_spaced_edits(found):
    for doc_id, (length, _) in EVENLY_EDITED_SPACINGS.items():
        covered = {pos for start, end, *_ in found[doc_id] for pos in range(start, end)}
        assert covered.issuperset(range(35, 25 + length))


def test_matches_brute_force_alignment_near_identity_threshold(texts, found):
    bodies = generate_edited_pairs()
    expected = {
        n
        for n in RANDOMLY_EDITED_IDS
        if has_near_duplicate_span(bodies[n], bodies[n - 1])
    }
    assert 0 < len(expected) < len(RANDOMLY_EDITED_IDS)
    reported = {n for n in RANDOMLY_EDITED_IDS if found[n]}
    assert reported == expected, f"{len(reported)} reported, {len(expected)} expected"
    for doc_id in expected:
        for start, end, source_id, source_start, source_end, n_edits in found[doc_id]:
            span = lower_words(texts[doc_id])[start:end]
            source_span = lower_words(texts[source_id])[source_start:source_end]
            assert (
                levenshtein(span, source_span)
                <= n_edits
                <= max(len(span), len(source_span)) / 5
            )


def test_covers_periodic_text_without_one_passage_per_offset(found):
    covered = {pos for start, end, *_ in found[22] for pos in range(start, end)}
    assert covered == set(range(30, 300)) and len(found[22]) <= 6


def test_ignores_first_short_intra_document_and_edge_case_occurrences(found):
    assert not any(
        found[doc_id] for doc_id in [1, 4, 10, 11, 12, 20, 21, 30, *range(100, 116)]
    )


def test_covers_exact_duplicate_windows_except_margins(texts, found):
    first_doc_ids = {}
    width = FUZZY.min_words
    margin = FUZZY.k - 1
    for doc_id in sorted(texts):
        words = lower_words(texts[doc_id])
        covered = {pos for start, end, *_ in found[doc_id] for pos in range(start, end)}
        for start in range(len(words) - width + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + width])), doc_id
                )
                < doc_id
            ):
                assert covered.issuperset(range(start + margin, start + width - margin))


def test_removes_only_duplicate_passages(corpus, passages, texts):
    cleaned_df = remove_passages(corpus, passages)
    cleaned_texts = dict(cleaned_df["doc_id", "text"].collect())
    assert cleaned_df.columns == corpus.columns
    assert cleaned_texts[3] == within(3, [])
    assert cleaned_texts[6] == within(6, prose("aside", 70))
    assert all(
        cleaned_texts[doc_id] == texts[doc_id] for doc_id in [1, 4, *range(100, 116)]
    )


def test_second_pass_does_not_shuffle_one_row_per_unshared_word(
    spark, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    unrelated = [(doc_id, " ".join(prose(doc_id, 5000))) for doc_id in range(10, 30)]
    # These synthetic edits leave no seed for the first pass to match.
    edited = ["x" if pos % 6 == 4 else word for pos, word in enumerate(PASSAGE[:64])]
    corpus = documents(
        spark, [*unrelated, (1, within(1, PASSAGE)), (2, within(2, edited))]
    )
    get_writer = type(corpus).write.fget
    shuffle_counts = []

    def counting_writer(df):
        shuffle_counts.append(
            sum_operator_metric(df, "Exchange", "shuffleRecordsWritten")
        )
        return get_writer(df)

    def spy_second_pass(*args):
        monkeypatch.setattr(type(corpus), "write", property(counting_writer))
        return remaining_runs(*args)

    monkeypatch.setattr("cohortcast.llm.passages.remaining_runs", spy_second_pass)
    assert find_passages(corpus).collect() == [(2, 30, 94, 1, 30, 94, 10, 54 / 64)]
    assert 0 < sum(shuffle_counts) < 10_000


@pytest.fixture
def second_pass_rows(spark, monkeypatch):
    """Record the shuffled row count of each DataFrame the second pass writes."""
    df_class = type(spark.range(0))
    shuffle_counts = []
    get_writer = df_class.write.fget

    def counting_writer(df):
        shuffle_counts.append(
            sum_operator_metric(df, "Exchange", "shuffleRecordsWritten")
        )
        return get_writer(df)

    def spy_second_pass(*args):
        monkeypatch.setattr(df_class, "write", property(counting_writer))
        return remaining_runs(*args)

    monkeypatch.setattr("cohortcast.llm.passages.remaining_runs", spy_second_pass)
    return shuffle_counts


def test_common_phrase_does_not_cause_all_pairs_join(spark, second_pass_rows):
    # The phrase and edits are synthetic; no four consecutive words match outside the phrase.
    bodies = {doc_id: prose("phrase", 14) + prose(doc_id, 40) for doc_id in range(150)}
    bodies[149] = [
        "x" if n in range(14, 54, 4) else word for n, word in enumerate(bodies[77])
    ]
    corpus = documents(spark, [(n, within(n, words)) for n, words in bodies.items()])
    assert [row[:7] for row in find_passages(corpus).collect()] == [
        (149, 30, 84, 77, 30, 84, 10)
    ]
    assert 0 < sum(second_pass_rows) < 10_000


def test_repeated_word_does_not_shuffle_one_row_per_match(spark, second_pass_rows):
    # Synthetic texts that repeat a single word.
    corpus = documents(spark, [(n, within(n, ["la"] * 45)) for n in range(12)])
    assert find_passages(corpus).isEmpty()
    assert 0 < sum(second_pass_rows) < 10_000


def test_many_near_duplicates_do_not_shuffle_one_row_per_pair_and_kmer(
    spark, second_pass_rows
):
    # These synthetic edits leave no seed for the first pass to match.
    base = prose("form", 400)
    bodies = [
        [f"x{n}" if i % 7 == 6 else word for i, word in enumerate(base)]
        for n in range(20)
    ]
    rows = find_passages(documents(spark, enumerate(map(" ".join, bodies)))).collect()
    assert sorted(row[:7] for row in rows) == [
        (n, 0, 398, 0, 0, 398, 56) for n in range(1, 20)
    ]
    assert 0 < sum(second_pass_rows) < 10_000


def test_word_keys_match_iff_words_match():
    # Synthetic texts built from random characters.
    rng = random.Random(0)
    alphabet = "aaaaaaaaAAb\0é\x08\t\r\x0e !"
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=length)) for length in range(300)),
    ]
    texts.append(
        " ".join("a" * length + suffix for length in range(20) for suffix in "aAb\0")
    )
    rows = word_keys(pa.array(["cut off", *texts])[1:])
    words = list(map(lower_words, texts))
    assert rows.lengths.tolist() == list(map(len, words))
    keys, words = rows.values.tolist(), sum(words, [])
    assert len(set(keys)) == len(set(words)) == len(set(zip(keys, words)))


@pytest.mark.parametrize("texts", [[], [None], [""], [" \n", None]])
def test_texts_without_words_have_no_keys(texts):
    assert word_keys(pa.array(texts, pa.string())).lengths.tolist() == [0] * len(texts)


@pytest.fixture
def stored_seeds(monkeypatch):
    """Record the row count and file paths of each materialized seed table."""
    original_keep, seed_tables = ScratchSpace.keep, []

    def spy_keep(scratch, df):
        stored_df = original_keep(scratch, df)
        if "seed" in stored_df.columns:
            seed_tables.append(
                (
                    stored_df.count(),
                    [Path(urlsplit(uri).path) for uri in stored_df.inputFiles()],
                )
            )
        return stored_df

    monkeypatch.setattr(ScratchSpace, "keep", spy_keep)
    return seed_tables


def test_seeds_that_occur_once_are_not_stored(spark, stored_seeds):
    unrelated = [(doc_id, " ".join(prose(doc_id, 5000))) for doc_id in range(10, 30)]
    corpus = documents(
        spark, [*unrelated, (1, within(1, PASSAGE)), (2, within(2, PASSAGE))]
    )
    with ScratchSpace() as scratch:
        assert [run[:3] for run in seed_runs(corpus, 8, 50, scratch).collect()] == [
            (2, 1, 0)
        ]
    assert 0 < max(n_rows for n_rows, _ in stored_seeds) < 2 * len(PASSAGE)


def test_deletes_first_pass_seed_files_before_second_pass(
    spark, stored_seeds, monkeypatch
):
    files_exist = []

    def spy_second_pass(*args):
        files_exist.extend(path.exists() for _, paths in stored_seeds for path in paths)
        return remaining_runs(*args)

    monkeypatch.setattr("cohortcast.llm.passages.remaining_runs", spy_second_pass)
    corpus = documents(spark, [(n, within(n, PASSAGE)) for n in (1, 2)])
    assert find_passages(corpus).collect() == [(2, 30, 150, 1, 30, 150, 0, 1.0)]
    assert files_exist and not any(files_exist)


def test_skewed_seed_matches_single_occurrence_in_another_partition(spark):
    # Synthetic texts that repeat a single word.
    docs_df = documents(spark, [(1, "la")]).union(documents(spark, [(2, "la " * 2000)]))

    def extract_seeds(batch):
        hashes = hash_words(batch["text"])
        doc_ids = batch["doc_id"].to_numpy().repeat(hashes.lengths)
        return (
            hashes.values.view("i8"),
            doc_ids,
            ragged_ranges(0, hashes.lengths).values,
        )

    occurrences = sorted(
        row[1:] for row in find_repeated_seeds(docs_df, extract_seeds).collect()
    )
    assert occurrences == [
        (1, 0, True),
        *[(2, start, start == 0) for start in range(2000)],
    ]


def test_shared_kmer_starts_match_brute_force(spark, texts):
    occurrences = defaultdict(list)
    for doc_id, text in texts.items():
        if len(words := lower_words(text)) >= 50:
            for start in range(len(words) - 3):
                occurrences[tuple(words[start : start + 4])].append((doc_id, start))
    rows = find_shared_kmer_starts(
        documents(spark, texts.items()).fillna(""), 4, 50
    ).collect()
    expected = sorted(
        pos for group in occurrences.values() if len(group) > 1 for pos in group
    )
    assert (
        sorted((doc_id, start) for doc_id, starts in rows for start in starts)
        == expected
    )


def test_empty_input_returns_no_passages(spark):
    assert find_passages(documents(spark, [])).isEmpty()


@given(
    st.lists(st.integers(0, 2), max_size=30), st.lists(st.integers(0, 2), max_size=30)
)
def test_edit_distance_matches_reference_levenshtein(a, b):
    edits = levenshtein(a, b)
    assert chaining.edit_distance(a, b) == (
        edits if edits <= chaining.MAX_GAP_EDITS else None
    )


@pytest.mark.parametrize("seed", range(20))
def test_best_chain_score_matches_exhaustive_predecessor_search(seed):
    rng, gap_cost = random.Random(seed), 0.25
    starts = [rng.choices(range(99), k=2) for _ in range(40)]
    runs = sorted({chaining.Run(*pair, rng.randint(1, 12)) for pair in starts})

    def get_gaps(a, b):
        return b.start - a.start - a.length, b.source_start - a.source_start - a.length

    scores = {}
    for run in runs:
        gains = [
            scores[a] - gap_cost * sum(get_gaps(a, run))
            for a in scores
            if min(get_gaps(a, run)) >= 0
        ]
        scores[run] = run.length + max([0, *gains])
    chains = list(chaining.collinear_chains(runs, gap_cost))
    gaps = [gap for a, b in zip(chains[0], chains[0][1:]) for gap in get_gaps(a, b)]
    assert sum(run.length for run in chains[0]) - gap_cost * sum(gaps) == max(
        scores.values()
    )
    assert min(gaps, default=0) >= 0
    assert sorted(run for chain in chains for run in chain) == runs
