"""Tests for quality signals against a Python reference, and cutoffs against their risk bound."""

import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortcast.llm import quality
from cohortcast.llm.binomial import clopper_pearson_upper_bound
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    prose,
    table,
)

SCHEMA = DOCUMENTS_SCHEMA.append(pa.field("lang", pa.string()))
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
CONFLICTING_COLUMNS = ("words", "kept", "stratum", "quality", "n_words", "keys")
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def plain_signals(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols, n_dup = sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines))
    failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    return len(words), len("".join(words)), n_symbols, n_dup, n_repeat, failed


def generate_text_with_symbols(seed, n_symbols):
    """Return a synthetic 100-word text with "#" appended to the first `n_symbols` words."""
    return " ".join(
        word + "#" * (n < n_symbols) for n, word in enumerate(prose(seed, 100))
    )


def test_signals_match_python_reference(spark):
    fragments = ["a", "A", "b", "é😀", "#|", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(random.Random(n).choices(fragments, k=2 * n)) for n in range(200)],
    ]
    texts += [" ".join(prose(0, n)) for n in (49, 50, 200_000)] + ["la " * 50_000]
    texts += [" ".join(prose(1, 25) * 2 + prose(2, n)) for n in (49, 50)]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    input_df = table(
        spark, SCHEMA, [*rows, rows[9], (None, "no id", "en")], CONFLICTING_COLUMNS
    )
    verdicts_df = quality.evaluate_quality(
        input_df, table(spark, LABELS_SCHEMA, [])
    ).orderBy("doc_id")
    assert verdicts_df.select(BASE_COLUMNS).collect() == list(map(plain_signals, texts))
    assert verdicts_df.where("kept = base_failed").isEmpty()


def test_binomial_tail_at_clopper_pearson_bound_equals_alpha(spark):
    cases = [(0, 1), (0, 300), (1, 2), (3, 20), (21, 45), (250, 1500), (5, 5), (0, 0)]
    bound = clopper_pearson_upper_bound(F.col("k"), F.col("n"), F.lit(0.001))
    for k, n, rate in (
        spark.createDataFrame(cases, "k long, n long").select("*", bound).collect()
    ):
        p = Fraction(rate)
        tail = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert rate == 1 if k == n else float(tail) == pytest.approx(0.001, rel=1e-8)


def test_calibrates_cutoffs_per_stratum(spark):
    symbol_counts = {
        "prose": (0, 30),
        "code": (40, 80),
        None: (0, 30),
        "scarce": (0, 30),
    }
    rows = []
    labels = [(None, 1), (0, None), (1, 7), (2, 0), (10**6, 0)]
    for lang, (good_count, bad_count) in symbol_counts.items():
        for n in range(24 if lang == "scarce" else 240):
            is_good = n % 8 < 7
            labels += [(len(rows), int(is_good))] * 2
            rows.append(
                (
                    len(rows),
                    generate_text_with_symbols(
                        len(rows), good_count if is_good else bad_count
                    ),
                    lang,
                )
            )
    probes = [
        (5000 + n, generate_text_with_symbols(n, 35), lang)
        for n, lang in enumerate([*symbol_counts, "unseen"])
    ]
    duplicates = [
        (6000 + n, generate_text_with_symbols("copied", 0), "scarce")
        for n in range(400)
    ]
    labels += [(doc_id, 1) for doc_id, _, _ in duplicates]
    input_df = table(spark, SCHEMA, rows + probes + duplicates, CONFLICTING_COLUMNS)
    accepted_df = quality.drop_rejected(input_df, table(spark, LABELS_SCHEMA, labels))
    accepted_ids = {row.doc_id for row in accepted_df.collect()}
    assert accepted_df.columns == input_df.columns
    assert [lang for n, _, lang in probes if n in accepted_ids] == [
        "code",
        "scarce",
        "unseen",
    ]
    assert all(
        (n in accepted_ids) == (n % 8 < 7 or lang == "scarce") for n, _, lang in rows
    )


def test_holdout_false_rejection_rate_is_within_risk_bound_per_stratum(spark):
    cutoffs = tuple(n / 50 for n in range(35, 50))
    rules = {name: quality.Rule(name, cutoffs) for name in ("x", "y")}
    policy = quality.Policy(risk=0.2, good_worth=0.1, rules=rules)
    is_bad = F.col("id") % 7 == 0
    signals_df = spark.range(200_000, numPartitions=2).select(
        F.col("id").alias("doc_id"),
        F.col("id").alias("fingerprint"),
        (F.col("id") % 20).alias("stratum"),
        F.lit(False).alias("base_failed"),
        (~is_bad).cast("int").alias("label"),
        *[
            (F.rand(n) + 0.3 * is_bad.cast("int")).alias(name)
            for n, name in enumerate(rules)
        ],
    )
    labels_df = signals_df.where("doc_id < 20000").selectExpr(
        "doc_id", "label AS quality"
    )
    verdicts_df = quality.apply_cutoffs(
        signals_df, quality.choose_cutoffs(signals_df, labels_df, policy), policy
    )
    holdout_groups = verdicts_df.where("doc_id >= 20000").groupBy(
        "label", F.col("doc_id") % 20
    )
    for label, _, reject_rate in holdout_groups.agg(
        F.avg((~F.col("kept")).cast("int"))
    ).collect():
        assert 0.05 < reject_rate <= policy.risk if label else reject_rate > 0.3


def test_empty_input_returns_no_verdicts(spark):
    assert quality.evaluate_quality(
        table(spark, SCHEMA, []), table(spark, LABELS_SCHEMA, [(1, 1)])
    ).isEmpty()
