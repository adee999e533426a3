"""Tests for secret scanning against Python's `re` module. All credentials are fake."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cohortcast.llm.secret_scans import (
    BASE_RULES,
    RULES,
    ScanLedger,
    Rule,
    redact_spans,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.query_runs import get_physical_plan

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "X" * 12
TEXT_FRAGMENTS = [
    "token",
    "Api_Key",
    "PASSWD",
    "=",
    ":",
    " ",
    '"',
    "é😀",
    "\n",
    "AKIA",
    "X" * 6,
    "ab12" * 4,
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f'😀 token = "{HEX}" and SECRET:{ACCESS}, {HEX[1:]} {ACCESS[:-1]}',
    'token=token = "hidden_behind_a_short_match" password=7_chars',
    "-----BEGIN RSA PRIVATE KEY-----\n"
    + "QUJD" * 12
    + "\n-----END RSA PRIVATE KEY-----",
    "Bearer eyJxxxxxxxxxx.eyJyyyyyyyyyy.zzzz at db://me:madeup@host.invalid/",
    f"é {HEX}\n" * 20_000,
    *[
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=60))
        for seed in range(300)
    ],
]


def plain_spans(text, rules=RULES, whole_match=False):
    matches = [
        (match.start(0 if whole_match else rule.group), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [
        (rules[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def scanned(spark, tmp_path_factory):
    rows = [
        *enumerate(TEXTS),
        *[(n, TEXTS[8]) for n in range(1000, 1200)],
        *[(None, TEXTS[8])] * 2,
    ]
    versions_df = documents(spark, rows, ("blob", "copy", "row", "spans", "odd.name"))
    return ScanLedger(spark, tmp_path_factory.mktemp("ledger")).with_spans(versions_df)


def test_spans_match_python_reference_for_every_row(scanned):
    rows = scanned.collect()
    assert scanned.columns == [
        "doc_id",
        "text",
        "blob",
        "copy",
        "row",
        "odd.name",
        "spans",
    ]
    assert len(rows) == len(TEXTS) + 202
    assert all(row.spans == plain_spans(row.text) for row in rows)
    assert {span.kind for row in rows for span in row.spans} == {
        rule.kind for rule in RULES
    }
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned))


def test_reference_spans_match_hand_computed_values():
    assert plain_spans(TEXTS[8]) == [
        ("assign", 11, 43),
        ("hex", 11, 43),
        ("assign", 56, 72),
        ("access", 56, 72),
    ]
    assert plain_spans(TEXTS[9]) == []


def test_redaction_merges_overlapping_and_adjacent_spans(scanned):
    redacted_df = scanned.select(
        "text", redact_spans(F.col("text"), F.col("spans"), "█")
    )
    for text, redacted in redacted_df.collect():
        chars = list(text or "")
        for _, start, end in plain_spans(text):
            chars[start:end] = "█" * (end - start)
        assert redacted == (text and re.sub("█+", "█", "".join(chars)))


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    history = [(1, f"old {HEX}"), (1, "the secret was removed"), (2, f"old {HEX}")]
    ledger = ScanLedger(spark, tmp_path, BASE_RULES)
    assert ledger.scan(documents(spark, history)) == 2 * 3
    assert ledger.scan(documents(spark, history)) == 0
    versions_df = documents(
        spark, [*history, (3, f"old {HEX}"), (2, f"{ACCESS} {HEX[:20]}")]
    )
    assert ledger.scan(versions_df) == 1 * 3

    stricter_rules = (*BASE_RULES[:2], Rule("hex", "[0-9a-f]{20,}"))
    assert ScanLedger(spark, tmp_path, stricter_rules).scan(versions_df) == 3 * 1
    for rules in (stricter_rules, BASE_RULES):
        rows = ScanLedger(spark, tmp_path, rules).with_spans(versions_df).collect()
        assert [row.spans for row in rows] == [
            plain_spans(row.text, rules) for row in rows
        ]


def test_interrupted_scan_commits_nothing_and_is_retried(
    spark, tmp_path, stop_before_commit
):
    ledger = ScanLedger(spark, tmp_path)
    versions_df = documents(spark, [(1, HEX)])
    with stop_before_commit(), pytest.raises(OSError):
        ledger.scan(versions_df)
    assert ledger.with_spans(versions_df).first().spans == [("hex", 0, 32)]


def test_empty_input_returns_no_spans(spark, tmp_path):
    assert ScanLedger(spark, tmp_path).with_spans(documents(spark, [])).isEmpty()
