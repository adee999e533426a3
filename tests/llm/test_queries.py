"""Tests for the corpus queries and pipeline on the sample tables."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortcast.catalog import load_reference_sql
from cohortcast.llm import queries
from cohortcast.llm.jaccard import NEAR_DUPLICATE
from cohortcast.llm.secret_scans import BASE_RULES
from cohortcast.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, reference_token_ids, prose, unpack_ids
from tests.llm.test_jaccard import brute_force_links, find_component_roots
from tests.llm.test_quality_rules import BASE_COLUMNS, plain_signals
from tests.llm.test_secret_scans import plain_spans
from tests.sql_check import assert_matches_sql


def texts_of(table):
    return dict(sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))


def checksum(ids):
    return zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return texts_of(pq.read_table(f"{sample_dir}/documents.parquet"))


@pytest.mark.parametrize("query", [queries.near_duplicate_groups, queries.url_verdicts])
def test_result_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir).toArrow(), load_reference_sql(query), sample_dir
    )


def test_stored_token_offsets_and_checksums_match_tokenizer(spark, sample_dir, texts):
    ids = reference_token_ids(
        resolve_tokenizer_path(queries.FILE_TOKENIZER), texts.values(), 1
    )
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert sorted(queries.stored_token_ids(spark, sample_dir).collect()) == list(
        expected
    )


def test_packed_pieces_match_checksums_and_pack_efficiently(spark, sample_dir, texts):
    ids = dict(
        zip(
            texts,
            reference_token_ids(
                resolve_tokenizer_path(queries.PACKING_TOKENIZER), texts.values(), 2
            ),
        )
    )
    rows = queries.packed_pieces(spark, sample_dir).collect()
    n_tokens = sum(map(len, ids.values()))
    for row in rows:
        assert row.ids_crc32 == checksum(ids[row.doc_id][row.start :][: row.length])
    assert sum(row.length for row in rows) == n_tokens
    min_sequences = max(n_tokens / 1024, sum(row.length > 512 for row in rows))
    assert len({row.sequence_id for row in rows}) <= 1.01 * min_sequences


def test_secret_findings_counts_and_digest_match_base_rule_spans(
    spark, sample_dir, texts
):
    rows = queries.secret_findings(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id], BASE_RULES, whole_match=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [serialized_spans.count(rule.kind) for rule in BASE_RULES]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )


def test_secret_findings_span_full_assignment_when_value_meets_min_length(
    spark, tmp_path
):
    # These credentials are fake.
    text = f'😀 Token = "{"ab12" * 8}" password=7_chars AKIA{"X" * 12}'
    pq.write_table(
        pa.table({"doc_id": [1], "text": [text]}), tmp_path / "documents.parquet"
    )
    serialized_spans = "assign:2:43,hex:11:43,access:62:78"
    expected = (
        1,
        1,
        1,
        1,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )
    assert queries.secret_findings(spark, str(tmp_path)).collect() == [expected]


def test_quality_cutoffs_reject_only_low_quality_documents(spark, sample_dir, texts):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).orderBy("doc_id")
    assert verdicts_df.select(BASE_COLUMNS).collect() == list(
        map(plain_signals, texts.values())
    )
    rejected = (
        verdicts_df.where("NOT kept AND NOT base_failed")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert {row.quality for row in rejected} == {0}


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, tmp_path
):
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    long_text = " ".join(prose("long", 40_000))
    edge_cases = [
        {"doc_id": 5000 + n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows = sample.to_pylist() + edge_cases * 2 + [{"text": long_text}]
    df = spark.createDataFrame(pa.Table.from_pylist(rows, sample.schema))
    df = df.selectExpr(
        "*", *[f"1 AS {name}" for name in ("kept", "spans", "others", "copies")]
    )
    input_dtypes, outputs = df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        stage(spark, df, sample_dir).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        outputs.append(df.toArrow())
    filtered, deduped, redacted, mixed = map(texts_of, outputs[:4])

    assert long_text in filtered.values() and len(filtered) == len(outputs[0])
    assert not any(plain_signals(text)[-1] for text in filtered.values())
    assert set(deduped) == set(
        find_component_roots(
            filtered, brute_force_links(filtered, NEAR_DUPLICATE)[1]
        ).values()
    )
    changed = [
        row for row in outputs[2].to_pylist() if row["text"] != deduped[row["doc_id"]]
    ]
    assert redacted.keys() == deduped.keys() and not any(
        map(plain_spans, redacted.values())
    )
    assert len(changed) == sum(bool(plain_spans(text)) for text in deduped.values()) > 0
    assert all(row["n_chars"] == len(row["text"]) for row in changed)
    copy_counts = Counter(outputs[3]["doc_id"].to_pylist())
    assert set(copy_counts.values()) == {1, 2} and mixed.items() < redacted.items()

    ids = dict(
        zip(
            mixed,
            reference_token_ids(
                resolve_tokenizer_path(queries.PACKING_TOKENIZER), mixed.values(), 2
            ),
        )
    )
    n_packed = Counter()
    for piece in outputs[4].to_pylist():
        n_packed[piece["doc_id"]] += piece["length"]
        assert (
            unpack_ids(piece["ids"])
            == ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
    assert n_packed == {
        doc_id: n * len(ids[doc_id]) for doc_id, n in copy_counts.items()
    }


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{sample_dir}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
