"""Tests for token files: exact round trips, random access, corruption and task retries."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from zstandard import ZstdError

from cohortcast.llm import token_files
from cohortcast.llm.batches import Ragged
from cohortcast.llm.planes import ShardLayout, ShardReader, ShardWriter
from cohortcast.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    fail_first_attempt,
    reference_token_ids,
    prose,
    unpack_ids,
)

SORTED_DOCUMENTS = [
    (None, "no id"),
    *enumerate(EDGE_CASE_TEXTS, -3),
    *[(50, "a tie"), (50, "a tie"), (50, "broken by text")],
    *[(100 + n, " ".join(prose(n, 3 * n))) for n in range(60)],
    (2**62, " ".join(prose("long", 40_000))),
]


def write(spark, rows, output_dir, **options):
    input_df = documents(spark, rows, ("start", "ids", "file"))
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(
        input_df, str(output_dir), tokenizer_path, 1, **options
    )


def assert_round_trip(spark, output_dir):
    ids = reference_token_ids(
        resolve_tokenizer_path("word_bpe_49k.json"),
        [text for _, text in SORTED_DOCUMENTS],
        1,
    )
    starts = accumulate(map(len, ids), initial=0)
    rows = (
        token_files.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    )
    assert [(*row[:3], unpack_ids(row.ids)) for row in rows] == [
        (doc_id, start, len(doc_tokens), doc_tokens)
        for (doc_id, _), start, doc_tokens in zip(SORTED_DOCUMENTS, starts, ids)
    ]


def serialize_shard(ids, layout):
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, layout)
    for doc_id, doc_tokens in enumerate(np.array_split(ids, 7)):
        writer.add([doc_id], Ragged.of(doc_tokens, np.array([len(doc_tokens)])))
    writer.finish()
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize(
    "layout", [ShardLayout(), ShardLayout(block_ids=1001, plane_bits=1)]
)
def test_round_trip_matches_tokenizer_in_doc_id_order(spark, tmp_path, setting, layout):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write(spark, SORTED_DOCUMENTS[::-1], tmp_path / "with space é", layout=layout)
    assert len(list(tmp_path.glob("*/shards/*"))) > 1
    assert_round_trip(spark, tmp_path / "with space é")


def test_splits_large_partition_into_multiple_shards(spark, tmp_path, setting):
    setting("spark.sql.shuffle.partitions", "1")
    write(
        spark,
        [(n, "many words " * 200_000) for n in range(5)],
        tmp_path,
        shard_ids=1000,
    )
    rows = token_files.read_token_files(spark, str(tmp_path)).drop("ids").collect()
    assert len(list(tmp_path.glob("shards/*"))) > 1
    assert sorted(rows) == [(n, n * 400_001, 400_001) for n in range(5)]


def test_ignores_shards_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    write_shards = token_files._write
    monkeypatch.setattr(
        token_files, "_write", lambda *args: fail_first_attempt(write_shards(*args))
    )
    write(spark, SORTED_DOCUMENTS, tmp_path)
    n_manifest_entries = spark.read.parquet(str(tmp_path / "manifest")).count()
    assert len(list(tmp_path.glob("shards/*"))) == 2 * n_manifest_entries
    assert_round_trip(spark, tmp_path)


def test_empty_table_round_trips_and_is_not_overwritten(spark, tmp_path):
    write(spark, [], tmp_path)
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write(spark, SORTED_DOCUMENTS, tmp_path)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n_ids", [7, 999, 1000, 1001])
def test_reads_arbitrary_ranges_of_uint32_ids(plane_bits, n_ids):
    ids = np.random.default_rng(0).integers(0, 2**32, n_ids, np.uint32)
    reader = ShardReader(
        pa.BufferReader(serialize_shard(ids, ShardLayout(100, plane_bits)))
    )
    for start, end in [
        (0, n_ids),
        (n_ids - 1, n_ids),
        (3, 5),
        (n_ids // 3, n_ids // 2),
    ]:
        assert reader.ids(start, end).tolist() == ids[start:end].tolist()


def test_detects_corruption_and_still_reads_intact_chunks():
    ids = np.random.default_rng(0).integers(0, 50_000, 10_000, np.uint32)
    shard_bytes = bytearray(serialize_shard(ids, ShardLayout(1000)))
    assert len(shard_bytes) < 0.55 * ids.nbytes
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(pa.BufferReader(shard_bytes[:-1]))
    shard_bytes[500] ^= 1
    reader = ShardReader(pa.BufferReader(shard_bytes))
    assert reader.ids(1000, 3000).tolist() == ids[1000:3000].tolist()
    with pytest.raises((ValueError, ZstdError)):
        reader.ids(0, 10)
