"""Find the locations of word k-mers that occur more than once in the corpus.

Most k-mers are unique and cannot match anything. To filter them out, k-mers are shuffled as one
packed row per bucket and batch. The remaining ones are packed again and regrouped by document.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import (
    Ragged,
    group_offsets,
    ragged_ranges,
    stable_argsort,
    slice_text_batches,
)
from cohortcast.llm.hashing import BASE, hash_spans, word_keys

TEXT_BYTES_PER_BUCKET = 8 << 20
MIN_BUCKETS = 16
WORDS_PER_SOURCE_BLOCK = 256
KMER_BUCKET_SCHEMA = "bucket long, marks binary, holders binary, starts binary"
MATCH_BUCKET_SCHEMA = (
    "bucket long, holders binary, starts binary, homes binary, n_matches binary"
)
SHARED_KMERS_SCHEMA = (
    "doc_id long, starts array<int>, homes array<int>, n_matches array<tinyint>"
)
SEED_BUCKET_SCHEMA = "bucket long, seeds binary, holders binary, starts binary"
SEEDS_SCHEMA = "seed long, doc_id long, start int, is_first boolean"
PACKED_DTYPES = {
    "marks": "<u4",
    "seeds": "<i8",
    "holders": "<i8",
    "starts": "<i4",
    "homes": "<i4",
    "n_matches": "i1",
}
# Sentinel fingerprint and source block for a k-mer too frequent to send to a single bucket.
COMMON_KMER_MARKER = 0
# Start position of a placeholder entry, which only flags a k-mer as a hot key in its bucket.
NO_LOCATION = -1
# `n_matches` saturates at this value.
MAX_MATCH_COUNT = np.iinfo(np.int8).max


def find_shared_kmer_starts(
    texts: DataFrame, k: int, min_words: int, traced: bool = False
) -> DataFrame:
    """Return each `doc_id` with the sorted `starts` of its repeated k-mers.

    The result may include a few false positives. If `traced`, two more arrays describe each
    k-mer. `homes` identifies the source block of its first occurrence, so equal k-mers share a
    value, as do most k-mers of a phrase. `n_matches` is an upper bound on its number of
    occurrences in any single earlier document.

    Texts with fewer than `min_words` words are ignored. The bucket count scales with the corpus.
    To avoid skew, a k-mer that exceeds one bucket's share of a batch is spread across buckets.
    """
    n_buckets = _estimate_bucket_count(texts)
    shared_kmers = (
        texts.mapInArrow(
            partial(_bucket_kmers, k, min_words, n_buckets), KMER_BUCKET_SCHEMA
        )
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket_rows: _find_repeated_kmers_in_bucket(bucket_rows, n_buckets),
            MATCH_BUCKET_SCHEMA,
        )
        .repartition(n_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_group_by_document, SHARED_KMERS_SCHEMA)
    )
    return shared_kmers if traced else shared_kmers.select("doc_id", "starts")


def find_repeated_seeds(
    texts: DataFrame, extract_seeds: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Return the seeds that occur more than once, as `SEEDS_SCHEMA` rows.

    `is_first` is true once per seed and document. `extract_seeds` returns the hashes, document
    ids and start positions of the seeds in a batch of `texts`, in order.
    """
    n_buckets = _estimate_bucket_count(texts)

    def bucket_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            buckets, seeds, doc_ids, starts, _ = _assign_buckets(
                *extract_seeds(batch), n_buckets
            )
            yield _pack_buckets(buckets, seeds=seeds, holders=doc_ids, starts=starts)

    bucketed = texts.mapInArrow(bucket_seeds, SEED_BUCKET_SCHEMA).repartition(
        n_buckets, "bucket"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        lambda bucket_rows: _find_repeated_seeds_in_bucket(bucket_rows, n_buckets),
        SEEDS_SCHEMA,
    )


def _estimate_bucket_count(texts: DataFrame) -> int:
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(MIN_BUCKETS, n_bytes // TEXT_BYTES_PER_BUCKET)


def _bucket_kmers(
    k: int, min_words: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash k-mers and pack them into `KMER_BUCKET_SCHEMA` rows.

    The high 32 bits of a hash select the bucket, and the low 32 bits are its fingerprint there.
    """
    for batch in slice_text_batches(batches):
        words = word_keys(batch["text"])
        positions = ragged_ranges(
            0, (words.lengths - k + 1) * (words.lengths >= min_words)
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), positions.lengths)
        starts = positions.values
        hashes = hash_spans(
            words.values, np.repeat(words.offsets[:-1], positions.lengths) + starts, k
        )
        buckets, hashes, doc_ids, starts, hot_indices = _assign_buckets(
            hashes, doc_ids, starts, n_buckets
        )
        hashes[hot_indices] = COMMON_KMER_MARKER
        yield _pack_buckets(buckets, marks=hashes, holders=doc_ids, starts=starts)


def _assign_buckets(
    hashes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return a batch's buckets, hashes, document ids and starts, plus the indices of hot entries.

    Entries with a hot hash are bucketed by document id to avoid skew. The bucket that the hash
    would normally map to gets a placeholder entry whose start is `NO_LOCATION`.
    """
    sorted_hashes = np.sort(hashes)
    threshold = max(len(hashes) // n_buckets, MAX_MATCH_COUNT)
    hot_hashes = np.unique(
        sorted_hashes[threshold:][
            sorted_hashes[threshold:] == sorted_hashes[:-threshold]
        ]
    )
    hot_indices = np.flatnonzero(np.isin(hashes, hot_hashes))
    hashes = np.append(hashes, hot_hashes)
    buckets = (hashes >> 32) % n_buckets
    buckets[hot_indices] = _hash_ids(doc_ids[hot_indices]) % n_buckets
    starts = np.pad(starts, (0, len(hot_hashes)), constant_values=NO_LOCATION)
    return buckets, hashes, np.pad(doc_ids, (0, len(hot_hashes))), starts, hot_indices


def _find_repeated_seeds_in_bucket(bucket_rows: pa.Table, n_buckets: int) -> pa.Table:
    seeds, doc_ids, starts = _unpack_buckets(bucket_rows)
    _, group_ids, counts = np.unique(seeds, return_inverse=True, return_counts=True)
    is_redistributed = (seeds >> 32) % n_buckets != bucket_rows["bucket"][0].as_py()
    order = np.flatnonzero(
        ((counts[group_ids] > 1) | is_redistributed) & (starts != NO_LOCATION)
    )
    order = order[stable_argsort(group_ids[order])]
    is_first = np.zeros(len(order), bool)
    is_first[group_offsets(seeds[order], doc_ids[order])[:-1]] = True
    occurrences = {
        "seed": seeds[order],
        "doc_id": doc_ids[order],
        "start": starts[order],
    }
    return pa.table({**occurrences, "is_first": is_first})


def _find_repeated_kmers_in_bucket(bucket_rows: pa.Table, n_buckets: int) -> pa.Table:
    """Find repeated fingerprints and rebucket them by document as `MATCH_BUCKET_SCHEMA` rows."""
    fingerprints, doc_ids, starts = _unpack_buckets(bucket_rows)
    order = stable_argsort(fingerprints)
    offsets = group_offsets(fingerprints[order])
    sizes = np.diff(offsets)
    is_repeated = (sizes > 1) | (
        fingerprints[order[offsets[:-1]]] == COMMON_KMER_MARKER
    )
    order = np.sort(order[np.repeat(is_repeated, sizes)])
    order = order[np.argsort(doc_ids[order], kind="stable")]
    fingerprints, doc_ids, starts = fingerprints[order], doc_ids[order], starts[order]
    source_blocks, n_matches = np.empty((2, len(fingerprints)), int)
    order = stable_argsort(fingerprints)
    source_blocks[order], n_matches[order] = _trace_kmer_sources(
        fingerprints[order], doc_ids[order], starts[order]
    )
    columns = {
        "holders": doc_ids,
        "starts": starts,
        "homes": source_blocks,
        "n_matches": n_matches,
    }
    occurrences = {
        name: values[starts != NO_LOCATION] for name, values in columns.items()
    }
    return pa.table(
        _pack_buckets(_hash_ids(occurrences["holders"]) % n_buckets, **occurrences)
    )


def _trace_kmer_sources(
    fingerprints: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `homes` and `n_matches` for occurrences sorted by fingerprint, then document id."""
    kmer_offsets = group_offsets(fingerprints)
    doc_offsets = group_offsets(fingerprints, doc_ids)
    first_indices = kmer_offsets[:-1]
    sizes = np.diff(kmer_offsets)
    max_per_doc = np.maximum.reduceat(
        np.diff(doc_offsets), np.searchsorted(doc_offsets, first_indices)
    )
    is_later_doc = doc_ids > np.repeat(doc_ids[first_indices], sizes)
    n_matches = (
        np.repeat(np.minimum(max_per_doc, MAX_MATCH_COUNT), sizes) * is_later_doc
    )
    source_blocks = np.repeat(
        _hash_ids(doc_ids[first_indices])
        + starts[first_indices] // WORDS_PER_SOURCE_BLOCK,
        sizes,
    )
    is_hot = np.logical_or.reduceat(
        (fingerprints == COMMON_KMER_MARKER) | (starts == NO_LOCATION), first_indices
    )
    is_hot = np.repeat(is_hot, sizes)
    return np.where(is_hot, COMMON_KMER_MARKER, source_blocks), np.where(
        is_hot, MAX_MATCH_COUNT, n_matches
    )


def _group_by_document(answers: pa.Table) -> pa.Table:
    doc_ids, *columns = _unpack_buckets(answers)
    unique_ids, row_indices = np.unique(doc_ids, return_inverse=True)
    order = np.argsort(row_indices << 32 | columns[0])
    sizes = np.bincount(row_indices)
    list_columns = [Ragged.of(values[order], sizes).as_lists() for values in columns]
    return pa.table([unique_ids, *list_columns], ["doc_id", *answers.column_names[2:]])


def _pack_buckets(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with its values from each column packed into a binary field."""
    order = stable_argsort(buckets)
    offsets = group_offsets(buckets[order])
    packed_columns = {
        name: Ragged(values[order], offsets).as_binary(PACKED_DTYPES[name])
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[order[offsets[:-1]]], **packed_columns})


def _unpack_buckets(bucket_rows: pa.Table) -> list[np.ndarray]:
    names = bucket_rows.column_names[1:]
    return [
        np.frombuffer(b"".join(bucket_rows[name].to_pylist()), PACKED_DTYPES[name])
        for name in names
    ]


def _hash_ids(ids: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each id."""
    return (ids.view(np.uint64) * BASE >> np.uint64(32)).view(np.int64)
