"""Count the shingles that are unique to each document across the whole corpus.

Nearly all shingles occur once, so this is the only step of the Jaccard join that shuffles them all.
They are shuffled as packed hashes, one row per bucket and batch slice. Partitioning a slice
directly into millions of buckets would produce one row per shingle, so a large corpus is
partitioned in several passes, each of which subdivides the partitions of the previous pass.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.batches import Ragged, slice_text_batches
from cohortcast.llm.hashing import shingle_sets
from cohortcast.llm.scratch import ScratchSpace

TEXT_BYTES_PER_BUCKET = 8 << 20
MIN_BUCKETS = 128
# One pass handles up to 32 GB of text; two passes handle up to 128 TB.
PILES_PER_PASS = 4096
SHINGLE_PARTITION_SCHEMA = "pile long, single binary, holders binary, repeated binary"


def count_unshared_shingles(
    texts: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each `doc_id` with unshared shingles and `n_own`, a close lower bound on their count.

    The bucket count scales with the corpus, so each bucket fits in one task. A shingle that
    repeats within a slice is shuffled once, without its document ids, so frequent shingles do not
    cause skew. The result is independent of the number of passes.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    first_pass, *later_passes = _plan_passes(
        max(MIN_BUCKETS, n_bytes // TEXT_BYTES_PER_BUCKET)
    )
    partitioned = texts.mapInArrow(
        partial(_partition_shingles, first_pass, width), SHINGLE_PARTITION_SCHEMA
    )
    for finer_pass in later_passes:
        # Rows of a partition can be subdivided independently, so Spark may split a skewed one.
        rebalanced = partitioned.hint("rebalance", "pile").sortWithinPartitions("pile")
        partitioned = rebalanced.mapInArrow(
            partial(_repartition_shingles, finer_pass), SHINGLE_PARTITION_SCHEMA
        )
    counts = partitioned.groupBy("pile").applyInArrow(
        _count_in_bucket, "doc_id long, n_own long"
    )
    return scratch.keep(counts.groupBy("doc_id").agg(F.sum("n_own").alias("n_own")))


class _PartitionPass(NamedTuple):
    """A hash partitioning pass with `span` buckets per partition; `span` is 1 in the last pass."""

    n_buckets: int
    span: int

    def deal(self, hashes: np.ndarray, holders: np.ndarray) -> pa.RecordBatch:
        """Partition `hashes` into `SHINGLE_PARTITION_SCHEMA` rows.

        `holders` gives the document id of each hash; hashes past its end are known duplicates.
        The high 32 bits of a hash select its bucket, and the low 32 bits are its key within it.
        """
        is_distinct, is_singleton = _distinct_and_singleton_masks(hashes)
        is_singleton[len(holders) :] = False
        partition_ids = (hashes >> 32) % self.n_buckets // self.span
        order = np.argsort(
            partition_ids.astype(np.min_scalar_type(self.n_buckets)), kind="stable"
        )
        offsets = np.flatnonzero(
            np.diff(partition_ids[order], prepend=-1, append=self.n_buckets)
        )
        singletons = Ragged(order, offsets).where(is_singleton[order])
        repeated = Ragged(order, offsets).where((is_distinct & ~is_singleton)[order])
        hash_dtype = "<i4" if self.span == 1 else "<i8"
        return pa.record_batch(
            {
                "pile": partition_ids[order[offsets[:-1]]],
                "single": Ragged(
                    hashes[singletons.values], singletons.offsets
                ).as_binary(hash_dtype),
                "holders": Ragged(
                    holders[singletons.values], singletons.offsets
                ).as_binary("<i8"),
                "repeated": Ragged(hashes[repeated.values], repeated.offsets).as_binary(
                    hash_dtype
                ),
            }
        )


def _plan_passes(n_buckets: int) -> list[_PartitionPass]:
    passes = [_PartitionPass(n_buckets, 1)]
    while (span := passes[0].span * PILES_PER_PASS) < n_buckets:
        passes.insert(0, _PartitionPass(n_buckets, span))
    return passes


def _partition_shingles(
    first: _PartitionPass, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles = shingle_sets(batch["text"], width)
        yield first.deal(
            shingles.values, np.repeat(batch["doc_id"].to_numpy(), shingles.lengths)
        )


def _repartition_shingles(
    finer: _PartitionPass, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.concatenate(
            [_unpack_array(batch[name], "<i8") for name in ("single", "repeated")]
        )
        yield finer.deal(hashes, _unpack_array(batch["holders"], "<i8"))


def _count_in_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    singletons = []
    doc_ids = []
    repeated = np.zeros(0, "<i4")
    for batch in batches:
        singletons.append(_unpack_array(batch["single"], "<i4"))
        doc_ids.append(_unpack_array(batch["holders"], "<i8"))
        repeated = np.union1d(repeated, _unpack_array(batch["repeated"], "<i4"))
    doc_ids = np.concatenate(doc_ids)
    _, is_singleton = _distinct_and_singleton_masks(
        np.concatenate([*singletons, repeated])
    )
    unique_doc_ids, counts = np.unique(
        doc_ids[is_singleton[: len(doc_ids)]], return_counts=True
    )
    yield pa.record_batch({"doc_id": unique_doc_ids, "n_own": counts})


def _unpack_array(packed: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _distinct_and_singleton_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for one occurrence of each distinct value and for values that occur once."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    is_distinct, is_singleton = np.empty((2, len(values)), bool)
    is_distinct[order], is_singleton[order] = (
        is_boundary[:-1],
        is_boundary[:-1] & is_boundary[1:],
    )
    return is_distinct, is_singleton
