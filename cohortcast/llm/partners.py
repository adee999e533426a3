"""Filter documents that share a k-mer down to candidate pairs for a repeat containing it.

A common phrase occurs in too many documents to generate all pairs. Instead, each document's
excerpt around the phrase is shuffled once by the phrase's blocking key (`home`), and only documents
with similar excerpts are paired. The filter has no false negatives: it never drops a pair that has
such a repeat.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.frames import get_shuffle_partitions
from cohortcast.llm.batches import Ragged, lengths_to_offsets, slice_text_batches
from cohortcast.llm.hashing import word_keys
from cohortcast.llm.overlap import Bounds, find_similar_excerpts, is_dense
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.shared_kmers import MAX_MATCH_COUNT
from cohortcast.llm.skew import heavy_keys_from_counts
from cohortcast.llm.text import let
from cohortcast.operators.joins import join_salted

WORDS_PER_PART = 1 << 20
# Words are shuffled as short hash codes. A collision can only cause a false positive.
WORD_CODE_DTYPE = np.dtype("<u2")
REGIONS_SCHEMA = (
    "doc_id long, home int, first int, last int, first_ask int, last_ask int"
)
ANCHORS_SCHEMA = "doc_id long, source_id long, lead array<int>"


def find_candidate_pairs(
    texts: DataFrame, shared_kmers: DataFrame, bounds: Bounds, scratch: ScratchSpace
) -> DataFrame:
    """Pair each `doc_id` with the earlier `source_id`s it may repeat around an uncovered k-mer.

    `shared_kmers` holds the traced output of `find_shared_kmer_starts` and the `spans` of known
    passages. A k-mer is a candidate anchor if no span contains it and enough uncovered matches can
    follow it closely. Each of a pair's `leads` gives the range where an anchor may start: the first
    and last position in the document, then the same in the source.

    A `home` key with more than `WORDS_PER_PART` words is split into parts, and each pair of parts
    is compared in its own group. Small keys are pooled into shared groups.
    """
    regions = (
        scratch.keep(
            shared_kmers.mapInArrow(partial(_find_kmer_regions, bounds), REGIONS_SCHEMA)
        )
        .withColumn("start", F.greatest(F.col("first") - bounds.reach, F.lit(0)))
        .withColumn("end", F.col("last") + bounds.k + bounds.reach)
    )
    key_stats = scratch.keep(
        regions.groupBy("home")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.col("end") - F.col("start")).alias("n_words"),
            F.max(F.when(F.isnotnull("first_ask"), F.col("doc_id"))).alias(
                "last_asker"
            ),
        )
        .where(F.isnotnull("last_asker"))
    )
    n_parts = F.ceil(F.col("n_words") / WORDS_PER_PART)
    n_pools = (
        key_stats.agg(F.sum(F.col("n_words") * n_parts)).first()[0] or 0
    ) // WORDS_PER_PART + 1
    candidates = join_salted(
        regions, key_stats, heavy_keys_from_counts(key_stats, "home"), "inner", "doc_id"
    )
    doc_part = F.pmod(F.xxhash64("doc_id"), n_parts)
    other_part = F.col("other_part")
    part_pair_key = F.xxhash64(
        "home", F.least(doc_part, other_part), F.greatest(doc_part, other_part)
    )
    return (
        _with_word_codes(
            candidates.where(F.col("doc_id") <= F.col("last_asker")), texts
        )
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .withColumn(
            "group",
            F.when(n_parts > 1, part_pair_key).otherwise(
                F.pmod("home", F.lit(n_pools))
            ),
        )
        .select("group", *regions.columns, "codes")
        .repartition(max(get_shuffle_partitions(texts), n_pools // 8), "group")
        .groupBy("group")
        .applyInArrow(lambda group: _find_pairs_in_group(group, bounds), ANCHORS_SCHEMA)
        .groupBy("doc_id", "source_id")
        .agg(F.collect_set("lead").alias("leads"))
    )


def is_uncovered(batch: pa.RecordBatch, k: int) -> np.ndarray:
    """Return a mask over the flattened `starts` for k-mers within none of their row's `spans`."""
    positions = _global_positions(batch["starts"], batch["starts"].flatten())
    start, end = (
        _global_positions(batch["spans"], bound)
        for bound in batch["spans"].flatten().flatten()
    )
    n_started = np.searchsorted(np.sort(start), positions, side="right")
    return n_started == np.searchsorted(np.sort(end), positions + k)


def _global_positions(lists: pa.Array, words: pa.Array) -> np.ndarray:
    """Offset the positions in `words`, one per item of `lists`, so that rows never overlap."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.repeat(np.arange(len(lists)) << 32, lengths) + words.to_numpy()


def _find_kmer_regions(
    bounds: Bounds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge nearby k-mers with the same blocking key into `REGIONS_SCHEMA` rows.

    Each row holds the range of start positions of its k-mers and of its candidate anchors, if any.
    """
    for batch in batches:
        positions = _global_positions(batch["starts"], batch["starts"].flatten())
        blocking_keys, n_matches = (
            batch[name].flatten().to_numpy() for name in ("homes", "n_matches")
        )
        is_anchor = _is_candidate_anchor(
            positions, n_matches * is_uncovered(batch, bounds.k), bounds
        )
        is_anchor[n_matches > 0] &= is_dense(positions[n_matches > 0], bounds)
        order = np.flatnonzero(is_dense(positions, bounds))
        if not len(order):
            continue
        order = order[np.argsort(blocking_keys[order], kind="stable")]
        blocking_keys = blocking_keys[order]
        positions = positions[order]
        is_anchor = is_anchor[order]
        is_boundary = (blocking_keys[1:] != blocking_keys[:-1]) | (
            np.diff(positions) > bounds.k
        )
        region_offsets = np.flatnonzero(np.append(True, is_boundary))
        starts = positions.astype(np.int32)
        first_anchor = np.minimum.reduceat(
            np.where(is_anchor, starts, starts.max()), region_offsets
        )
        last_anchor = np.maximum.reduceat(
            np.where(is_anchor, starts, -1), region_offsets
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(positions[region_offsets] >> 32),
                "home": blocking_keys[region_offsets],
                "first": starts[region_offsets],
                "last": np.maximum.reduceat(starts, region_offsets),
                "first_ask": pa.array(first_anchor, mask=last_anchor < 0),
                "last_ask": pa.array(last_anchor, mask=last_anchor < 0),
            }
        )


def _is_candidate_anchor(
    positions: np.ndarray, n_matches: np.ndarray, bounds: Bounds
) -> np.ndarray:
    """Return a mask of positions from which one source may have `n_kept` matches within `reach`."""
    matched = np.flatnonzero(n_matches)
    counts = n_matches[matched].astype(int)
    prefix_sums = lengths_to_offsets(
        np.where(counts < MAX_MATCH_COUNT, counts, bounds.n_kept)
    )
    window_ends = np.searchsorted(
        positions[matched], positions[matched] + bounds.reach - bounds.k, "right"
    )
    is_candidate = np.zeros(len(positions), bool)
    is_candidate[matched] = prefix_sums[window_ends] - prefix_sums[:-1] >= bounds.n_kept
    return is_candidate


def _with_word_codes(regions: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a `codes` column holding the hash codes of each region's words."""

    def slice_by_region(codes: Column) -> Column:
        def with_excerpt(region: Column) -> Column:
            start, end = (
                region[bound] * WORD_CODE_DTYPE.itemsize for bound in ("start", "end")
            )
            return region.withField("codes", F.substring(codes, start + 1, end - start))

        return F.transform("stretches", with_excerpt)

    doc_regions = F.collect_list(F.struct(*regions.drop("doc_id").columns)).alias(
        "stretches"
    )
    encoded = texts.mapInArrow(_encode_words, "doc_id long, codes binary")
    joined = encoded.join(
        regions.groupBy("doc_id").agg(doc_regions).hint("merge"), "doc_id"
    )
    return joined.select("doc_id", F.inline(let(F.col("codes"), slice_by_region)))


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        codes = word_keys(batch["text"]).as_binary(WORD_CODE_DTYPE.str)
        yield pa.record_batch({"doc_id": batch["doc_id"], "codes": codes})


def _find_pairs_in_group(group: pa.Table, bounds: Bounds) -> pa.Table:
    group = group.sort_by("doc_id")
    doc_ids, blocking_keys, origins = (
        group[name].to_numpy() for name in ("doc_id", "home", "start")
    )
    query_ranges, source_ranges = (
        np.array([group[name].fill_null(-1).to_numpy() for name in names])
        for names in (("first_ask", "last_ask"), ("first", "last"))
    )
    codes = np.frombuffer(b"".join(group["codes"].to_pylist()), WORD_CODE_DTYPE)
    excerpts = Ragged.of(
        codes, pc.binary_length(group["codes"]).to_numpy() // WORD_CODE_DTYPE.itemsize
    )
    pairs = find_similar_excerpts(
        excerpts,
        doc_ids,
        blocking_keys,
        query_ranges - origins,
        source_ranges - origins,
        bounds,
    )
    query_rows, source_rows = np.hstack([np.empty((2, 0), int), *pairs])
    anchors = np.vstack(
        [query_ranges[:, query_rows], source_ranges[:, source_rows]]
    ).T.ravel()
    anchors = Ragged.of(anchors, np.full(len(query_rows), 4)).as_lists()
    return pa.table(
        {
            "doc_id": doc_ids[query_rows],
            "source_id": doc_ids[source_rows],
            "lead": anchors,
        }
    )
