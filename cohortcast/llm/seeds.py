"""Merge word k-mers shared between documents into exact-match runs.

`seed_runs` matches each k-mer to its first occurrence in the corpus, so a passage in a million
documents produces only a million matches. `remaining_runs` matches words not yet covered by a
passage against every earlier document that `find_candidate_pairs` returns as a possible source.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortcast.frames import get_slice_count, get_shuffle_partitions
from cohortcast.llm.batches import (
    Ragged,
    group_offsets,
    lengths_to_offsets,
    ragged_ranges,
    stable_argsort,
    chunk_slices,
    slice_text_batches,
)
from cohortcast.llm.hashing import hash_spans, hash_words, word_keys
from cohortcast.llm.overlap import Bounds
from cohortcast.llm.partners import is_uncovered, find_candidate_pairs
from cohortcast.llm.scratch import ScratchSpace
from cohortcast.llm.shared_kmers import (
    SEEDS_SCHEMA,
    find_repeated_seeds,
    find_shared_kmer_starts,
)
from cohortcast.llm.skew import heavy_keys_from_counts
from cohortcast.operators.joins import find_heavy_keys, join_salted

MATCHES_PER_BUCKET = 1 << 16
WORDS_PER_CELL = 16
KMER_DTYPE = np.dtype([("seed", "<i8"), ("start", "<i4")])
KMERS_SCHEMA = "doc_id long, kmers binary, open_kmers binary"
MATCHES_SCHEMA = "doc_id long, source_id long, shift int, start int, end int"
RUNS_SCHEMA = "doc_id long, source_id long, runs array<array<int>>"
TILES_SCHEMA = f"{MATCHES_SCHEMA}, seed long, first int, last int, is_tiled boolean, is_doubtful boolean"
MATCH_COLUMNS = ["doc_id", "source_id", "shift", "start", "end"]


def seed_runs(
    texts: DataFrame, k: int, min_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Find runs of words (`start` to `end`) that a `doc_id` shares with an earlier `source_id`.

    A run's position in the source is offset by `shift` words. The seeds are minimizers: the k-mer
    with the smallest hash in each window of `k` consecutive k-mers. They cover every repeat,
    except for fewer than `k` words at either end.

    If shared seeds cover a region without forming a run of `min_words`, their first occurrences
    may be in documents that contain only fragments of it. To avoid missing exact repeats, all
    windows of `min_words` words around those seeds are also matched, in every document.
    """
    minimizers = scratch.keep(
        find_repeated_seeds(texts, partial(_minimizers, k, min_words))
    )
    matches, heavy_keys = _match_to_first_occurrence(minimizers, k, scratch)
    buckets = _bucket_by_document(matches, minimizers.count())
    tiles = scratch.keep(
        buckets.applyInArrow(
            lambda bucket: _build_tiles(bucket, k, min_words), TILES_SCHEMA
        )
    )

    ambiguous_seeds = tiles.where("is_doubtful").select("seed").distinct()
    occurrences = join_salted(
        tiles.where("is_tiled"), ambiguous_seeds, heavy_keys, "inner", "doc_id"
    )
    spans = occurrences.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "last")).alias("spans")
    )
    windows = texts.join(spans, "doc_id").mapInArrow(
        partial(_extract_windows, min_words), SEEDS_SCHEMA
    )
    windows = scratch.keep(windows)
    window_matches, _ = _match_to_first_occurrence(windows, min_words, scratch)

    all_matches = (
        tiles.where(F.isnotnull("end"))
        .select(MATCH_COLUMNS)
        .union(window_matches.select(MATCH_COLUMNS))
    )
    repeats = all_matches.where(F.col("source_id") < F.col("doc_id"))
    return _bucket_by_document(repeats, tiles.count() + windows.count()).applyInArrow(
        _merge_adjacent_matches, MATCHES_SCHEMA
    )


def remaining_runs(
    texts: DataFrame,
    passages: DataFrame,
    min_words: int,
    min_identity: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return document pairs with `runs`, such that every repeat outside `passages` contains a run.

    Each uncovered k-mer is matched against the earlier candidate documents that contain it. A match
    is retained if enough others follow closely, at a similar shift, for it to be the first of the
    matches that every repeat must preserve. A chain can only yield a repeat if it contains an
    anchor, i.e. a run that overlaps one of the pair's `leads`.

    Each run is encoded as [start, source start, length, anchor flag (1 or 0)]. Runs and k-mers are
    packed, so each pair takes a single row regardless of how many it has.
    """
    bounds = Bounds.of(min_words, min_identity)
    spans = F.collect_list(F.struct("start_word", "end_word")).alias("spans")
    shared_starts = scratch.keep(
        find_shared_kmer_starts(texts, bounds.k, min_words, traced=True)
    )
    shared_starts = shared_starts.join(
        passages.groupBy("doc_id").agg(spans), "doc_id", "left"
    )
    pairs = scratch.keep(find_candidate_pairs(texts, shared_starts, bounds, scratch))

    paired_ids = scratch.keep(
        pairs.select(F.explode(F.array(*MATCH_COLUMNS[:2])).alias("doc_id")).distinct()
    )
    paired_texts = texts.join(paired_ids, "doc_id").join(
        shared_starts.join(paired_ids, "doc_id"), "doc_id"
    )
    kmers = scratch.keep(
        paired_texts.mapInArrow(partial(_extract_kmers, bounds.k), KMERS_SCHEMA)
    )
    query_kmers = pairs.join(
        kmers.select("doc_id", "open_kmers").hint("merge"), "doc_id"
    )
    source_kmers = kmers.select(F.col("doc_id").alias("source_id"), "kmers")
    joined = join_salted(
        query_kmers,
        source_kmers,
        find_heavy_keys(pairs, ["source_id"]),
        "inner",
        "doc_id",
    )
    return joined.mapInArrow(partial(_find_anchor_runs, bounds), RUNS_SCHEMA)


def _match_to_first_occurrence(
    seeds: DataFrame, k: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Match seeds shared across documents to their first occurrence; return matches and heavy keys."""
    first_occurrences = scratch.keep(
        seeds.where("is_first")
        .groupBy("seed")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("doc_id").alias("source_id"),
            F.min_by("start", "doc_id").alias("source_start"),
        )
        .where(F.col("n_rows") > 1)
    )
    heavy_keys = heavy_keys_from_counts(first_occurrences, "seed")
    matches = join_salted(
        seeds, first_occurrences, heavy_keys, "inner", "doc_id"
    ).withColumns(
        {"shift": F.col("source_start") - F.col("start"), "end": F.col("start") + k}
    )
    return matches.select("seed", *MATCH_COLUMNS), heavy_keys


def _bucket_by_document(matches: DataFrame, max_rows: int) -> GroupedData:
    """Group `matches` into hash buckets by `doc_id`, sized for at most `max_rows` rows in total."""
    n_buckets = max(get_slice_count(matches), max_rows // MATCHES_PER_BUCKET)
    bucketed = matches.withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets))
    )
    return bucketed.repartition(
        max(get_shuffle_partitions(matches), n_buckets // 8), "bucket"
    ).groupBy("bucket")


def _find_span_islands(
    spans: pa.Table, *keys: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's island start and end, and whether it is the island's first span.

    An island is a group of overlapping or adjacent spans with equal `keys`.
    """
    start, end, *key_columns = (
        spans[name].to_numpy() for name in ("start", "end", *keys)
    )
    order = np.lexsort((start, *key_columns))
    group_sizes = np.diff(group_offsets(*(values[order] for values in key_columns)))
    group_base = np.repeat(np.arange(len(group_sizes)) << 32, group_sizes)
    max_end = np.maximum.accumulate(group_base + end[order])
    boundaries = np.flatnonzero(
        np.r_[True, (group_base + start[order])[1:] > max_end[:-1], True]
    )
    first_indices = order[boundaries[:-1]]
    island_ends = (max_end - group_base)[boundaries[1:] - 1]
    bounds = np.empty((2, len(order)), np.int32)
    is_first = np.zeros(len(order), bool)
    bounds[:, order] = np.repeat(
        [start[first_indices], island_ends], np.diff(boundaries), axis=1
    )
    is_first[first_indices] = True
    return *bounds, is_first


def _build_tiles(matches: pa.Table, k: int, min_words: int) -> pa.Table:
    """Build `TILES_SCHEMA` rows for matches that help cover a long region or start a run.

    A match that starts a run carries the run's `end`. `first` and `last` bound the start positions
    of the `min_words`-word windows around a match.
    """
    region_start, region_end, _ = _find_span_islands(matches, "doc_id")
    run_start, run_end, is_run_start = _find_span_islands(matches, *MATCH_COLUMNS[:3])
    doc_id, source_id, shift, start, end = (
        matches[name].to_numpy() for name in MATCH_COLUMNS
    )
    is_tiled = region_end - region_start > min_words - 2 * k
    is_repeat = source_id < doc_id
    is_run_start &= is_repeat
    run_columns = dict(
        zip(MATCH_COLUMNS[1:], (source_id, shift, start, run_end), strict=True)
    )
    tiles = {
        "doc_id": doc_id,
        **{
            name: pa.array(values, mask=~is_run_start)
            for name, values in run_columns.items()
        },
        "seed": matches["seed"],
        "first": np.maximum(end - min_words, region_start - k + 1).clip(0),
        "last": np.minimum(start, region_end + k - 1 - min_words),
        "is_tiled": is_tiled,
        "is_doubtful": is_tiled & is_repeat & (run_end - run_start < min_words),
    }
    return pa.table(tiles).filter(is_tiled | is_run_start)


def _merge_adjacent_matches(matches: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent matches with the same shift into `MATCHES_SCHEMA` rows."""
    _, end, is_run_start = _find_span_islands(matches, *MATCH_COLUMNS[:3])
    return (
        matches.select(MATCH_COLUMNS[:4])
        .append_column("end", pa.array(end))
        .filter(is_run_start)
    )


def _minimizers(
    k: int, min_words: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the hash, document id and start position of each minimizer."""
    words = hash_words(batch["text"])
    has_min_words = words.lengths >= min_words
    positions = ragged_ranges(
        words.offsets[:-1], (words.lengths - k + 1) * has_min_words
    )
    hashes = hash_spans(words.values, positions.values, k)
    window_starts = ragged_ranges(
        positions.offsets[:-1], (positions.lengths - k + 1) * has_min_words
    ).values
    is_minimizer = np.zeros(len(hashes), bool)
    if len(window_starts):
        min_offsets = np.lib.stride_tricks.sliding_window_view(hashes, k).argmin(axis=1)
        is_minimizer[window_starts + min_offsets[window_starts]] = True
    minimizers = positions.where(is_minimizer)
    starts = minimizers.values - np.repeat(words.offsets[:-1], minimizers.lengths)
    return (
        hashes[is_minimizer],
        np.repeat(batch["doc_id"].to_numpy(), minimizers.lengths),
        starts,
    )


def _extract_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield seeds for the `width`-word windows that start within their document's `spans`."""
    for batch in slice_text_batches(batches):
        words = word_keys(batch["text"])
        first, last = (bound.to_numpy() for bound in batch["spans"].flatten().flatten())
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["spans"]))
        last = np.minimum(last, words.lengths[row] - width)
        coverage_deltas = np.zeros(len(words.values) + 1, int)
        np.add.at(coverage_deltas, (words.offsets[row] + first)[first <= last], 1)
        np.add.at(coverage_deltas, (words.offsets[row] + last + 1)[first <= last], -1)
        positions = np.flatnonzero(coverage_deltas.cumsum())
        yield _build_seed_batch(
            batch, words, positions, hash_spans(words.values, positions, width)
        )


def _extract_kmers(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield `KMERS_SCHEMA` batches for the k-mers at each text's `starts`.

    `kmers` holds all of them, sorted by seed. `open_kmers` holds those that could be part of a new
    repeat, sorted by start.
    """
    for batch in slice_text_batches(batches):
        words = word_keys(batch["text"])
        starts, n_matches = (
            batch[name].flatten().to_numpy() for name in ("starts", "n_matches")
        )
        sizes = pc.list_value_length(batch["starts"]).to_numpy()
        row = np.repeat(np.arange(len(batch)), sizes)
        kmers = np.empty(len(starts), KMER_DTYPE)
        kmers["seed"] = hash_spans(words.values, words.offsets[row] + starts, k)
        kmers["start"] = starts
        sorted_kmers = Ragged.of(kmers[np.lexsort((kmers["seed"], row))], sizes)
        query_kmers = Ragged.of(kmers, sizes).where(
            is_uncovered(batch, k) & (n_matches > 0)
        )
        columns = [
            batch["doc_id"],
            sorted_kmers.as_binary(KMER_DTYPE),
            query_kmers.as_binary(KMER_DTYPE),
        ]
        yield pa.record_batch(columns, ["doc_id", "kmers", "open_kmers"])


def _find_anchor_runs(
    bounds: Bounds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each document's `open_kmers` to its source's `kmers` and yield `RUNS_SCHEMA` batches."""
    for batch in filter(len, batches):
        query_kmers, source_kmers = (
            [np.frombuffer(packed.as_buffer(), KMER_DTYPE) for packed in batch[name]]
            for name in ("open_kmers", "kmers")
        )
        widths = (
            np.array([kmers["start"].max(initial=0) for kmers in query_kmers], int)
            + 2 * bounds.reach
        )
        for chunk in chunk_slices(widths):
            # Concatenate the chunk's pairs, padded so that matches cannot chain across pairs.
            pairs = batch[chunk]
            offsets = lengths_to_offsets(widths[chunk])
            matches = _find_leading_matches(
                *_lookup_kmer_matches(query_kmers[chunk], source_kmers[chunk], offsets),
                bounds,
            )
            runs = _merge_runs(np.hstack([np.empty((3, 0), int), *matches]))
            row = np.searchsorted(offsets, runs[1], side="right") - 1
            order = stable_argsort(row)
            runs, row = runs.take(order, 1), row[order]
            runs[1:] -= offsets[row]
            (shift, start, end), boundaries = runs, group_offsets(row)
            is_anchor = _overlaps_leading_match(runs, row, pairs["leads"], bounds.k)
            fields = np.array(
                [start, start + shift, end - start, is_anchor], np.int32
            ).T.ravel()
            pair_runs = Ragged(
                Ragged.of(fields, np.full(len(row), 4)).as_lists(), boundaries
            ).as_lists()
            yield pairs.select(MATCH_COLUMNS[:2]).take(
                row[boundaries[:-1]]
            ).append_column("runs", pair_runs)


def _lookup_kmer_matches(
    query_kmers: list[np.ndarray], source_kmers: list[np.ndarray], offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Look up each pair's `query_kmers` in its `source_kmers` by binary search.

    Returns the starts of the matched query k-mers and of all source k-mers, both shifted by
    `offsets`, then each matched k-mer's first index into the source starts and its match count.
    """
    hits, source_starts, n_source_kmers = [], [], 0
    for query, source, offset in zip(
        query_kmers, source_kmers, offsets[:-1], strict=True
    ):
        seeds = source["seed"].copy()
        first, end = (
            seeds.searchsorted(query["seed"], side) for side in ("left", "right")
        )
        hits.append([query["start"] + offset, first + n_source_kmers, end - first])
        source_starts.append(source["start"] + offset)
        n_source_kmers += len(source)
    hits = np.hstack(hits)
    starts, first_indices, counts = hits[:, hits[2] > 0]
    return starts, np.concatenate(source_starts), first_indices, counts


def _overlaps_leading_match(
    runs: np.ndarray, rows: np.ndarray, leads: pa.Array, k: int
) -> np.ndarray:
    """Return whether each run contains a k-mer that starts within one of its row's `leads`.

    Repetitive texts have many runs and leads, so only those that share a grid cell are compared.
    """
    spans = leads.flatten().flatten().to_numpy().reshape(-1, 4).T
    lead_rows = np.repeat(np.arange(len(leads)), pc.list_value_length(leads))
    lead_indices, lead_cells = _cells(lead_rows, *spans[:2])
    order = np.argsort(lead_cells)
    spans = spans.take(lead_indices[order], 1)
    lead_cells = lead_cells[order]
    run_indices, run_cells = _cells(rows, runs[1], runs[2] - k)
    first_indices = np.searchsorted(lead_cells, run_cells)
    counts = np.searchsorted(lead_cells, run_cells, side="right") - first_indices
    has_overlap = np.zeros(len(rows), bool)
    for chunk in chunk_slices(counts):
        candidate_runs = np.repeat(run_indices[chunk], counts[chunk])
        candidate_leads = ragged_ranges(first_indices[chunk], counts[chunk]).values
        first, last, source_first, source_last = spans.take(candidate_leads, 1)
        shift, start, end = runs.take(candidate_runs, 1)
        overlap_first = np.maximum(np.maximum(start, first), source_first - shift)
        overlap_last = np.minimum(np.minimum(end - k, last), source_last - shift)
        has_overlap[candidate_runs[overlap_first <= overlap_last]] = True
    return has_overlap


def _cells(
    rows: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode word spans into the grid cells they overlap and return span indices and cell ids."""
    first = first // WORDS_PER_CELL
    last = last // WORDS_PER_CELL
    cells = ragged_ranges((rows << 32) + first, last - first + 1)
    return np.repeat(np.arange(len(rows)), cells.lengths), cells.values


def _find_leading_matches(
    starts: np.ndarray,
    source_starts: np.ndarray,
    first_indices: np.ndarray,
    counts: np.ndarray,
    bounds: Bounds,
) -> Iterator[np.ndarray]:
    """Yield runs of the matches from `_lookup_kmer_matches` that have enough nearby successors."""
    band_width = bounds.max_edits + 1
    n_successors = bounds.n_kept - 1
    for chunk in chunk_slices(counts):
        last_start = starts[chunk.stop - 1]
        window = slice(chunk.start, np.searchsorted(starts, last_start + bounds.reach))
        source_start = source_starts[
            ragged_ranges(first_indices[window], counts[window]).values
        ]
        start = np.repeat(starts[window], counts[window])
        shift = source_start - start
        is_leading = np.zeros(len(start), bool)
        # Each band spans 2 * band_width shifts and overlaps the next by half.
        for band_offset in (0, 1):
            bands = (shift // band_width + band_offset) // 2
            order = stable_argsort(bands - bands.min())
            successor = order[n_successors:]
            first = order[: len(successor)]
            is_near = start[successor] + bounds.k - start[first] <= bounds.reach
            is_leading[first] |= is_near & (bands[successor] == bands[first])
        yield _merge_runs(
            np.array([shift, start, start + bounds.k])[
                :, is_leading & (start <= last_start)
            ]
        )


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent runs with the same shift. Rows are shifts, starts and ends."""
    shift, start, end = runs[:, np.argsort((runs[0] << 32) + runs[1])]
    is_boundary = np.ones(len(shift) + 1, bool)
    is_boundary[1:-1] = (shift[1:] != shift[:-1]) | (start[1:] > end[:-1])
    return np.array(
        [shift[is_boundary[:-1]], start[is_boundary[:-1]], end[is_boundary[1:]]]
    )


def _build_seed_batch(
    batch: pa.RecordBatch, words: Ragged, positions: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    """Build a `SEEDS_SCHEMA` batch for the given `positions` in `words`.

    `is_first` is true once per seed and document.
    """
    row = np.searchsorted(words.offsets, positions, side="right") - 1
    is_first = np.zeros(len(positions), bool)
    is_first[np.unique(hashes + row, return_index=True)[1]] = True
    return pa.record_batch(
        {
            "seed": hashes,
            "doc_id": batch["doc_id"].take(row),
            "start": (positions - words.offsets[row]).astype(np.int32),
            "is_first": is_first,
        }
    )
