"""Q-gram filtering to find excerpts that may share a repeat, without comparing all pairs.

An edit destroys at most `q` word q-grams (Ukkonen, 1992), so a repeat preserves most of its
bigrams. An excerpt's frequent bigrams are rarely enough to reach that count. A match must then
share some of the rare ones, so only their posting lists are looked up.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np

from cohortcast.llm.batches import (
    Ragged,
    group_offsets,
    lengths_to_offsets,
    ragged_ranges,
    stable_argsort,
    chunk_slices,
)
from cohortcast.llm.chaining import SUM_TOLERANCE, allowed_edits
from cohortcast.llm.hashing import BASE

# Requiring several shared rare bigrams filters out candidates that share one by chance.
RARE_PAIRS = 4
SLOTS_PER_GRAM = 4
# Bit flags for where a gram occurs: before the last seed, anywhere, and from the first seed on.
EARLY, ANYWHERE, LATE = 1, 2, 4


class Bounds(NamedTuple):
    """Filter bounds: every repeat contains one of up to `reach` words with `n_kept` intact k-mers."""

    min_words: int
    min_identity: float
    k: int
    n_kept: int
    reach: int
    max_edits: int

    @classmethod
    def of(cls, min_words: int, min_identity: float) -> "Bounds":
        """Compute the bounds for the largest `k` at which every repeat has an intact k-mer."""
        edits_by_length = allowed_edits(min_words, min_identity)

        def min_intact_kmers(k: int) -> int:
            return min(
                length - k + 1 - k * n_edits
                for length, n_edits in edits_by_length.items()
            )

        k = max(k for k in range(1, min_words + 1) if min_intact_kmers(k) > 0)
        return cls(
            min_words,
            min_identity,
            k,
            min_intact_kmers(k),
            max(edits_by_length),
            max(edits_by_length.values()),
        )

    def spoilt(self, width: int) -> float:
        """Return the maximum number of `width`-grams destroyed by edits, per word of a repeat."""
        # A word inserted on the other side destroys one fewer gram, but increases the edit budget.
        return (1 - self.min_identity) * max(width, (width - 1) / self.min_identity)


def is_dense(starts: np.ndarray, bounds: Bounds) -> np.ndarray:
    """Flag the k-mers in regions dense enough to be a repeat. `starts` must be ascending."""
    k = bounds.k
    min_density = max(1 - bounds.spoilt(bounds.k), 0)
    min_neighbours = max(ceil(min_density * bounds.min_words - k - SUM_TOLERANCE), 0)
    surplus = np.cumsum(
        1 - min_density * np.minimum(np.diff(starts, prepend=0), 1 << 16)
    )
    prefix_min = np.minimum.accumulate(surplus)
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    suffix_max = suffix_max[min_neighbours:]
    window_starts = np.flatnonzero(
        suffix_max
        - prefix_min[: len(suffix_max)]
        + k * (1 - min_density)
        + SUM_TOLERANCE
        >= 0
    )
    mask = np.zeros(len(starts), bool)
    for offset in range(min_neighbours + 1):
        mask[window_starts + offset] = True
    return mask


def find_similar_excerpts(
    excerpts: Ragged,
    ids: np.ndarray,
    blocking_keys: np.ndarray,
    query_seeds: np.ndarray,
    source_seeds: np.ndarray,
    bounds: Bounds,
) -> Iterator[np.ndarray]:
    """Yield candidate pairs as two-row arrays: query excerpts, and sources with smaller ids.

    `excerpts` contain 16-bit words and are sorted by ascending `ids`. A repeat must align one of
    the `query_seeds` with one of the `source_seeds`. Both have two rows, the first and last start
    offset of a seed k-mer; excerpts with a negative query offset are not queried. Excerpts with
    different `blocking_keys` need not be paired.
    """
    width = min(bounds.k, 2)
    grams = excerpts.values.astype(np.uint32)
    if width == 2:
        grams[:-1] |= grams[1:] << 16
    grams = Ragged(
        grams ^ np.repeat(blocking_keys.astype(np.uint32), excerpts.lengths),
        excerpts.offsets,
    )
    postings, posting_starts, n_earlier = _build_inverted_index(grams, ids)

    def generate_candidates(
        rows: np.ndarray, rare_positions: Ragged, n_required: np.ndarray
    ) -> Iterator[np.ndarray]:
        n_hits = np.diff(
            lengths_to_offsets(n_earlier[rare_positions.values])[rare_positions.offsets]
        )
        for chunk in chunk_slices(n_hits):
            positions = rare_positions.values[
                rare_positions.offsets[chunk.start] : rare_positions.offsets[chunk.stop]
            ]
            hits = postings[
                ragged_ranges(posting_starts[positions], n_earlier[positions]).values
            ]
            queries = np.repeat(np.arange(chunk.start, chunk.stop), n_hits[chunk])
            pair_keys, n_shared = np.unique(
                queries * len(ids) + hits, return_counts=True
            )
            queries, sources = np.divmod(pair_keys, len(ids))
            yield np.array([rows[queries], sources])[:, n_shared >= n_required[queries]]

    def filter_candidates(pairs: np.ndarray) -> np.ndarray:
        pair_keys = canonical_queries[pairs[0]] * len(ids) + canonical_sources[pairs[1]]
        unique_pairs = np.array(np.divmod(np.unique(pair_keys), len(ids)))
        for tokens, gram_width in ((excerpts, 1), (grams, width)):
            unique_pairs = _filter_by_coverage(
                unique_pairs, tokens, query_seeds, source_seeds, gram_width, bounds
            )
        return pairs[
            :,
            np.isin(
                pair_keys, unique_pairs[0] * len(ids) + unique_pairs[1], kind="sort"
            ),
        ]

    canonical_queries, canonical_sources = _first_duplicate_rows(
        excerpts, blocking_keys, query_seeds, source_seeds
    )
    query_rows = np.flatnonzero(query_seeds[0] >= 0)
    query_rows = query_rows[np.argsort(canonical_queries[query_rows], kind="stable")]
    for chunk in chunk_slices(excerpts.lengths[query_rows]):
        for probes in _find_rarest_positions(
            grams, query_rows[chunk], n_earlier, query_seeds, width, bounds
        ):
            yield from map(filter_candidates, generate_candidates(*probes))


def _first_duplicate_rows(
    excerpts: Ragged, blocking_keys: np.ndarray, *spans: np.ndarray
) -> Iterator[np.ndarray]:
    """For each of `spans`, map every row to the first with the same words, blocking key and span.

    Duplicate and periodic text produces many identical excerpts, and only one needs evaluating.
    """
    row_bytes = [row.tobytes() for row in excerpts.rows()]
    for span in spans:
        dedup_keys = zip(row_bytes, blocking_keys.tolist(), *span.tolist(), strict=True)
        yield np.fromiter(
            map({}.setdefault, dedup_keys, range(len(row_bytes))), int, len(row_bytes)
        )


def _build_inverted_index(
    grams: Ragged, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build posting lists of the rows that contain each repeated gram.

    Returns the concatenated postings and, for each gram position, the start of its posting list
    and the number of postings in it with a smaller id.
    """
    order = stable_argsort(grams.values)
    values = grams.values[order]
    is_duplicate = np.pad(values[1:] == values[:-1], 1)
    repeated = np.flatnonzero(is_duplicate[1:] | is_duplicate[:-1])
    order, values = order[repeated], values[repeated]
    rows = np.repeat(np.arange(len(ids), dtype=np.int32), grams.lengths)[order]
    entry_offsets = group_offsets(values, rows)
    values = values[entry_offsets[:-1]]
    rows = rows[entry_offsets[:-1]]
    posting_starts, id_starts = np.zeros((2, len(grams.values)), np.int32)
    for starts, offsets in (
        (posting_starts, group_offsets(values)),
        (id_starts, group_offsets(values, ids[rows])),
    ):
        starts[order] = np.repeat(
            offsets[:-1].astype(np.int32), np.diff(entry_offsets[offsets])
        )
    return rows, posting_starts, id_starts - posting_starts


def _find_rarest_positions(
    grams: Ragged,
    rows: np.ndarray,
    n_earlier: np.ndarray,
    query_seeds: np.ndarray,
    width: int,
    bounds: Bounds,
) -> Iterator[tuple[np.ndarray, Ragged, np.ndarray]]:
    """Yield rows that may have a match, their rarest gram positions, and how many must match."""
    max_frequency = 0
    while len(rows):
        positions = grams.places(rows)
        is_frequent = Ragged(
            n_earlier[positions.values] > max_frequency, positions.offsets
        )
        n_required = _match_shortfall(is_frequent, query_seeds[:, rows], width, bounds)
        if max_frequency:
            is_resolved = (n_required >= RARE_PAIRS) | ~is_frequent.values.any()
            rare_positions = positions.where(~is_frequent.values).take(
                np.flatnonzero(is_resolved)
            )
            yield rows[is_resolved], rare_positions, n_required[is_resolved]
        else:
            is_resolved = n_required > 0
        rows = rows[~is_resolved]
        max_frequency = 2 * max_frequency + 2


def _filter_by_coverage(
    pairs: np.ndarray,
    grams: Ragged,
    query_seeds: np.ndarray,
    source_seeds: np.ndarray,
    width: int,
    bounds: Bounds,
) -> np.ndarray:
    """Keep `pairs` where each row has enough of the other's grams on the same side of the seeds."""
    results = [pairs[:, :0]]
    for chunk in chunk_slices(
        (grams.offsets[pairs + 1] - grams.offsets[pairs]).sum(axis=0)
    ):
        chunk_pairs = pairs[:, chunk]
        *slots, n_slots = _assign_gram_slots(
            grams.take(chunk_pairs[0]), grams.take(chunk_pairs[1])
        )
        sides = list(
            zip(
                slots,
                (query_seeds[:, chunk_pairs[0]], source_seeds[:, chunk_pairs[1]]),
                strict=True,
            )
        )
        remaining = np.arange(chunk_pairs.shape[1])
        for (probe_slots, probe_seeds), (build_slots, build_seeds) in (
            sides,
            sides[::-1],
        ):
            zones = _flags_by_zone(build_slots, build_seeds, EARLY, EARLY | LATE, LATE)
            slot_flags = np.zeros(n_slots, np.uint8)
            slot_flags[build_slots.values[zones != LATE]] = EARLY | ANYWHERE
            slot_flags[build_slots.values[zones != EARLY]] |= LATE | ANYWHERE
            required_flags = _flags_by_zone(
                probe_slots, probe_seeds, EARLY, ANYWHERE, LATE
            )
            is_matched = Ragged(
                slot_flags[probe_slots.values] & required_flags > 0, probe_slots.offsets
            )
            if len(remaining) < chunk_pairs.shape[1]:
                is_matched = is_matched.take(remaining)
            remaining = remaining[
                _match_shortfall(
                    is_matched, probe_seeds[:, remaining], width, bounds, width == 1
                )
                <= 0
            ]
        results.append(chunk_pairs[:, remaining])
    return np.hstack(results)


def _assign_gram_slots(left: Ragged, right: Ragged) -> tuple[Ragged, Ragged, int]:
    """Return hash table slots for the grams of both sides, and an exclusive upper bound on them.

    Two grams share a slot exactly when they are equal and have the same row index.
    """
    table_sizes = SLOTS_PER_GRAM * (left.lengths + right.lengths)
    table_offsets = lengths_to_offsets(table_sizes)
    lengths = np.append(left.lengths, right.lengths)
    grams = np.concatenate([left.values, right.values], dtype=np.uint32)
    slots = np.repeat(np.tile(table_sizes, 2), lengths)
    slots *= grams * np.uint32(BASE >> np.uint64(32))
    slots >>= 32
    slots += np.repeat(np.tile(table_offsets[:-1], 2), lengths)
    hash_table = np.empty(table_offsets[-1], np.uint32)
    hash_table[slots] = grams
    collisions = np.flatnonzero(hash_table[slots] != grams)
    _, overflow_slots = np.unique(
        slots[collisions] << 32 | grams[collisions], return_inverse=True
    )
    slots[collisions] = len(hash_table) + overflow_slots
    left_slots, right_slots = np.split(slots, [len(left.values)])
    return (
        Ragged(left_slots, left.offsets),
        Ragged(right_slots, right.offsets),
        len(hash_table) + len(collisions),
    )


def _flags_by_zone(grams: Ragged, boundaries: np.ndarray, *flags: int) -> np.ndarray:
    """Assign each gram one of three `flags`: before, between or after its row's `boundaries`."""
    zone_sizes = np.transpose(
        [boundaries[0], boundaries[1] - boundaries[0], grams.lengths - boundaries[1]]
    )
    return np.repeat(
        np.tile(np.array(flags, np.uint8), len(zone_sizes)), zone_sizes.ravel()
    )


def _match_shortfall(
    is_matched: Ragged,
    seeds: np.ndarray,
    width: int,
    bounds: Bounds,
    require_matched_ends: bool = False,
) -> np.ndarray:
    """Count the additional gram matches each row needs for a repeat to cover one of its `seeds`.

    With `require_matched_ends`, only consider repeats whose first and last grams already match.
    """
    loss_rate = bounds.spoilt(width)
    row_starts = is_matched.offsets[:-1]
    lengths = is_matched.lengths
    positions = np.arange(len(is_matched.values))
    surplus = lengths_to_offsets(is_matched.values) - (1 - loss_rate) * np.arange(
        len(positions) + 1
    )
    start_surplus = surplus[:-1]
    end_surplus = surplus[1:]
    if require_matched_ends:
        start_surplus = np.where(is_matched.values, start_surplus, np.inf)
        end_surplus = np.where(is_matched.values, end_surplus, -np.inf)
    # Shift each row below all previous rows so that the running minimum resets at row boundaries.
    row_shift = np.repeat((2 * row_starts + lengths) * (2 + loss_rate), lengths)
    running_min = np.minimum.accumulate(start_surplus - row_shift) + row_shift
    latest_starts = np.minimum(
        positions + width - bounds.min_words, np.repeat(row_starts + seeds[1], lengths)
    )
    scores = end_surplus - running_min.take(latest_starts, mode="clip")
    earliest_ends = (
        row_starts + np.maximum(seeds[0] + bounds.k, bounds.min_words) - width
    )
    scores[positions < np.repeat(earliest_ends, lengths)] = -np.inf
    return np.ceil(
        -np.maximum.reduceat(scores, row_starts)
        - loss_rate * (width - 1)
        - SUM_TOLERANCE
    )
