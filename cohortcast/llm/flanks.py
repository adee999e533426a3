"""Vectorized alignment of the words before and after a batch of matches.

A flank is a column of four integers: its start offsets in the document and in the source, both
indexing the same `words` array, followed by its length in each.
"""

from itertools import count

import numpy as np

from cohortcast.llm.batches import VALUES_PER_STEP, group_offsets, stable_argsort

# Stop extending after this many consecutive edits that do not improve the score.
MAX_EDITS_WITHOUT_GAIN = 4
# Number of edit-distance rows between checks that prune flanks with no cell within the edit limit.
ROWS_PER_LOOK = 16
# Sentinel for a diagonal that is unreachable so far. It stays negative after one more edit.
UNREACHED = -2


def extract_flanks(
    words: np.ndarray, spans: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `words` with its reverse appended, and the flanks of `spans` within that array.

    All left flanks come first, then all right flanks. `spans` and their `limits` have four rows:
    document start, document end, source start and source end.
    """
    left_flanks = np.vstack([2 * len(words) - spans[::2], spans[::2] - limits[::2]])
    right_flanks = np.vstack([spans[1::2], limits[1::2] - spans[1::2]])
    return np.append(words, words[::-1]), np.hstack([left_flanks, right_flanks])


def find_best_extensions(
    words: np.ndarray, flanks: np.ndarray, min_identity: float
) -> np.ndarray:
    """Find the prefix alignment of each flank with the largest unused edit budget.

    Returns three rows: document length, source length and edit count. A wavefront holds the
    furthest offset reachable with the edits so far on each diagonal (source minus document offset).
    """
    active = np.arange(flanks.shape[1])
    best = np.zeros((3, len(active)), int)
    best_scores = np.full(len(active), -np.inf)
    wavefronts = np.zeros((1, len(active)), int)
    for n_edits in count():
        doc_starts, source_starts, doc_lengths, source_lengths = flanks[:, active]
        diagonals = np.arange(-n_edits - 1, n_edits + 2)[:, None]
        limits = np.minimum(doc_lengths, source_lengths - diagonals)
        diagonals = diagonals[1:-1]
        remaining = (limits[1:-1] - wavefronts) * (wavefronts >= 0)
        wavefronts += _common_prefix_lengths(
            words,
            doc_starts + wavefronts,
            source_starts + wavefronts + diagonals,
            remaining,
        )
        lengths = wavefronts + np.minimum(diagonals, 0)
        diagonal = n_edits - lengths[::-1].argmax(axis=0)
        length = lengths.max(axis=0)
        scores = length * (1 - min_identity) - n_edits
        is_improved = scores > best_scores[active]
        end = length - np.minimum(diagonal, 0)
        improved = active[is_improved]
        best[:2, improved], best[2, improved] = (
            np.array([end, end + diagonal])[:, is_improved],
            n_edits,
        )
        best_scores[improved] = scores[is_improved]
        is_active = n_edits - best[2, active] < MAX_EDITS_WITHOUT_GAIN
        if not is_active.any():
            return best
        active, previous, limits = (
            array.compress(is_active, -1) for array in (active, wavefronts, limits)
        )
        wavefronts = np.full(limits.shape, UNREACHED)
        for first_row, ends in enumerate((previous + 1, previous + 1, previous)):
            rows = slice(first_row, first_row + len(ends))
            in_bounds = (ends >= 0) & (ends <= limits[rows])
            np.maximum(
                wavefronts[rows],
                np.where(in_bounds, ends, UNREACHED),
                out=wavefronts[rows],
            )


def find_matching_endpoints(
    words: np.ndarray, flanks: np.ndarray, max_length: int, max_edits: int
) -> np.ndarray:
    """Find the prefix alignments of up to `max_length` words that are empty or end in a match.

    Returns four rows: flank index (ascending), document length, source length and edit count.
    Only the longest alignment is kept for each flank, edit count and length difference.
    """
    active = np.arange(flanks.shape[1])
    band_width = 2 * max_edits + 1
    positions = np.arange(-max_edits, max_length + max_edits)[:, None]
    sizes = np.minimum(flanks[2:], max_length)
    doc_words, source_words = (
        np.where(
            (positions >= 0) & (positions < size),
            words.take(start + positions, mode="clip"),
            padding,
        )
        for start, size, padding in zip(
            flanks[:2], sizes, np.array([-1, -2]), strict=True
        )
    )
    # The current row of each flank's banded edit-distance matrix, indexed by diagonal.
    edits = (
        np.where(positions < 0, band_width, positions)[:band_width]
        .astype(np.int32)
        .repeat(len(active), axis=1)
    )
    results = [np.vstack([active, np.zeros((3, len(active)), int)])]
    for n in range(1, max_length + 1):
        is_equal = (
            source_words[n - 1 : n - 1 + band_width] == doc_words[n - 1 + max_edits]
        )
        previous_edits, edits = edits, edits + ~is_equal
        np.minimum(edits[:-1], previous_edits[1:] + 1, out=edits[:-1])
        for n_inserted in (1 << bit for bit in range(max_edits.bit_length())):
            np.minimum(
                edits[n_inserted:],
                edits[:-n_inserted] + n_inserted,
                out=edits[n_inserted:],
            )
        within_limit = edits <= max_edits
        cells = np.flatnonzero(is_equal & within_limit)
        diagonals, columns = np.divmod(cells, len(active))
        results.append(
            [
                active[columns],
                np.full(len(columns), n),
                n + diagonals - max_edits,
                edits.take(cells),
            ]
        )
        if n % ROWS_PER_LOOK == 0 and n > max_edits:
            is_active = within_limit.any(axis=0)
            if not is_active.any():
                break
            state = active, doc_words, source_words, edits
            active, doc_words, source_words, edits = (
                array.compress(is_active, -1) for array in state
            )
    flank, doc_length, source_length, n_edits = endpoints = np.hstack(results)
    group_keys = (flank * band_width + source_length - doc_length + max_edits) * (
        max_edits + 1
    ) + n_edits
    order = stable_argsort(group_keys)
    return endpoints[:, order[group_offsets(group_keys[order])[1:] - 1]]


def _common_prefix_lengths(
    words: np.ndarray,
    doc_starts: np.ndarray,
    source_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive equal words from each pair of start offsets, up to `max_lengths`."""
    lengths, active, width = (
        np.zeros(max_lengths.size, int),
        np.flatnonzero(max_lengths),
        1,
    )
    while len(active):
        offsets = lengths[active] + np.arange(width)[:, None]
        doc_words, source_words = (
            words.take(starts.take(active) + offsets, mode="clip")
            for starts in (doc_starts, source_starts)
        )
        is_equal = (doc_words == source_words) & (offsets < max_lengths.take(active))
        n_matched = np.where(is_equal, width, np.arange(width)[:, None]).min(axis=0)
        lengths[active] += n_matched
        active = active[n_matched == width]
        width = min(2 * width, VALUES_PER_STEP // (len(active) + 1) + 1)
    return lengths.reshape(max_lengths.shape)
