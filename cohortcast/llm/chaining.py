"""Chaining and alignment of seed matches between document pairs."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from math import ceil
from typing import NamedTuple

import numpy as np

from cohortcast.llm.batches import group_offsets, ragged_ranges, chunk_slices
from cohortcast.llm.flanks import (
    find_matching_endpoints,
    find_best_extensions,
    extract_flanks,
)

MAX_GAP_EDITS = 24
ROUNDING_TOLERANCE = 1e-9
# Well above the rounding error accumulated in floating-point sums.
SUM_TOLERANCE = 1e-3


class Run(NamedTuple):
    """An exact match of `length` words, at `start` in a document and `source_start` in a source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        """The exclusive end position in the document."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """The exclusive end position in the source."""
        return self.source_start + self.length


class Alignment(NamedTuple):
    """Two word spans and the number of insertions, deletions and substitutions between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    n_edits: int

    @property
    def identity(self) -> float:
        """One minus the edits per word of the longer span."""
        return 1 - self.n_edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class PrefixMaximum:
    """A Fenwick tree for prefix maximum queries. Slots are 1-indexed."""

    def __init__(self, n_slots: int, min_value: tuple):
        self._nodes = [min_value] * (n_slots + 1)

    def put(self, slot: int, value: tuple) -> None:
        """Update `slot` to the maximum of its current value and `value`."""
        while slot < len(self._nodes):
            self._nodes[slot] = max(self._nodes[slot], value)
            slot += slot & -slot

    def up_to(self, slot: int) -> tuple:
        """Return the maximum value in slots 1 through `slot`."""
        best = self._nodes[0]
        while slot:
            best = max(best, self._nodes[slot])
            slot -= slot & -slot
        return best


def drop_covered_runs(runs: Iterable[Run], min_words: int) -> list[Run]:
    """Drop runs that are fully covered by other runs of at least `min_words` words.

    Periodic text matches itself at every shift, and each match would be aligned and reported.
    """
    short_runs, long_runs = [], []
    for run in sorted(runs, key=lambda run: (run.start, -run.length, run.source_start)):
        if long_runs and run.end <= long_runs[-1].end:
            continue
        if run.length < min_words:
            short_runs.append(run)
        elif len(long_runs) > 1 and run.start <= long_runs[-2].end:
            long_runs[-1] = run
        else:
            long_runs.append(run)
    return short_runs + long_runs


def collinear_chains(runs: Sequence[Run], gap_cost: float) -> Iterator[list[Run]]:
    """Partition `runs` into chains that advance in both documents, highest score first.

    A chain's score is its matched word count minus `gap_cost` per word skipped in either document.
    The gap penalty splits into one term per run, so a sweep over the document can index finished
    runs in a Fenwick tree by source end position and query it for each run's best predecessor.
    """
    runs = sorted(runs)
    source_ends = sorted({run.source_end for run in runs})
    if all(run.source_start < source_ends[0] for run in runs):
        yield from ([run] for run in sorted(runs, key=lambda run: -run.length))
        return
    pending = sorted(((run.end, i) for i, run in enumerate(runs)), reverse=True)
    finished = PrefixMaximum(len(source_ends), (0.0, -1))
    scores, predecessors = [], []
    for run in runs:
        while pending[-1][0] <= run.start:
            end, i = pending.pop()
            source_end = runs[i].source_end
            adjusted_score = scores[i] + gap_cost * (end + source_end)
            finished.put(bisect_right(source_ends, source_end), (adjusted_score, i))
        adjusted_score, i = finished.up_to(bisect_right(source_ends, run.source_start))
        gain = adjusted_score - gap_cost * (run.start + run.source_start)
        scores.append(run.length + max(gain, 0))
        predecessors.append(i if gain > 0 else None)

    unused = set(range(len(runs)))
    for i in sorted(range(len(runs)), key=scores.__getitem__, reverse=True):
        chain = []
        while i in unused:
            unused.remove(i)
            chain.append(runs[i])
            i = predecessors[i]
        if chain:
            yield chain[::-1]


def align(
    runs: np.ndarray,
    chains: np.ndarray,
    bounds: np.ndarray,
    words: np.ndarray,
    min_identity: float,
) -> np.ndarray:
    """Return, for each run, the aligned chain segment around it with at least `min_identity`.

    `runs` and the result have one row per `Alignment` field. `chains` holds each run's chain ID,
    and `bounds` holds the spans of its document and source within `words`.

    Gaps between runs are aligned by edit distance, and a chain is split at any gap that needs
    too many edits. Each segment is then extended at both ends while that improves its score.
    """
    cores = runs.copy()
    is_last = np.ones(len(chains), bool)
    word_view = memoryview(words)
    for i in np.flatnonzero(chains[1:] == chains[:-1]).tolist():
        prev, curr = map(Alignment._make, cores[:, i : i + 2].T.tolist())
        gap = edit_distance(
            word_view[prev.end : curr.start],
            word_view[prev.source_end : curr.source_start],
        )
        if gap is not None:
            n_edits = prev.n_edits + gap
            merged = prev._replace(
                end=curr.end, source_end=curr.source_end, n_edits=n_edits
            )
            if merged.identity >= min_identity:
                cores[:, i + 1], is_last[i] = merged, False
    cores = cores[:, is_last]
    extensions = find_best_extensions(
        *extract_flanks(words, cores[:4], bounds[:, is_last]), min_identity
    )
    return _extend_alignments(cores, *np.hsplit(extensions, 2))[
        :, is_last.cumsum() - is_last
    ]


def allowed_edits(min_words: int, min_identity: float) -> dict[int, int]:
    """Return the maximum edits allowed in a repeat, keyed by the length of its longer span.

    Every repeat contains a repeat of one of these lengths: a longer one can be split into two
    parts with `min_words` matching words each, and one part has at least the identity of the whole.
    """
    lengths = range(min_words, ceil(2 * min_words / min_identity) + 1)
    return {
        length: int(length * (1 - min_identity) + ROUNDING_TOLERANCE)
        for length in lengths
    }


def find_repeat_through_run(
    run: Run,
    words: Sequence,
    source: Sequence,
    min_words: int,
    min_identity: float,
    window: int,
) -> Alignment | None:
    """Return the best repeat that contains `run` and ends within `window` words of it, or None.

    Unlike `align`, the search is exhaustive: all pairs of matching words are tried as endpoints.
    """
    word_ids = np.unique([*words, *source], return_inverse=True)[1]
    offsets = np.array([0, 0, len(words), len(words), 0])
    spans = offsets + (run.start, run.end, run.source_start, run.source_end, 0)
    bounds = offsets[:4] + (0, len(words), 0, len(source))
    params = min_words, min_identity, window
    _, repeats = find_repeats_through_runs(
        spans[:, None], bounds[:, None], word_ids, *params
    )
    return Alignment(*(repeats[:, 0] - offsets).tolist()) if repeats.size else None


def find_repeats_through_runs(
    runs: np.ndarray,
    bounds: np.ndarray,
    words: np.ndarray,
    min_words: int,
    min_identity: float,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `runs` contained in a repeat, and the best repeat for each.

    Vectorized form of `find_repeat_through_run`. See `align` for the array layout.
    """
    results = [np.empty((6, 0), int)]
    max_edit_rate = 1 - min_identity
    for batch in chunk_slices(np.full(runs.shape[1], window)):
        seeds = runs[:, batch]
        n_runs = batch.stop - batch.start
        flanks = extract_flanks(words, seeds[:4], bounds[:, batch])
        (flank,), ends = np.vsplit(
            find_matching_endpoints(*flanks, window, ceil(window * max_edit_rate)), [1]
        )
        # Prune endpoints: most exceed the edit budget even with the run and best opposite flank.
        slack = ends[:2].max(axis=0) * max_edit_rate - ends[2]
        budget = np.roll(np.maximum.reduceat(slack, group_offsets(flank)[:-1]), n_runs)
        budget += np.tile(seeds[1] - seeds[0], 2) * max_edit_rate + SUM_TOLERANCE
        is_viable = slack + budget[flank] >= 0
        offsets = np.searchsorted(flank[is_viable], range(2 * n_runs + 1))
        ends = ends[:, is_viable]
        n_left, n_right = np.split(np.diff(offsets), 2)
        for chunk in chunk_slices(n_left * n_right):
            pairs = ragged_ranges(0, n_left[chunk] * n_right[chunk])
            run = np.repeat(np.arange(chunk.start, chunk.stop), pairs.lengths)
            left, right = (
                np.divmod(pairs.values, n_right[run]) + offsets[[run, run + n_runs]]
            )
            candidates = _extend_alignments(
                seeds.take(run, 1), ends.take(left, 1), ends.take(right, 1)
            )
            shorter_len, identity = measures(candidates)
            is_similar = identity + ROUNDING_TOLERANCE >= min_identity
            valid = np.flatnonzero(is_similar & (shorter_len >= min_words))
            valid = valid[
                np.lexsort((2 * candidates[4, valid] - shorter_len[valid], run[valid]))
            ]
            best = valid[group_offsets(run[valid])[:-1]]
            results.append(np.vstack([batch.start + run[best], candidates[:, best]]))
    results = np.hstack(results)
    return results[0], results[1:]


def measures(alignments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the shorter span length and the identity of each alignment."""
    doc_len = alignments[1] - alignments[0]
    source_len = alignments[3] - alignments[2]
    return np.minimum(doc_len, source_len), 1 - alignments[4] / np.maximum(
        doc_len, source_len
    )


def edit_distance(words: Sequence, source: Sequence) -> int | None:
    """Return the Levenshtein distance between two sequences, or None if over `MAX_GAP_EDITS`."""
    shorter, longer = sorted((words, source), key=len)
    n_shared = sum(map(set(longer).__contains__, shorter))
    if len(longer) - n_shared > MAX_GAP_EDITS:
        return None
    if not n_shared:
        return len(longer)
    for n_edits, front in enumerate(
        islice(_wavefronts(words, source), MAX_GAP_EDITS + 1)
    ):
        if front.get(len(source) - len(words)) == len(words):
            return n_edits
    return None


def _extend_alignments(
    cores: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return cores + np.array(
        [-left[0], right[0], -left[1], right[1], left[2] + right[2]]
    )


def _wavefronts(words: Sequence, source: Sequence) -> Iterator[dict[int, int]]:
    """Yield the furthest position in `words` on each diagonal after 0, 1, 2, ... edits.

    A diagonal is the position in `source` minus the position in `words`.
    """
    n_words = len(words)
    n_source = len(source)
    front = {0: 0}
    while front:
        for diag, end in front.items():
            limit = min(n_words, n_source - diag)
            while end < limit and words[end] == source[end + diag]:
                end += 1
            front[diag] = end
        yield front
        prev_front, front = front, {}
        for diag, end in prev_front.items():
            for new_diag, new_end in (
                (diag, end + 1),
                (diag - 1, end + 1),
                (diag + 1, end),
            ):
                if (
                    front.get(new_diag, -1)
                    < new_end
                    <= min(n_words, n_source - new_diag)
                ):
                    front[new_diag] = new_end
