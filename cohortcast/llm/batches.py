"""NumPy helpers for processing Arrow batches in chunks of a few megabytes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
VALUES_PER_STEP = 1 << 17


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean `mask`, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def places(self, rows: np.ndarray) -> "Ragged":
        """Return the indices into `values` for each of `rows`."""
        return ragged_ranges(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select `rows` by index, in the given order."""
        indices = self.places(rows)
        return Ragged(self.values[indices.values], indices.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self, dtype: str | np.dtype) -> pa.Array:
        """Convert to an Arrow binary array, packing each row's values as `dtype`."""
        values = np.ascontiguousarray(self.values, dtype)
        offsets = pa.array(self.offsets * values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> Ragged:
    """Return one row of `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of groups of consecutive rows that are equal in all `columns`."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of uint32 values using a much faster sort of packed keys."""
    keys = values.astype(np.uint64) << np.uint64(32)
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= np.uint64(0xFFFFFFFF)
    return keys.view(np.int64)


def chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return slices whose `sizes` sum to at most `VALUES_PER_STEP` plus one item's size."""
    boundaries = group_offsets(lengths_to_offsets(sizes)[:-1] // VALUES_PER_STEP)
    return (slice(start, end) for start, end in pairwise(boundaries))


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices whose `text` totals at most `SLICE_BYTES` plus one row's text."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()
