"""64-bit hashing of the words and word n-grams in a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cohortcast.llm.batches import Ragged, lengths_to_offsets, ragged_ranges

# Any odd number is invertible modulo 2**64; this one is the fractional part of the golden ratio.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))
EMPTY_WORD_HASH = np.uint64(xxh3_64_intdigest(b""))
SPACES = b" " * 8
BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> Ragged:
    """Return one row of word hashes per text, after lowercasing ASCII letters."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocabulary_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = vocabulary_hashes[words.indices.to_numpy()]
    return Ragged(hashes, tokens.offsets.to_numpy()).where(hashes != EMPTY_WORD_HASH)


def word_keys(texts: pa.Array) -> Ragged:
    """Tokenize like `hash_words` but use a cheaper hash, for steps that only test word equality.

    Words of up to 16 bytes are read in place as one or two integers to avoid allocating strings.
    """
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.binary()), b"", SPACES
    )
    text_offsets = lengths_to_offsets(pc.binary_length(padded).fill_null(0).to_numpy())
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, text_offsets[-1])
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    # XOR with 0x20 makes every word byte nonzero, so a masked word differs from its prefixes.
    blocks = np.ndarray(max(len(data) - 7, 0), "<u8", data ^ np.uint8(0x20), strides=1)
    sizes = ends - starts
    keys = _mix_bits(blocks[starts] & BYTE_PREFIX_MASKS.take(sizes, mode="clip"))
    multi_block = np.flatnonzero(sizes > 8)
    second_blocks = blocks[starts[multi_block] + 8] & BYTE_PREFIX_MASKS.take(
        sizes[multi_block] - 8, mode="clip"
    )
    keys[multi_block] = _mix_bits(keys[multi_block] + second_blocks)
    oversized = multi_block[sizes[multi_block] > 16]
    buffer = memoryview(data)
    word_bytes = map(
        buffer.__getitem__,
        map(slice, starts[oversized].tolist(), ends[oversized].tolist()),
    )
    keys[oversized] = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(oversized)
    )
    return Ragged(keys, np.searchsorted(starts, text_offsets))


def hash_spans(
    words: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Return a signed 64-bit hash of each `words[start:start + width]`.

    Uses a polynomial rolling hash computed from prefix sums, so the cost is independent of width.
    """
    prefix_sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * np.cumprod(np.full(len(words), BASE)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(np.full(len(words), INVERSE_BASE))
    hashes = (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[
        starts
    ]
    return ((hashes ^ (hashes >> np.uint64(32))) * BASE).view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct `width`-word shingle hashes of each text, in ascending order.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = hash_words(texts)
    widths = np.minimum(words.lengths, width)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    starts = ragged_ranges(words.offsets[:-1], counts)
    hashes = hash_spans(words.values, starts.values, np.repeat(widths, counts))
    shingles = Ragged(hashes, starts.offsets)
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[starts.offsets] = True
    return shingles.where(is_first[:-1])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix `values` in place with a bijection in which each output bit depends on all input bits."""
    for shift in (32, 29, 32):
        values *= BASE
        values ^= values >> np.uint64(shift)
    return values
