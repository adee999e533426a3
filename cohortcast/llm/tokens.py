"""Encode texts as token ids, caching results so that each distinct word is tokenized once."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortcast.llm.batches import Ragged, ragged_ranges

# Every binary `ids` column holds little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"
MAX_TOKENIZER_BYTES = 64 << 20
MAX_REMEMBERED_BYTES = 12 << 20
WORDS_PER_CALL = 500
# The second-to-last byte in the UTF-8 encoding of each non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Covers every kind of boundary that `_pretokenize` splits on.
PROBE_TEXT = "It's 12 345, a.b,c d.\nE  f \n\n g!\r\n\th; (i) 'll é è. \xa0 j\u3000\n数 据. k... l  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the `tokenizers` JSON file at `path` for use with `encoder_of`."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} is over {MAX_TOKENIZER_BYTES} bytes; is it a tokenizer?"
        )
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """A caching tokenizer wrapper that produces the same ids as the underlying tokenizer.

    Special tokens are not added, and their strings in the input are encoded as plain text.

    Most tokenizers never merge across word boundaries, so a text's ids are the concatenation of
    its words' ids, which can be cached. Tokenizers that do merge across them receive whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_words = _pretokenize(pa.array([PROBE_TEXT]))[0].to_pylist()
        self._by_word = self._units([PROBE_TEXT]) == self._units(probe_words)
        self._words = pa.array([], pa.string())
        self._ids = Ragged.of(np.zeros(0, TOKEN_ID_DTYPE), np.zeros(0, int))

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return a row of ids per text, appending `end_id` if given. Texts must not be null."""
        ids = self._from_words(texts) if self._by_word else self._tokenize(texts, 1)
        if end_id is None:
            return ids
        return Ragged.of(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _from_words(self, texts: pa.Array) -> Ragged:
        words, first_word_indices = _pretokenize(texts)
        cache_indices = self._learn(words)
        positions = ragged_ranges(
            self._ids.offsets[cache_indices], self._ids.lengths[cache_indices]
        )
        return Ragged(
            self._ids.values[positions.values], positions.offsets[first_word_indices]
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached `words`, and return the cache index of every word."""
        n_cached = len(self._words)
        while self._words[:n_cached].nbytes > MAX_REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            n_cached //= 2
        dict_encoded = pa.concat_arrays(
            [self._words[:n_cached], words]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        new_ids = self._tokenize(self._words[n_cached:], WORDS_PER_CALL)
        n_ids = self._ids.offsets[n_cached]
        self._ids = Ragged(
            np.concatenate([self._ids.values[:n_ids], new_ids.values]),
            np.concatenate([self._ids.offsets[:n_cached], new_ids.offsets + n_ids]),
        )
        return dict_encoded.indices.to_numpy()[n_cached:]

    def _tokenize(self, texts: pa.Array, batch_size: int) -> Ragged:
        ids = [np.zeros(0, TOKEN_ID_DTYPE)]
        lengths = [np.zeros(0, int)]
        for start in range(0, len(texts), batch_size):
            batch = (
                texts[start : start + batch_size]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return Ragged.of(np.concatenate(ids), np.concatenate(lengths))

    def _units(self, texts: list[str]) -> list[str]:
        """Normalize and pre-tokenize `texts` into the strings the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            texts = [normalizer.normalize_str(text) for text in texts]
        if pre_tokenizer is None:
            return texts
        return [
            pretoken
            for text in texts
            for pretoken, _ in pre_tokenizer.pre_tokenize_str(text)
        ]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    """Return the encoder for a tokenizer. Tasks in the same worker share its word cache."""
    return Encoder(definition)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` into words without dropping any characters.

    Returns the words and an array of each text's first word index, ending with the word count.
    Splits occur before whitespace that ends a word, and between a letter and a period or comma.
    """
    _, offsets_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.string())]
    ).buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    previous, current = data[:-1], data[1:]
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    is_boundary[1:-1] |= ((current == ord(".")) | (current == ord(","))) & after_letter
    for byte in UNICODE_SPACE_BYTES:
        is_boundary[2:-1] &= data[:-2] != byte
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words, np.searchsorted(word_offsets, text_offsets)
