"""File format for a shard of token ids.

    chunk, chunk, ..., footer, footer size (8 bytes, little-endian), MAGIC

Each chunk stores a block of `block_ids` token ids; only the last may be shorter. The block is
transposed into 4 byte planes or 32 bit planes, least significant first, and each plane is one
zstandard frame. The footer is a compressed JSON frame holding the layout, the chunk index (offset,
plane sizes and the CRC-32 of the token ids), and the id and length of each document.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import zstandard

from cohortcast.llm.batches import Ragged, lengths_to_offsets
from cohortcast.llm.tokens import TOKEN_ID_DTYPE

MAGIC = b"IDPLANE1"
TRAILER_BYTES = 8 + len(MAGIC)
IDS_PER_READ = 1 << 21


@dataclass(frozen=True)
class ShardLayout:
    """Chunking and compression settings for a shard.

    Attributes:
        block_ids: Token ids per chunk, the smallest unit a reader can decompress.
        plane_bits: 8 for byte planes, 1 for bit planes.
        level: The zstandard compression level.
    """

    block_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("planes have 1 or 8 bits, and a block has at least one id")

    def to_planes(self, token_ids: np.ndarray) -> np.ndarray:
        """Transpose `token_ids` into one row of bytes per plane."""
        planes = np.ascontiguousarray(token_ids.view(np.uint8).reshape(-1, 4).T)
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return planes

    def from_planes(self, planes: np.ndarray, n_ids: int) -> np.ndarray:
        """Reconstruct token ids from `planes`; the inverse of `to_planes`."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=n_ids)
            planes = np.packbits(bits, axis=0, bitorder="little")
        return np.stack(list(planes), axis=1).view(TOKEN_ID_DTYPE).ravel()


class ShardWriter:
    """Streams documents to `sink`, buffering less than one block."""

    def __init__(self, sink: pa.NativeFile, layout: ShardLayout):
        self._sink, self._layout = sink, layout
        self._compress = zstandard.ZstdCompressor(level=layout.level).compress
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self._chunks, self._lengths = [], []
        self.doc_ids, self.n_ids = [], 0

    def add(self, doc_ids: list[int | None], token_ids: Ragged) -> None:
        """Append documents, given their `doc_ids` and one row of `token_ids` for each."""
        self.doc_ids += doc_ids
        self._lengths += token_ids.lengths.tolist()
        self.n_ids += len(token_ids.values)
        block_size = self._layout.block_ids
        buffered = np.concatenate([self._waiting, token_ids.values])
        *full_blocks, self._waiting = np.split(
            buffered, range(block_size, len(buffered) + 1, block_size)
        )
        for block in full_blocks:
            self._write_chunk(block)

    def finish(self) -> None:
        """Flush any buffered token ids and write the footer."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        metadata = {
            "layout": asdict(self._layout),
            "chunks": self._chunks,
            "doc_ids": self.doc_ids,
            "lengths": self._lengths,
        }
        footer = self._compress(json.dumps(metadata).encode())
        self._sink.write(footer + len(footer).to_bytes(8, "little") + MAGIC)

    def _write_chunk(self, token_ids: np.ndarray) -> None:
        frames = [
            self._compress(plane.tobytes())
            for plane in self._layout.to_planes(token_ids)
        ]
        self._chunks.append(
            (self._sink.tell(), list(map(len, frames)), zlib.crc32(token_ids))
        )
        self._sink.write(b"".join(frames))


class ShardReader:
    """Provides random access to a shard's token ids, reading only the chunks needed."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_end = max(0, source.size() - TRAILER_BYTES)
        trailer = source.read_at(TRAILER_BYTES, footer_end)
        if trailer[8:] != MAGIC:
            raise ValueError("not a complete file of token ids")
        footer_size = int.from_bytes(trailer[:8], "little")
        footer = json.loads(
            zstandard.decompress(source.read_at(footer_size, footer_end - footer_size))
        )
        self._layout = ShardLayout(**footer["layout"])
        self._chunks = footer["chunks"]
        self.doc_ids = footer["doc_ids"]
        self.offsets = lengths_to_offsets(np.array(footer["lengths"], np.int64))

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in `[start, end)`. `end` must be greater than `start`."""
        block_size = self._layout.block_ids
        chunks = [
            self._chunk(index)
            for index in range(start // block_size, (end - 1) // block_size + 1)
        ]
        return np.concatenate(chunks)[start % block_size :][: end - start]

    def documents(self) -> Iterator[tuple[slice, Ragged]]:
        """Yield all documents in batches of (slice of document indices, token ids)."""
        batch_starts = np.flatnonzero(
            np.diff(self.offsets[:-1] // IDS_PER_READ, prepend=-1)
        )
        for start, end in pairwise([*batch_starts, len(self.doc_ids)]):
            offsets = self.offsets[start : end + 1]
            yield slice(start, end), Ragged(
                self.ids(offsets[0], offsets[-1]), offsets - offsets[0]
            )

    def _chunk(self, index: int) -> np.ndarray:
        offset, sizes, checksum = self._chunks[index]
        compressed = self._source.read_at(sum(sizes), offset)
        frames = [
            compressed[start:end]
            for start, end in pairwise(accumulate(sizes, initial=0))
        ]
        planes = np.frombuffer(b"".join(map(zstandard.decompress, frames)), np.uint8)
        n_ids = min(
            self._layout.block_ids, self.offsets[-1] - index * self._layout.block_ids
        )
        token_ids = self._layout.from_planes(planes.reshape(len(sizes), -1), n_ids)
        if zlib.crc32(token_ids) != checksum:
            raise ValueError(f"chunk {index} does not match its checksum")
        return token_ids
