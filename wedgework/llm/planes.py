"""Token shard file format: blocks of token ids, each stored as separately compressed planes.

Plane ``p`` of a block holds bit ``p``, or byte ``p``, of all its ids. Frequent ids are small, so
the high planes are nearly constant and compress well with an entropy coder when stored together.

    frames        one checksummed zstandard frame per plane, in block order
    chunk index   start offset of each frame and end offset of the last, as uint64
    trailer       n_ids uint64, block_ids uint32, plane_bits uint8, n_planes uint8, "PLANES01"

All numbers are little-endian. Every block except the last has ``block_ids`` ids, so any range of
ids can be reached with a single seek.
"""

from __future__ import annotations

import io
import struct
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import zstandard

_MAGIC = b"PLANES01"
_TRAILER = struct.Struct("<QIBB8s")


@dataclass(frozen=True)
class ShardLayout:
    """The block size, plane width and plane count of a shard."""

    block_ids: int
    plane_bits: int
    n_planes: int

    @classmethod
    def fitting(cls, max_id: int, block_ids: int, plane_bits: int) -> ShardLayout:
        """Return the layout with the fewest planes that can represent ``max_id``."""
        if plane_bits not in (1, 8) or not 0 < block_ids < 1 << 32 or max_id >= 1 << 32:
            raise ValueError(
                "Planes are 1 or 8 bits wide; ids and block sizes fit in 32 bits."
            )
        return cls(block_ids, plane_bits, -(-max(max_id.bit_length(), 1) // plane_bits))

    def split(self, ids: np.ndarray) -> list[np.ndarray]:
        """Split a block of ids into planes, least significant first."""
        planes = [
            (ids >> (p * self.plane_bits)).astype(np.uint8)
            for p in range(self.n_planes)
        ]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def join(self, planes: list[np.ndarray], n_ids: int) -> np.ndarray:
        """Reassemble a block of ids from its planes; the inverse of ``split``."""
        ids = np.zeros(n_ids, "<u4")
        for p, plane in enumerate(planes):
            digits = (
                plane if self.plane_bits == 8 else np.unpackbits(plane, count=n_ids)
            )
            ids |= digits.astype(np.uint32) << (p * self.plane_bits)
        return ids


class PlaneWriter:
    """A sequential shard writer that buffers less than one block between appends."""

    def __init__(self, stream: BinaryIO, layout: ShardLayout, level: int = 3):
        self.n_ids = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.empty(0, np.uint32)
        self._index = [0]

    def append(self, ids: np.ndarray) -> None:
        """Add ids to the end of the shard."""
        self.n_ids += len(ids)
        self._pending = np.concatenate([self._pending, ids])
        while len(self._pending) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the chunk index and the trailer."""
        if len(self._pending):
            self._write_block()
        self._stream.write(np.array(self._index, "<u8").tobytes())
        self._stream.write(_TRAILER.pack(self.n_ids, *astuple(self._layout), _MAGIC))

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._layout.block_ids])
        for plane in self._layout.split(block):
            frame = self._compressor.compress(plane)
            self._stream.write(frame)
            self._index.append(self._index[-1] + len(frame))


class PlaneReader:
    """A random-access shard reader for Spark tasks and training data loaders."""

    def __init__(self, file: BinaryIO):
        self._file = file
        index_end = file.seek(0, io.SEEK_END) - _TRAILER.size
        if index_end < 0 or not (
            trailer := self._bytes(index_end, _TRAILER.size)
        ).endswith(_MAGIC):
            raise ValueError("Not a complete token shard.")
        self.n_ids, *layout, _ = _TRAILER.unpack(trailer)
        self.layout = ShardLayout(*layout)
        index_bytes = 8 * (
            -(-self.n_ids // self.layout.block_ids) * self.layout.n_planes + 1
        )
        self._index = np.frombuffer(
            self._bytes(index_end - index_bytes, index_bytes), "<u8"
        ).tolist()
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions ``[start, stop)``, fetching only the blocks containing them."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(
                f"Ids {start} to {stop} are not among the shard's {self.n_ids}."
            )
        size = self.layout.block_ids
        blocks = [
            self._block(block_index)
            for block_index in range(start // size, -(-stop // size))
        ]
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % size :][
            : stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        size = self.layout.block_ids
        n_planes = self.layout.n_planes
        first, *_, last = offsets = self._index[
            block_index * n_planes : (block_index + 1) * n_planes + 1
        ]
        data = self._bytes(first, last - first)
        frames = (data[start - first : end - first] for start, end in pairwise(offsets))
        planes = [
            np.frombuffer(self._decompressor.decompress(f), np.uint8) for f in frames
        ]
        return self.layout.join(planes, min(size, self.n_ids - block_index * size))

    def _bytes(self, offset: int, length: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(length)
