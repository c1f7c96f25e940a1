"""A binary file format for token ids, stored as compressed planes with a random-access index.

Ids are split into fixed-size blocks. Each block is transposed into planes, which hold one byte or
one bit of every id, and each plane is compressed independently with zstandard. Frequent tokens have
small ids, so the high-order planes compress very well. All numbers are little-endian:

    planes       the zstandard frames, block by block, least significant plane first
    chunk index  int64 offset of every frame, and of the end of the last one
    documents    int64 triples: id, number of tokens, and 1 if the id is null
    trailer      magic, ids per block, bits per plane, number of ids, number of documents
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from zonecast.llm.batches import lengths_to_offsets

_MAGIC = b"IDPLANE1"
_TRAILER_FORMAT = "<8sIIQQ"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_ID_BITS = 32


@dataclass(frozen=True)
class PlaneLayout:
    """The number of ids per block and the number of bits (1 or 8) that a plane stores per id."""

    block_ids: int = 1 << 16
    plane_bits: int = 8

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("Planes hold 1 or 8 bits, and blocks at least one id")

    @property
    def n_planes(self) -> int:
        """The number of planes in a block."""
        return _ID_BITS // self.plane_bits

    def split(self, token_ids: np.ndarray) -> np.ndarray:
        """Split a block of token ids into planes, with one row of bytes per plane."""
        id_bytes = token_ids.astype("<u4").view(np.uint8).reshape(-1, _ID_BITS // 8)
        if self.plane_bits == 8:
            return id_bytes.T
        return np.packbits(np.unpackbits(id_bytes, axis=1, bitorder="little").T, axis=1)

    def join(self, planes: np.ndarray) -> np.ndarray:
        """Invert `split` to recover the token ids. Bit planes may add up to seven trailing zeros."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1), axis=0, bitorder="little"
            )
        return np.ascontiguousarray(planes.T).view("<u4").ravel()


class PlaneWriter:
    """Streams documents to a file, buffering only the indexes and one partial block."""

    def __init__(self, sink: BinaryIO, layout: PlaneLayout):
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._pending = np.empty(0, np.int32)
        self._frame_sizes, self._documents = [], []
        self.n_ids = self.n_documents = 0

    def _write_block(self, token_ids: np.ndarray) -> None:
        for plane in self._layout.split(token_ids):
            frame = self._compressor.compress(plane.tobytes())
            self._sink.write(frame)
            self._frame_sizes.append(len(frame))

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        index_columns = [
            doc_ids.fill_null(0).to_numpy(),
            lengths,
            doc_ids.is_null().to_numpy(False),
        ]
        self._documents.append(np.column_stack(index_columns).astype("<i8").tobytes())
        self.n_documents += len(doc_ids)
        self.n_ids += len(token_ids)
        self._pending, block_size = (
            np.concatenate([self._pending, token_ids]),
            self._layout.block_ids,
        )
        while len(self._pending) >= block_size:
            self._write_block(self._pending[:block_size])
            self._pending = self._pending[block_size:]

    def finish(self) -> None:
        """Write the last block, the indexes and the trailer."""
        if len(self._pending):
            self._write_block(self._pending)
        self._sink.write(lengths_to_offsets(self._frame_sizes).astype("<i8").tobytes())
        self._sink.write(b"".join(self._documents))
        sizes = (
            self._layout.block_ids,
            self._layout.plane_bits,
            self.n_ids,
            self.n_documents,
        )
        self._sink.write(struct.pack(_TRAILER_FORMAT, _MAGIC, *sizes))


class PlaneReader:
    """Reads any range of token ids from a file. `doc_ids` and `offsets` locate each document."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = max(source.size() - _TRAILER_BYTES, 0)
        trailer = source.read_at(_TRAILER_BYTES, trailer_offset)
        if len(trailer) < _TRAILER_BYTES or not trailer.startswith(_MAGIC):
            raise ValueError("Not a complete file of token planes")
        _, block_size, plane_bits, n_ids, n_documents = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._layout = PlaneLayout(block_size, plane_bits)

        n_offsets = -(-n_ids // block_size) * self._layout.n_planes + 1
        n_bytes = 8 * (n_offsets + 3 * n_documents)
        indexes = np.frombuffer(
            source.read_at(n_bytes, trailer_offset - n_bytes), "<i8"
        )
        self._frame_offsets = indexes[:n_offsets].tolist()
        doc_ids, lengths, is_null = indexes[n_offsets:].reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids, mask=is_null > 0)
        self.offsets = lengths_to_offsets(lengths)

    def _block(self, block_index: int) -> np.ndarray:
        first_frame = block_index * self._layout.n_planes
        offsets = self._frame_offsets[
            first_frame : first_frame + self._layout.n_planes + 1
        ]
        data = self._source.read_at(offsets[-1] - offsets[0], offsets[0])
        bounds = [offset - offsets[0] for offset in offsets]
        planes = (
            self._decompressor.decompress(data[start:end])
            for start, end in zip(bounds, bounds[1:])
        )
        return self._layout.join(
            np.array([np.frombuffer(plane, np.uint8) for plane in planes])
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions [`start`, `end`), reading only the blocks needed."""
        block_size = self._layout.block_ids
        blocks = (
            self._block(i)[:block_size]
            for i in range(start // block_size, -(-end // block_size))
        )
        return np.concatenate([np.empty(0, "<u4"), *blocks])[start % block_size :][
            : end - start
        ]
