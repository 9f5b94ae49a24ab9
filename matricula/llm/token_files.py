"""A compressed file format for token ids that supports random access.

All numbers are little-endian. A file contains, in order:

- the chunks: each block of ``block_ids`` ids (the last may be shorter) is transposed into bit or
  byte planes, and each plane is one zstandard frame with a checksum;
- the chunk index: the start offset of every frame and the final end offset, as 64-bit integers;
- the document index: one frame with each document's id, id validity flag and token count;
- a fixed-size trailer with the layout, the total token count and the offsets of the two indexes.
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from matricula.llm.planes import BIT, BYTE, from_planes, to_planes
from matricula.llm.shards import PendingFile

_MAGIC = b"TOKPLN01"
_TRAILER = struct.Struct("<BBIQQQ8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file parameters: bytes per id, bits of each id per plane, and ids per block."""

    id_bytes: int
    plane_bits: int = BYTE
    block_ids: int = 1 << 16

    def __post_init__(self) -> None:
        if (
            self.id_bytes not in (2, 4)
            or self.plane_bits not in (BIT, BYTE)
            or self.block_ids < 1
        ):
            raise ValueError(f"{self} is not a possible layout")

    @property
    def id_type(self) -> np.dtype:
        """The unsigned dtype of a token id."""
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def planes(self) -> int:
        """The number of frames in a chunk."""
        return self.id_bytes * 8 // self.plane_bits


class TokenFileWriter:
    """Streams documents to a pending file, buffering less than one block of token ids."""

    def __init__(self, pending_file: PendingFile, layout: TokenFileLayout):
        self._draft, self._layout = pending_file, layout
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._waiting = np.empty(0, layout.id_type)
        self._offsets = [0]
        self._documents = bytearray()
        self.n_documents = self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` and per-document ``lengths``."""
        documents = np.empty(len(lengths), _DOCUMENT_DTYPE)
        documents["doc_id"], documents["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        documents["n_tokens"] = lengths
        self._documents += documents.tobytes()
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)

        token_ids = np.concatenate([self._waiting, token_ids])
        block_size = self._layout.block_ids
        *blocks, self._waiting = np.split(
            token_ids, range(block_size, len(token_ids) + 1, block_size)
        )
        for block in blocks:
            self._write_chunk(block)

    def finish(self) -> None:
        """Write the last chunk, the indexes and the trailer."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._draft.write(np.array(self._offsets, "<i8").tobytes())
        index_offsets = self._offsets[-1], self._draft.size
        self._draft.write(self._compressor.compress(self._documents))
        self._draft.write(
            _TRAILER.pack(*astuple(self._layout), self.n_tokens, *index_offsets, _MAGIC)
        )

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane in to_planes(block, self._layout.plane_bits):
            self._draft.write(self._compressor.compress(plane))
            self._offsets.append(self._draft.size)


class TokenFile:
    """A random-access reader for a token file. Training jobs can use it without Spark."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = stream.size() - _TRAILER.size
        trailer = self._bytes(max(trailer_offset, 0), stream.size())
        if trailer_offset < 0 or not trailer.endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        *layout, self.n_tokens, chunk_index_offset, doc_index_offset, _ = (
            _TRAILER.unpack(trailer)
        )
        self.layout = TokenFileLayout(*layout)
        self._offsets = np.frombuffer(
            self._bytes(chunk_index_offset, doc_index_offset), "<i8"
        )
        doc_index = self._decompressor.decompress(
            self._bytes(doc_index_offset, trailer_offset)
        )
        documents = np.frombuffer(doc_index, _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.lengths = documents["n_tokens"].copy()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the chunks that contain them."""
        if not 0 <= start < end <= self.n_tokens:
            raise IndexError(f"{start} to {end} is no part of {self.n_tokens} ids")
        block_size = self.layout.block_ids
        blocks = [
            self._block(n)
            for n in range(start // block_size, (end - 1) // block_size + 1)
        ]
        return np.concatenate(blocks)[start % block_size :][: end - start]

    def _block(self, block_index: int) -> np.ndarray:
        layout = self.layout
        offsets = self._offsets[block_index * layout.planes :][: layout.planes + 1]
        chunk = self._bytes(offsets[0], offsets[-1])
        frames = (chunk[start:end] for start, end in pairwise(offsets - offsets[0]))
        planes = b"".join(map(self._decompressor.decompress, frames))
        count = min(layout.block_ids, self.n_tokens - block_index * layout.block_ids)
        return from_planes(planes, count, layout.id_type, layout.plane_bits)

    def _bytes(self, start: int, end: int) -> bytes:
        return self._stream.read_at(int(end - start), int(start))
