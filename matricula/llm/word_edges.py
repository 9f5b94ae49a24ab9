"""Find repeated edges (word k-grams) in the De Bruijn graph of a corpus.

Each k-gram is an edge from its first k - 1 words to its last k - 1, and a document is a walk
through the graph. There is one edge occurrence per word in the corpus, so occurrences are shuffled
in compressed packets (about six bytes per occurrence) instead of as rows. An edge is identified
only by its fingerprint, ``mark``: its bucket id plus additional hash bits. Fingerprints can
collide, so callers must verify the matches.

Each task deduplicates locally and forwards only the earliest occurrence of each edge to its bucket.
This prevents bucket skew, even when a third of all documents share a passage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from matricula.llm.planes import from_planes, to_planes
from matricula.llm.tasks import (
    map_batches,
    lengths_to_offsets,
    split_batch,
    expand_ranges,
    find_word_boundaries,
)

_OCCURRENCE_DTYPE = np.dtype([("mark", "<u8"), ("doc", "<i8"), ("position", "<i4")])
_PACKET_SCHEMA = "route long, size long, mark binary, doc binary, position binary"
_EDGE_SCHEMA = "origin long, position int, walks array<struct<doc: long, shift: int>>"

# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio. Odd, with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bytes of text per shuffle batch (up to about a million occurrences) and per hashing chunk.
# Hashing uses smaller chunks so that its arrays fit in the CPU cache.
_SENT_BYTES, _HASHED_BYTES = 8 << 20, 512 << 10


@dataclass(frozen=True)
class EdgeSearch:
    """Distributed search for repeated edges of ``width`` words.

    Each of the ``buckets`` is sorted in memory by one task. To keep packets large, a task writes
    to at most ``fan_out`` destinations; larger bucket counts use a multi-stage shuffle.
    """

    width: int
    buckets: int
    mark_bits: int = 32
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if self.width < 1 or not (
            1 <= self.mark_bits <= 32 and 2 <= self.fan_out < 1 << 16
        ):
            raise ValueError(f"{self} is not a possible search")

    def repeated_edges(self, texts: DataFrame) -> DataFrame:
        """Return the repeated edges in a DataFrame with non-null ``doc`` and ``text`` columns.

        Each edge is identified by one occurrence: document ``origin`` at ``position``. ``walks``
        lists later occurrences, each as a ``doc`` and a ``shift`` relative to ``position``.
        Every occurrence of a fingerprint except the first appears in some row's ``walks``.
        """
        bucket_spans = [1]
        while bucket_spans[0] * self.fan_out < self.buckets:
            bucket_spans.insert(0, bucket_spans[0] * self.fan_out)

        def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                occurrences = np.concatenate(
                    [*map(self._occurrences, split_batch(batch, _HASHED_BYTES))]
                )
                if len(occurrences):
                    yield self._packets(
                        occurrences,
                        bucket_spans[0],
                        zlib.crc32(occurrences[:1].tobytes()),
                    )

        # Sort for determinism, so that a retried task produces the same packets.
        sorted_texts = texts.sortWithinPartitions("doc", "text")
        packets = map_batches(sorted_texts, emit_packets, _PACKET_SCHEMA, _SENT_BYTES)
        for bucket_span in bucket_spans[1:]:
            packets = self._forwarded(packets, bucket_span)
        return packets.groupBy("route").applyInArrow(
            lambda group: _build_edges(_unpack_occurrences(group)), _EDGE_SCHEMA
        )

    def _forwarded(self, packets: DataFrame, bucket_span: int) -> DataFrame:
        def forward_packets(group: pa.Table) -> pa.Table:
            route = group["route"][0].as_py()
            return (
                group
                if route < 0
                else pa.table(
                    self._packets(_unpack_occurrences(group), bucket_span, route)
                )
            )

        return packets.groupBy("route").applyInArrow(forward_packets, _PACKET_SCHEMA)

    def _occurrences(self, batch: pa.RecordBatch) -> np.ndarray:
        word_hashes, word_counts = _hash_words(batch["text"])
        edge_counts = np.maximum(word_counts - self.width + 1, 0)
        hashes = np.zeros(max(len(word_hashes) - self.width + 1, 0), np.uint64)
        for offset in range(self.width):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        hashes = hashes[
            expand_ranges(lengths_to_offsets(word_counts)[:-1], edge_counts)
        ]

        occurrences = np.empty(len(hashes), _OCCURRENCE_DTYPE)
        bucket = (hashes & 0xFFFFFFFF) * self.buckets >> 32
        occurrences["mark"] = bucket << self.mark_bits | hashes >> (64 - self.mark_bits)
        occurrences["doc"] = np.repeat(batch["doc"].to_numpy(), edge_counts)
        occurrences["position"] = expand_ranges(np.zeros_like(edge_counts), edge_counts)
        return occurrences

    def _packets(
        self, occurrences: np.ndarray, bucket_span: int, sender_id: int
    ) -> pa.RecordBatch:
        """Partition occurrences into compressed packets keyed by route.

        Each fingerprint's earliest occurrence is routed to within ``bucket_span`` of its bucket.
        Local duplicates go to a negative route derived from ``sender_id``.
        """
        duplicate_idx, is_first = _find_duplicate_occurrences(occurrences)
        # 16-bit partition ids sort in linear time. The id fan_out is a sentinel for excluded rows.
        bucket_groups = (occurrences["mark"] >> self.mark_bits) // bucket_span
        min_group = int(bucket_groups.min())
        partition_ids = (bucket_groups - min_group).astype(np.uint16)
        partition_ids[duplicate_idx[~is_first]] = self.fan_out
        ends = np.cumsum(np.bincount(partition_ids, minlength=self.fan_out))[
            : self.fan_out
        ]
        *partitions, _ = np.split(np.argsort(partition_ids, kind="stable"), ends)
        routes = {
            (min_group + n) * bucket_span + sender_id % bucket_span: idx
            for n, idx in enumerate(partitions)
        }
        routes[-1 - sender_id] = np.sort(duplicate_idx)
        compressor = zstandard.ZstdCompressor(level=1)

        def build_packet(route: int, part: np.ndarray) -> dict:
            fields = {
                name: compressor.compress(to_planes(part[name]))
                for name in part.dtype.names
            }
            return {"route": route, "size": len(part), **fields}

        packets = [
            build_packet(route, occurrences.take(idx))
            for route, idx in routes.items()
            if len(idx)
        ]
        return pa.RecordBatch.from_pylist(packets)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count of each text."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b" ".join([*contents, b" " * 8]), np.uint8)
    starts, ends = find_word_boundaries(data)
    # Read each word in 8-byte chunks, shifting bytes past the word's end out of the last chunk.
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = 8 * expand_ranges(np.zeros_like(starts), n_chunks)
    bytes_left = (np.repeat(ends - starts, n_chunks) - chunk_offsets).view(np.uint64)
    byte_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    chunks = byte_windows[np.repeat(starts, n_chunks) + chunk_offsets]
    chunk_hashes = _mix_hashes(
        _mix_hashes(chunks << 8 * (8 - np.minimum(bytes_left, 8))) + bytes_left
    )
    prefix_sums = np.cumsum(chunk_hashes)[np.cumsum(n_chunks) - 1]
    text_starts = lengths_to_offsets(
        np.array([len(content) + 1 for content in contents])
    )
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.diff(
        np.searchsorted(starts, text_starts)
    )


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = (values ^ values >> 32) * _HASH_MULTIPLIER
    return mixed ^ mixed >> 29


def _unpack_occurrences(packets: pa.Table) -> np.ndarray:
    sizes = packets["size"].to_pylist()
    decompressor = zstandard.ZstdDecompressor()
    occurrences = np.empty(sum(sizes), _OCCURRENCE_DTYPE)
    for name in _OCCURRENCE_DTYPE.names:
        payloads = map(decompressor.decompress, packets[name].to_pylist())
        parts = [
            from_planes(planes, n, _OCCURRENCE_DTYPE[name])
            for planes, n in zip(payloads, sizes)
        ]
        occurrences[name] = np.concatenate(parts)
    return occurrences


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]


def _find_duplicate_occurrences(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of occurrences that share a fingerprint, and a first-in-group mask.

    Indices are ordered by fingerprint, document and position.
    """
    fingerprints = occurrences["mark"].copy()
    order = np.argsort(fingerprints)
    is_group_start = _differs_from_previous(fingerprints.take(order))
    duplicate_idx = order[~(is_group_start & np.roll(is_group_start, -1))]
    duplicate_idx = duplicate_idx[
        np.lexsort(
            [occurrences[name][duplicate_idx] for name in ("position", "doc", "mark")]
        )
    ]
    return duplicate_idx, _differs_from_previous(fingerprints[duplicate_idx])


def _build_edges(occurrences: np.ndarray) -> pa.Table:
    """Link each duplicate to the previous occurrence in its document, or else to the first overall.

    Periodic text therefore matches a shifted copy of itself and forms one long path.
    """
    duplicates = occurrences.take(_find_duplicate_occurrences(occurrences)[0])
    duplicates = duplicates.compress(_differs_from_previous(duplicates))
    is_first = _differs_from_previous(duplicates["mark"])
    first_idx = np.flatnonzero(is_first)
    repeat_idx = np.flatnonzero(~is_first)
    is_same_doc = duplicates["doc"][repeat_idx] == duplicates["doc"][repeat_idx - 1]
    origin_idx = np.where(
        is_same_doc, repeat_idx - 1, first_idx[np.cumsum(is_first)[repeat_idx] - 1]
    )

    order = np.argsort(origin_idx, kind="stable")
    origin_idx = origin_idx[order]
    repeat_idx = repeat_idx[order]
    shifts = duplicates["position"][repeat_idx] - duplicates["position"][origin_idx]
    walks = pa.StructArray.from_arrays(
        [duplicates["doc"][repeat_idx], shifts], ["doc", "shift"]
    )
    starts = np.flatnonzero(_differs_from_previous(origin_idx))
    edges = {
        "origin": duplicates["doc"][origin_idx[starts]],
        "position": duplicates["position"][origin_idx[starts]],
        "walks": pa.ListArray.from_arrays(
            np.append(starts, len(repeat_idx)).astype(np.int32), walks
        ),
    }
    return pa.table(edges).sort_by([("origin", "ascending"), ("position", "ascending")])
