"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matricula.sources.shipping import ship_package

# Input bytes that a task processes at a time. Its NumPy arrays use up to about 30x as much memory.
CHUNK_BYTES = 2 << 20

# With Spark's default, every task allocates several 64 MB buffers when rows hold whole documents.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition via ``mapInArrow``, in chunks of about ``chunk_bytes``.

    Sets a moderate Arrow batch size on the session if none is configured.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            chunk for batch in batches for chunk in split_batch(batch, chunk_bytes)
        )

    return df.mapInArrow(process_partition, schema)


def split_batch(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Recursively halve a batch until each chunk fits in ``chunk_bytes`` or is a single row."""
    if len(batch) > 1 and batch.nbytes > chunk_bytes:
        yield from split_batch(batch.slice(0, len(batch) // 2), chunk_bytes)
        yield from split_batch(batch.slice(len(batch) // 2), chunk_bytes)
    elif len(batch):
        yield batch


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand ranges with the given starts and lengths into one flat array of integers."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_word_boundaries(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in UTF-8 data. The last byte must be ASCII whitespace."""
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[::2], boundaries[1::2]


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list column and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
