"""Group near-duplicate documents by the SimHash fingerprints of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.pivots import PivotTable, find_near_duplicate_pairs
from matricula.llm.tasks import flatten_lists, map_batches, lengths_to_offsets
from matricula.llm.text import (
    lower_ascii,
    select_one_row_per_key,
    row_key,
    shingles,
    text_or_empty,
    drop_rows_by_key,
    split_words,
)
from matricula.operators.components import connected_components
from matricula.operators.joins import skew_join
from matricula.sources.scratch import stage, staged


def group_near_duplicates(
    docs: DataFrame, width: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's
    ``width``-word shingles, after ASCII lowercasing. Fingerprints within Hamming distance
    ``max_distance`` are linked, and each connected component is identified by its smallest id.

    A text with fewer than ``width`` words is a single shingle. Null or empty texts have fingerprint
    0, which is matched like any other, and long texts are not truncated. Every row is preserved and
    grouped by its own text, including duplicate rows and rows that share an id. ``component_id`` is
    null only if all ids in the component are null. Other columns are ignored, and empty input gives
    an empty result.
    """
    grouped = _assign_canonical_rows(docs, width, max_distance)
    return grouped.select(
        "row.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`group_near_duplicates` component.

    The row with the smallest id is kept, nulls last. Ties are broken by the smallest row hash.
    """
    key_counts = (
        _assign_canonical_rows(docs, width, max_distance)
        .groupBy("row", (F.col("row") == F.col("keeper")).alias("stays"))
        .count()
    )
    # Most rows are canonical and have a unique key, so they can skip the per-key deduplication.
    with staged(key_counts.filter("NOT stays OR count > 1"), "copies") as duplicates:
        unique_docs = drop_rows_by_key(docs, row_key(), duplicates.select("row"))
        return unique_docs.union(
            select_one_row_per_key(
                docs, row_key(), duplicates.filter("stays").select("row")
            )
        )


def compute_fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``row`` key and ``fingerprint``, hashing in Spark and counting bits in NumPy."""
    hashes = shingles(split_words(lower_ascii(text_or_empty())), width, F.xxhash64)
    hashed = docs.select(row_key().alias("row"), hashes.alias("hashes")).select(
        "row.*", "hashes"
    )
    fingerprints = map_batches(
        hashed, _fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )
    return fingerprints.select(
        F.struct("doc_id", "text_hash").alias("row"), "fingerprint"
    )


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each consecutive segment of hashes with the given lengths."""
    majorities = np.zeros(len(lengths), np.int64)
    non_empty = np.flatnonzero(lengths)
    starts = lengths_to_offsets(lengths)[non_empty]
    for bit in range(64 if len(non_empty) else 0):
        bit_counts = np.add.reduceat((hashes >> bit) & 1, starts)
        majorities[non_empty] |= (2 * bit_counts > lengths[non_empty]).astype(
            np.int64
        ) << bit
    return majorities


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(majority_bits(*flatten_lists(batch["hashes"])))
        yield batch.drop_columns("hashes").append_column("fingerprint", fingerprints)


def _assign_canonical_rows(docs: DataFrame, width: int, max_distance: int) -> DataFrame:
    """Return each ``row`` and ``fingerprint`` with its component's canonical key as ``keeper``."""
    fingerprints = stage(compute_fingerprints(docs, width), "fingerprints")
    roots = connected_components(
        find_near_duplicate_pairs(fingerprints, PivotTable(max_distance)), "low", "high"
    )
    with_root = skew_join(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    )
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_key = F.min(F.struct(F.col("row.doc_id").isNull(), "row"))["row"]
    return skew_join(
        with_root,
        with_root.groupBy("root").agg(canonical_key.alias("keeper")),
        ["root"],
    )
