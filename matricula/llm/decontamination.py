"""Detect benchmark contamination using size-partitioned MinHash containment search.

A forty-word item has almost no Jaccard similarity with a book that quotes it, so the search uses
containment: the fraction of the item's shingles present in the document. It has three steps.

1. Items are partitioned by shingle count. Each gets a bottom-k MinHash sketch, where k exceeds the
   number of missing shingles allowed for the largest item in its partition.
2. A document's sketch holds its smallest hashes, up to the maximum sketch value of the partitions
   whose items it is large enough to contain. The sketch grows with the document, so long texts do
   not lose recall. A pair is a candidate unless the sketches prove too many shingles are missing.
3. Candidates are verified against the actual shingles.

Sketches only prune pairs that cannot reach the threshold, so the result is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import let
from matricula.llm.text import (
    materialize_keys,
    row_key,
    shingles,
    text_or_empty,
    drop_rows_by_key,
)
from matricula.operators.joins import skew_join
from matricula.sources.scratch import stage

# Item sizes within a partition differ by at most this factor, giving at most 100 partitions.
_PARTITION_RATIO = 1.25

# Sketches are sized so that a match shares this many hashes; one common phrase is not enough.
_MIN_SHARED_VALUES = 2

# Broadcast an index of up to this many values (about 100 MB). Larger indexes use a shuffle join.
MAX_BROADCAST_VALUES = 2_000_000


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return each pair of a document and a benchmark item (``item_id``, ``text``) it contains.

    Text is tokenized into lowercase runs of letters and digits, so matching ignores case and
    punctuation. A document contains an item if it has at least a ``threshold`` fraction of the
    item's distinct ``width``-word shingles. The output columns are ``doc_id``, ``item_id``,
    ``item_shingles``, ``shared_shingles`` and ``containment``.

    Null or empty text never matches, and text with fewer than ``width`` words matches only the
    same word sequence. Long texts are not truncated. Null IDs are preserved. Duplicate rows produce
    one pair, while different texts with the same ID are evaluated separately. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    return _find_contaminated_pairs(
        docs_df, benchmark_df, width, threshold, max_broadcast_values
    ).select(
        "row.doc_id",
        "item.item_id",
        F.col("size").cast("long").alias("item_shingles"),
        F.col("shared").alias("shared_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"),
    )


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    pairs_df = _find_contaminated_pairs(
        docs_df, benchmark_df, width, threshold, MAX_BROADCAST_VALUES
    )
    return drop_rows_by_key(docs_df, row_key(), pairs_df.select("row"))


def _find_contaminated_pairs(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    width: int,
    threshold: float,
    max_broadcast_values: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts_df = docs_df.select(row_key().alias("row"), text_or_empty().alias("text"))
    items_df = stage(
        _sketch_benchmark_items(benchmark_df, width, threshold), "benchmark"
    )
    candidates_df = stage(
        _find_candidate_pairs(texts_df, items_df, width, max_broadcast_values),
        "candidates",
    )
    return _verify_candidates(texts_df, items_df, candidates_df, width)


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _sketch_benchmark_items(
    benchmark_df: DataFrame, width: int, threshold: float
) -> DataFrame:
    def get_max_missing(size: Column) -> Column:
        return F.floor(size * F.lit(1 - Decimal(str(threshold)))).cast("int")

    item_key = F.struct(
        "item_id", F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("item")
    max_item_size = F.ceil(F.pow(F.lit(_PARTITION_RATIO), F.col("partition") + 1))
    hashes = F.sort_array(
        F.array_distinct(F.transform("shingles", lambda s: F.xxhash64(s)))
    )
    return (
        benchmark_df.select(item_key, text_or_empty().alias("text"))
        .distinct()
        .select(
            "item", F.array_distinct(shingles(_tokenize(), width)).alias("shingles")
        )
        .withColumn("size", F.size("shingles"))
        .filter(F.col("size") > 0)
        .withColumn("may_miss", get_max_missing(F.col("size")))
        .withColumn("partition", F.floor(F.log(_PARTITION_RATIO, "size")))
        .withColumn(
            "sketch",
            F.slice(hashes, 1, get_max_missing(max_item_size) + _MIN_SHARED_VALUES),
        )
    )


def _find_candidate_pairs(
    texts_df: DataFrame, items_df: DataFrame, width: int, max_broadcast_values: int
) -> DataFrame:
    partition_stats = (
        items_df.groupBy("partition")
        .agg(
            F.max(F.array_max("sketch")).alias("ceiling"),
            F.min(F.col("size") - F.col("may_miss")).alias("least_size"),
            F.sum(F.size("sketch")).alias("n_values"),
        )
        .collect()
    )

    def build_sketch(hashes: Column) -> Column:
        max_hashes = (
            F.when(F.size(hashes) >= partition.least_size, partition.ceiling)
            for partition in sorted(
                partition_stats, key=lambda partition: -partition.ceiling
            )
        )
        return let(
            F.coalesce(*max_hashes, F.lit(None).cast("long")),
            lambda max_hash: F.array_distinct(
                F.filter(hashes, lambda value: value <= max_hash)
            ),
        )

    min_matches = (F.size("sketch") - F.col("may_miss")).alias("needed")
    index_df = items_df.select("item", min_matches, F.explode("sketch").alias("value"))
    if sum(partition.n_values for partition in partition_stats) <= max_broadcast_values:
        index_df = F.broadcast(index_df)
    sketch_values = F.explode(
        let(shingles(_tokenize(), width, F.xxhash64), build_sketch)
    ).alias("value")
    return (
        texts_df.select("row", sketch_values)
        .join(index_df, "value")
        .groupBy("row", "item", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select("row", "item")
    )


def _verify_candidates(
    texts_df: DataFrame, items_df: DataFrame, candidates_df: DataFrame, width: int
) -> DataFrame:
    """Verify shingle overlap with a join, reading each document once for all its candidates."""
    item_shingles_df = skew_join(candidates_df, items_df, ["item"], "inner").select(
        "row", "item", "size", "may_miss", F.explode("shingles").alias("shingle")
    )
    candidate_docs_df = texts_df.join(
        materialize_keys(candidates_df.select("row")), "row", "left_semi"
    )
    doc_shingles_df = _prefilter_shingles(candidate_docs_df, items_df, width)
    return (
        item_shingles_df.join(doc_shingles_df, ["row", "shingle"], "left_semi")
        .groupBy("row", "item", "size", "may_miss")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= F.col("size") - F.col("may_miss"))
    )


def _prefilter_shingles(
    texts_df: DataFrame, items_df: DataFrame, width: int
) -> DataFrame:
    """Keep only shingles whose hash appears in the benchmark, to reduce shuffle size."""
    shingle_hash = F.xxhash64("shingle").alias("value")
    item_hashes_df = materialize_keys(
        items_df.select(F.explode("shingles").alias("shingle")).select(shingle_hash)
    )
    shingle = F.explode(F.array_distinct(shingles(_tokenize(), width))).alias("shingle")
    hashed_df = texts_df.select("row", shingle).select("*", shingle_hash)
    return hashed_df.join(item_hashes_df, "value", "left_semi").drop("value")
