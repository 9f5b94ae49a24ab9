"""Substring deduplication by compacting the repeated subgraph of a word-level De Bruijn graph.

1. Find the graph's repeated edges by hash (``word_edges``).
2. Self-join the edges on their nodes to compact each nonbranching path into one row. A passage of a
   thousand words then takes only one span per occurrence.
3. Verify every span against the words at its path's source coordinates.
4. Recheck the few spans that fail due to hash collisions by comparing their words window by window.

The result is therefore independent of both the hashes and the partitioning of the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.llm.arrays import let, total, remove_ranges
from matricula.llm.text import doc_id, join_words, text_or_empty, split_words
from matricula.llm.word_edges import EdgeSearch
from matricula.sources.scratch import stage, staged

# Bytes of text per bucket. This yields about one million edges, and at most four million.
BUCKET_BYTES = 8 << 20


def drop_repeated_passages(
    docs: DataFrame, width: int = 20, **search_options: int
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by position, and are matched against the original
    input. Returns one row per input row: ``doc_id``, ``text`` (the remaining words, joined by
    spaces), the ``removed`` ranges of word positions, ``n_words`` and ``n_removed``.
    ``search_options`` override the :class:`EdgeSearch` settings and never affect the result.

    Null or empty texts have no words, short texts have no windows, and long texts are not
    truncated. Null ids sort last and are treated as one id. The same ordering applies to rows that
    share an id, so identical rows are not deduplicated against each other. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    search = EdgeSearch(
        width, **{"buckets": math.ceil(n_bytes / BUCKET_BYTES), **search_options}
    )
    search_input = texts.select(_non_null_doc_id().alias("doc"), "text")
    with staged(search.repeated_edges(search_input), "edges") as edges:
        paths = stage(compact_paths(edges), "paths")

    # Repartition once so that all three joins with the texts reuse the same shuffle.
    texts = texts.repartition(_non_null_doc_id()).withColumn("doc", _non_null_doc_id())
    spans = _verify_spans(texts, paths, width)
    duplicates = spans.filter("is_repeat").select("doc", "text_hash", "start", "end")
    duplicates = duplicates.unionByName(
        _find_repeated_windows(texts, spans.filter("NOT is_repeat"), width)
    )
    return _remove_word_ranges(texts, _merge_ranges(duplicates))


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return maximal nonbranching paths: ``origin``, start ``position``, ``n_edges`` and ``walks``.

    A node is keyed by its source coordinates and coloured by a hash of an edge's walks. It is
    nonbranching if its incoming and outgoing edges have identical walks, in which case it is
    filtered out after the join. The remaining nodes are path endpoints, and each start is paired
    with the next end.
    """
    walks_hash = F.xxhash64("walks").alias("colour")
    outgoing = edges.select("origin", walks_hash, "position", "walks")
    incoming = edges.select(
        "origin",
        walks_hash,
        (F.col("position") + 1).alias("position"),
        F.lit(True).alias("arrives"),
    )
    endpoints = outgoing.join(
        incoming, ["origin", "colour", "position"], "full"
    ).filter(F.col("walks").isNull() | F.col("arrives").isNull())
    desc_window = Window.partitionBy("origin", "colour").orderBy(F.desc("position"))
    next_end = F.min(F.when(F.col("arrives"), F.col("position"))).over(desc_window)
    return endpoints.select(
        "origin", "position", (next_end - F.col("position")).alias("n_edges"), "walks"
    ).filter(F.col("walks").isNotNull())


def _non_null_doc_id() -> Column:
    return F.coalesce("doc_id", F.lit(2**63 - 1))


def _with_digests(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``digest`` of the words from ``start`` to ``end`` for each text matching ``doc``."""

    def hash_spans(tokens: Column) -> Column:
        def add_digest(span: Column) -> Column:
            passage = join_words(
                F.slice(tokens, span["start"] + 1, span["end"] - span["start"])
            )
            digest = F.when(
                span["end"] <= F.size(tokens), F.unhex(F.sha2(passage, 256))
            )
            return span.withField("digest", digest)

        return F.transform("spans", add_digest)

    span_list = F.collect_list(F.struct(*spans.drop("doc").columns)).alias("spans")
    return (
        texts.join(spans.groupBy("doc").agg(span_list), "doc")
        .withColumn("text_hash", F.xxhash64("text"))
        .select(
            "doc", "text_hash", F.inline(let(split_words(F.col("text")), hash_spans))
        )
        .filter(F.col("digest").isNotNull())
    )


def _verify_spans(texts: DataFrame, paths: DataFrame, width: int) -> DataFrame:
    """Return each path's later occurrences, with ``is_repeat`` set if they match the source."""
    path_keys = ["origin", "position", "n_edges"]
    source_walk = F.struct(F.col("origin").alias("doc"), F.lit(0).alias("shift"))
    start = F.col("position") + F.col("shift")
    spans = paths.select(
        *path_keys, F.inline(F.array_append("walks", source_walk))
    ).select(
        *path_keys,
        "doc",
        start.alias("start"),
        (start + F.col("n_edges") + (width - 1)).alias("end"),
    )
    is_source = (F.col("doc") == F.col("origin")) & (
        F.col("start") == F.col("position")
    )
    # A path never has more walks than a single search task saw, so window partitions stay small.
    source_digests = F.collect_set(F.when(is_source, F.col("digest"))).over(
        Window.partitionBy(*path_keys)
    )
    hashed_spans = _with_digests(texts, spans).withColumn("originals", source_digests)
    return hashed_spans.filter(~is_source).withColumn(
        "is_repeat", F.array_contains("originals", F.col("digest"))
    )


def _find_repeated_windows(
    texts: DataFrame, failed_spans: DataFrame, width: int
) -> DataFrame:
    """Find duplicate windows among the spans that failed verification and their sources.

    Any earlier occurrence of such a window has the same fingerprint, so it is either the source of
    a failed span or contained in one. No other windows need to be checked.
    """

    def window_struct(doc_col: str, start_col: str, text_hash: Column) -> Column:
        window_start = F.col(start_col) + F.col("step")
        return F.struct(
            F.col(doc_col).alias("doc"),
            window_start.alias("start"),
            text_hash.alias("of_text"),
        )

    span_text_hash = F.col("text_hash")
    any_text_hash = F.lit(None).cast("long")
    window_pair = F.array(
        window_struct("doc", "start", span_text_hash),
        window_struct("origin", "position", any_text_hash),
    )
    max_offset = F.col("end") - F.col("start") - width
    windows = (
        failed_spans.withColumn("step", F.explode(F.sequence(F.lit(0), max_offset)))
        .select(F.inline(window_pair))
        .distinct()
        .withColumn("end", F.col("start") + width)
    )
    sort_key = F.struct("doc", "start")
    return (
        _with_digests(texts, windows)
        .filter("of_text IS NULL OR of_text = text_hash")
        .withColumn("earliest", F.min(sort_key).over(Window.partitionBy("digest")))
        .filter(sort_key > F.col("earliest"))
        .select("doc", "text_hash", "start", "end")
    )


def _merge_ranges(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into sorted, disjoint ``ranges``, grouped by ``doc``."""
    text_window = Window.partitionBy("doc", "text_hash").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.repartition("doc")
        .withColumn("opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1)))
        .withColumn(
            "first", F.max(F.when(F.col("opens"), F.col("start"))).over(text_window)
        )
        .groupBy("doc", "text_hash", F.col("first").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "text_hash"))).alias(
                "ranges"
            )
        )
    )


def _remove_word_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    def get_text_ranges(text_hash: Column) -> Column:
        matching = F.filter(
            F.coalesce("ranges", F.array()), lambda r: r["text_hash"] == text_hash
        )
        return F.transform(matching, lambda r: r.dropFields("text_hash"))

    words_with_ranges = texts.join(ranges, "doc", "left").select(
        "doc_id",
        split_words(F.col("text")).alias("words"),
        let(F.xxhash64("text"), get_text_ranges).alias("removed"),
    )
    return words_with_ranges.select(
        "doc_id",
        join_words(remove_ranges(F.col("words"), F.col("removed"))).alias("text"),
        "removed",
        F.size("words").cast("long").alias("n_words"),
        total(F.transform("removed", lambda r: r["end"] - r["start"])).alias(
            "n_removed"
        ),
    )
