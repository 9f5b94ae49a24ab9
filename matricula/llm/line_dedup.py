"""Remove boilerplate lines that appear in many documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import remove_ranges
from matricula.llm.text import WHITESPACE, lower_ascii, row_key, text_or_empty
from matricula.operators.joins import skew_join
from matricula.sources.scratch import stage, staged


def drop_common_lines(
    docs_df: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove every occurrence of lines that appear in at least ``min_documents`` documents.

    Text is split on line feeds. For comparison, lines are trimmed of ASCII whitespace and A-Z is
    lowercased. Lines shorter than ``min_length`` code points after trimming are always kept.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines`` and
    ``n_dropped``. Null or empty text counts as one empty line, and long texts are not truncated.
    Rows with the same ID (including null) count as one document but are cleaned individually.
    Other columns are ignored, and empty input produces an empty result.
    """
    with staged(_hash_lines(docs_df, min_length), "lines") as lines_df:
        drop_ranges_df = stage(
            _find_common_line_positions(lines_df, min_documents), "common-lines"
        )

    texts_df = docs_df.select(row_key().alias("row"), text_or_empty().alias("text"))
    annotated_df = texts_df.join(drop_ranges_df, "row", "left").select(
        "row.doc_id",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
    )
    return annotated_df.select(
        "doc_id",
        F.concat_ws("\n", remove_ranges(F.col("lines"), F.col("dropped"))).alias(
            "text"
        ),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def _hash_lines(docs_df: DataFrame, min_length: int) -> DataFrame:
    """Return each normalized line's position and 128-bit hash (enough for trillions of lines)."""
    lines_df = docs_df.select(
        row_key().alias("row"), text_or_empty().alias("text")
    ).select(
        "row",
        F.posexplode(F.split(lower_ascii(F.col("text")), "\n")).alias(
            "position", "line"
        ),
    )
    normalized_line = F.btrim("line", F.lit(WHITESPACE))
    return lines_df.filter(F.length(normalized_line) >= min_length).select(
        "row",
        "position",
        F.unhex(F.substring(F.sha2(normalized_line, 256), 1, 32)).alias("line_hash"),
    )


def _find_common_line_positions(lines_df: DataFrame, min_documents: int) -> DataFrame:
    # A distinct count first groups by line and document, which avoids skew from frequent lines.
    common_hashes_df = (
        lines_df.groupBy("line_hash")
        .agg(F.count_distinct(F.struct("row.doc_id")).alias("documents"))
        .filter(F.col("documents") >= min_documents)
        .select("line_hash")
    )
    line_range = F.struct(
        F.col("position").alias("start"), (F.col("position") + 1).alias("end")
    )
    return (
        skew_join(lines_df, common_hashes_df, ["line_hash"], "inner")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set(line_range)).alias("dropped"))
    )
