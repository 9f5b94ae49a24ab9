"""Text span helpers. A span is a struct of ``kind``, ``start`` and exclusive ``end``.

Offsets are measured in code points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from matricula.llm.arrays import let, prefix_sums


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, each with its ``value``, ``start`` and ``end``.

    Spark does not report match offsets, so they are computed from the cumulative lengths of the
    matches and the gaps between them. The pattern must not match the empty string.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values,
            prefix_sums(segment_lengths),
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def summarize_spans(spans: Column, rule_kinds: Sequence[str]) -> list[Column]:
    """Return flat summary columns for comparing scans without exposing the matched text.

    ``n_<kind>`` and ``base_sha256`` cover the spans flagged ``by_rule``; ``spans`` lists all spans.
    """
    rule_spans = F.filter(spans, lambda span: span["by_rule"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in rule_kinds),
        F.sha2(_serialize_spans(rule_spans), 256).alias("base_sha256"),
        _serialize_spans(spans).alias("spans"),
    ]


def _serialize_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
    )
