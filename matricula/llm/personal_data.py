"""Detect personal data (PII) using validated regex matches and a tagger for formats they miss."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from matricula.llm.span_tagger import SpanTagger
from matricula.llm.tasks import map_batches
from matricula.llm.text import doc_id, text_or_empty

Span = tuple[str, int, int]

_RESULT_SCHEMA = "doc_id long, spans array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": "bool"}
)


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ipv4_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: str) -> bool:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_extract_digits(match))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


# Pattern and validator for each PII type. The lookbehinds do not change the matches: they avoid
# quadratic-time retries inside a character run that has already failed to match from its start.
RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda m: 9 <= len(_extract_digits(m)) <= 15,
    ),
}


def find_personal_data(docs_df: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start offset, then rule order.

    Each rule's leftmost non-overlapping matches that pass validation are always reported, with
    ``by_rule`` set. The tagger decodes every line of every text and adds any spans not contained
    in a rule match. No shuffle is required.

    Rows are scanned independently and in full, so null IDs and duplicates are preserved. Null or
    empty text has no spans. Other columns are ignored, and empty input produces an empty result.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            candidate_mask = pc.match_substring_regex(
                batch["text"], "[0-9@]"
            ).to_pylist()
            spans = [
                _merge_spans(
                    find_rule_spans(text) if is_candidate else [], tagger_spans
                )
                for text, is_candidate, tagger_spans in zip(
                    texts, candidate_mask, tagger.tag(texts)
                )
            ]
            spans_array = pa.array(spans, pa.list_(_SPAN_TYPE))
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans_array})

    return map_batches(
        docs_df.select(doc_id(), text_or_empty().alias("text")),
        scan_batches,
        _RESULT_SCHEMA,
    )


def find_rule_spans(text: str) -> list[Span]:
    """Return the rule matches that pass validation, sorted by start offset, then rule order."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _merge_spans(
    rule_spans: Sequence[Span], tagger_spans: Sequence[Span]
) -> list[tuple]:
    starts = [start for _, start, _ in rule_spans]
    max_ends = list(accumulate((end for *_, end in rule_spans), max, initial=0))
    extra_spans = [
        span
        for span in tagger_spans
        if span[2] > max_ends[bisect_right(starts, span[1])]
    ]
    merged_spans = [(*span, True) for span in rule_spans] + [
        (*span, False) for span in extra_spans
    ]
    return sorted(
        merged_spans, key=lambda span: (span[1], [*RULES, span[0]].index(span[0]))
    )
