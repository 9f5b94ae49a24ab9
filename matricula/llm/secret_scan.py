"""Detect credentials in text, using regex rules for known formats and entropy for unknown ones.

The scan is a single projection of built-in functions, with no shuffle and no Python UDFs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import let, prefix_sums
from matricula.llm.spans import find_matches_with_offsets
from matricula.llm.text import doc_id, text_or_empty


@dataclass(frozen=True)
class SecretRule:
    """A known secret format. The capture ``group`` must have at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits, for ``window`` characters to look random."""

    name: str
    alphabet: str
    window: int
    min_entropy: float


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Ordered by alphabet size: a candidate gets the first class that contains all its characters. About
# 99% of window-length random strings reach the threshold, and longer ones do so more often.
CHARACTER_CLASSES = (
    CharacterClass("hex", digits + "abcdef", 20, 2.85),
    CharacterClass("hex", digits + "ABCDEF", 20, 2.85),
    CharacterClass("base36", digits + ascii_lowercase, 20, 3.35),
    CharacterClass("base36", digits + ascii_uppercase, 20, 3.35),
    CharacterClass("base64", digits + ascii_letters + "+/_-", 20, 3.6),
)

# Patterns for harmless high-entropy strings that would otherwise be false positives.
ALLOW_LIST = (
    r"^[0-9_/+-]+$",  # numbers and dates
    r"^(?:[A-Z]?[a-z]{2,}+|[_/+-])++$|^[a-z_/+-]+$|^[A-Z_/+-]+$",  # words and identifiers
    r"^[_/+-]*+(?:(?:[A-Z]?[a-z]++[0-9]?|[A-Z]++[0-9]?|[0-9]++)(?:[_/+-]++|$))++$",  # paths, slugs
    r"(?i)^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # Subresource Integrity hashes
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567",  # documentation placeholders
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, sorted by start offset, then rule order.

    Matches of the ``rules`` are always reported and flagged ``by_rule``. In addition, each long run
    of characters from the ``classes`` is a candidate. It is reported as ``entropy_<class>`` if any
    sliding window reaches its class's Shannon entropy threshold, unless it contains an
    ``allow_list`` match or lies within the preceding rule match.

    Rows are scanned independently and in full, so null ids and duplicate rows are preserved. Null
    or empty texts have no spans, other columns are ignored, and empty input gives an empty result.
    """
    text = text_or_empty()
    all_spans = F.concat(
        *(_find_rule_spans(text, rule, order) for order, rule in enumerate(rules)),
        _find_entropy_spans(text, classes, allow_list, len(rules)),
    )
    spans = F.transform(
        let(F.sort_array(all_spans), _drop_covered_spans),
        lambda span: F.struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "by_rule"))
        ),
    )
    # Emit the spans from a generator so they are evaluated once, however often they are referenced.
    return docs.select(doc_id(), F.explode(F.array(spans)).alias("spans"))


def max_window_entropy(value: Column, alphabet: Column, window: Column) -> Column:
    """Return the maximum Shannon entropy, in bits, of any ``window`` consecutive characters.

    For character counts c in a window of size w, the entropy is log w - sum(c log c) / w. Sliding
    the window changes only the counts of the incoming and outgoing characters, so only two terms
    of the sum need updating. The result is null if the value is shorter than the window.
    """

    def entropy_term(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("terms"), min_sum.alias("least")
        )

    def compute_max_entropy(symbols: Column) -> Column:
        def slide_window(acc: Column, step: Column) -> Column:
            incoming = step["enters"]
            outgoing = step["leaves"]
            counts = acc["counts"]
            added = entropy_term(counts[incoming] + 1) - entropy_term(counts[incoming])
            removed = F.when(
                outgoing >= 0,
                entropy_term(counts[outgoing]) - entropy_term(counts[outgoing] - 1),
            ).otherwise(0)
            term_sum = acc["terms"] + added - removed
            new_counts = F.transform(
                counts,
                lambda n, i: n
                + (i == incoming).cast("int")
                - (i == outgoing).cast("int"),
            )
            min_sum = F.least(acc["least"], F.when(step["is_full"], term_sum))
            return F.when(incoming == outgoing, acc).otherwise(
                build_state(new_counts, term_sum, min_sum)
            )

        steps = F.transform(
            symbols,
            lambda symbol, i: F.struct(
                symbol.alias("enters"),
                F.coalesce(F.get(symbols, i - window), F.lit(-1)).alias("leaves"),
                (i + 1 >= window).alias("is_full"),
            ),
        )
        zeros = F.array_repeat(F.lit(0), F.length(alphabet))
        final_state = F.aggregate(
            steps,
            build_state(zeros, F.lit(0.0), F.lit(None).cast("double")),
            slide_window,
        )
        return (F.log(window) - final_state["least"] / window) / math.log(2)

    return let(
        F.transform(F.split(value, ""), lambda char: F.instr(alphabet, char) - 1),
        compute_max_entropy,
    )


def _build_span(match: Column, order: int, kind: Column, by_rule: bool) -> Column:
    return F.struct(
        match["start"].alias("start"),
        F.lit(order).alias("order"),
        match["end"].alias("end"),
        kind.alias("kind"),
        F.lit(by_rule).alias("by_rule"),
    )


def _find_rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        secret = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(secret) >= rule.min_length

    matches = F.filter(find_matches_with_offsets(text, rule.pattern), is_long_enough)
    return F.transform(
        matches, lambda match: _build_span(match, order, F.lit(rule.kind), True)
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    order: int,
) -> Column:
    if not classes:
        return F.array()

    def evaluate_candidate(match: Column) -> Column:
        value = match["value"]

        def span_if_high_entropy(char_class: Column) -> Column:
            entropy = max_window_entropy(
                value, char_class["alphabet"], char_class["window"]
            )
            is_high_entropy = char_class.isNotNull() & (
                entropy >= char_class["min_entropy"]
            )
            return F.when(
                is_high_entropy, _build_span(match, order, char_class["kind"], False)
            )

        is_allowed = value.rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        return F.when(
            ~is_allowed,
            let(_match_character_class(value, classes), span_if_high_entropy),
        )

    char_pattern = _alphabet_to_regex("".join(c.alphabet for c in classes))
    candidates = find_matches_with_offsets(
        text, f"{char_pattern}{{{min(c.window for c in classes)},}}"
    )
    return F.filter(
        F.transform(candidates, evaluate_candidate), lambda span: span.isNotNull()
    )


def _match_character_class(value: Column, classes: Sequence[CharacterClass]) -> Column:
    def to_struct(char_class: CharacterClass) -> Column:
        return F.struct(
            F.lit(f"entropy_{char_class.name}").alias("kind"),
            F.lit(char_class.alphabet).alias("alphabet"),
            F.lit(char_class.window).alias("window"),
            F.lit(float(char_class.min_entropy)).alias("min_entropy"),
        )

    return F.coalesce(
        *(
            F.when(value.rlike(f"^{_alphabet_to_regex(c.alphabet)}+$"), to_struct(c))
            for c in classes
        )
    )


def _alphabet_to_regex(alphabet: str) -> str:
    """Convert an alphabet to a regex character class of ranges, which Java matches much faster."""
    codes = set(map(ord, alphabet))
    range_starts = sorted(code for code in codes if code - 1 not in codes)
    range_ends = sorted(code for code in codes if code + 1 not in codes)
    return (
        "["
        + "".join(rf"\x{{{a:x}}}-\x{{{b:x}}}" for a, b in zip(range_starts, range_ends))
        + "]"
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop entropy spans contained in the nearest preceding rule span. ``spans`` must be sorted."""
    running_rule_counts = prefix_sums(
        F.transform(spans, lambda span: span["by_rule"].cast("int"))
    )

    def drop_covered(rule_spans: Column) -> Column:
        def null_if_covered(span: Column, rule_count: Column) -> Column:
            last_rule_end = F.coalesce(
                F.get(rule_spans, rule_count - 1)["end"], F.lit(0)
            )
            return F.when(span["by_rule"] | (span["end"] > last_rule_end), span)

        return F.filter(
            F.zip_with(spans, running_rule_counts, null_if_covered),
            lambda s: s.isNotNull(),
        )

    return let(F.filter(spans, lambda span: span["by_rule"]), drop_covered)
