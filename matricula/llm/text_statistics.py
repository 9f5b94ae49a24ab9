"""Text quality statistics that measure how closely a text resembles prose.

Spark evaluates higher-order functions and their arguments in interpreted mode, which is many times
slower than codegen. Per-word lambdas are therefore limited to one operation each, and n-grams are
sorted and deduplicated in separate steps that do support codegen.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import let, total
from matricula.llm.text import WORD_PATTERN, join_words

# An n-gram of this many words counts as repeated if it occurs at least twice in a text.
REPEAT_WIDTH = 5

_RARE_WHITESPACE = "[\t\x0b\x0c\r]"


def text_statistics(
    df: DataFrame, text: Column, *passthrough_cols: Column
) -> DataFrame:
    """Return ``passthrough_cols`` and long-typed statistics for ``text``, which must not be null.

    - ``n_words`` and ``word_chars``: words and the characters in them
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by any occurrence of a repeated n-gram
    - ``n_lines``: non-blank lines
    - ``n_capitals``: uppercase letters
    - ``n_punctuation``: punctuation characters, including symbols
    - ``n_stutters``: words equal to the preceding word
    """
    parts = F.struct(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Most characters belong to none of the counted classes, so strip them in a single pass.
        # Java regexes match an explicit character list faster than a range.
        F.regexp_replace(text, f"[{ascii_lowercase} ]+", "").alias("marks"),
    )
    stats_df = df.select(
        F.struct(*passthrough_cols).alias("carried"),
        F.inline(F.array(let(parts, _compute_counts_and_ngrams))),
    )
    return _with_repeated_words(stats_df).select(
        "carried.*", "counts.*", "n_repeat_words"
    )


def _compute_counts_and_ngrams(parts: Column) -> Column:
    lines = parts["lines"]
    special_chars = parts["marks"]

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(special_chars, F.lit(pattern))

    def compute_stats(words: Column) -> Column:
        hashes = words["hashes"]
        adjacent_xors = F.zip_with(
            hashes, _shift_right(hashes, 1), lambda a, b: a.bitwiseXOR(b)
        )
        metrics = {
            "n_words": F.size(hashes),
            "word_chars": words["n_chars"],
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_punctuation": count_matches(r"[\p{P}\p{S}]"),
            "n_stutters": F.size(hashes) + 1 - F.size(F.array_remove(adjacent_xors, 0)),
        }
        counts = F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )
        return F.struct(counts.alias("counts"), _hash_ngrams(hashes, 1).alias("runs"))

    flat = F.when(
        special_chars.rlike(_RARE_WHITESPACE),
        F.regexp_replace(join_words(lines), _RARE_WHITESPACE, " "),
    ).otherwise(join_words(lines))
    return let(let(flat, _hash_words), compute_stats)


def _hash_words(flat: Column) -> Column:
    """Return each word's hash and the total number of word characters.

    ``flat`` must contain no whitespace other than spaces, so it can be split without a regex.
    """
    tokens = F.array_remove(F.split(flat, " "), "")
    return F.struct(
        F.transform(tokens, lambda word: F.xxhash64(word)).alias("hashes"),
        F.length(F.replace(flat, F.lit(" "))).alias("n_chars"),
    )


def _shift_right(items: Column, offset: int) -> Column:
    return (
        F.array_prepend(_shift_right(items, offset - 1), F.lit(None))
        if offset
        else items
    )


def _hash_ngrams(ngram_hashes: Column, width: int) -> Column:
    """Extend the ``width``-gram hashes ending at each position to ``REPEAT_WIDTH``-gram hashes.

    The first and last ``REPEAT_WIDTH - 1`` hashes are of partial n-grams that extend past the text.
    """
    if width == REPEAT_WIDTH:
        return ngram_hashes
    extra_width = min(width, REPEAT_WIDTH - width)

    def extend_ngrams(hashes: Column) -> Column:
        return F.zip_with(
            _shift_right(hashes, extra_width), hashes, lambda a, b: F.xxhash64(a, b)
        )

    return _hash_ngrams(let(ngram_hashes, extend_ngrams), width + extra_width)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of words covered by repeated n-grams.

    Most texts have no repeated n-grams, so a single hash set check lets them skip the sort.
    N-grams are compared by 64-bit hash. For texts of 100,000 words, fewer than one in a billion
    contains a collision.
    """
    n_ngrams = F.greatest(F.size("runs") - 2 * (REPEAT_WIDTH - 1), F.lit(0))
    has_duplicates = F.size(F.array_distinct("phrases")) < F.size("phrases")
    indexed_ngrams = F.arrays_zip(
        "phrases", F.sequence(F.lit(1), F.size("phrases")).alias("at")
    )
    ngrams = F.col("ordered.phrases")
    positions = F.col("ordered.at")
    steps = {
        "phrases": F.slice("runs", REPEAT_WIDTH, n_ngrams),
        "ordered": F.when(has_duplicates, F.sort_array(indexed_ngrams)),
        "neighbours": F.arrays_zip(
            ngrams.alias("phrase"),
            positions.alias("at"),
            F.slice(ngrams, 2, F.size("ordered")).alias("next_phrase"),
            F.slice(positions, 2, F.size("ordered")).alias("next_at"),
        ),
        "twins": F.filter(
            "neighbours", lambda pair: pair["phrase"] == pair["next_phrase"]
        ),
        "starts": F.sort_array(F.array_union("twins.at", "twins.next_at")),
        "n_repeat_words": F.coalesce(_count_covered_words(F.col("starts")), F.lit(0)),
    }
    for name, value in steps.items():
        # Use a generator, since Catalyst would inline a plain column wherever it is referenced.
        df = df.select("*", F.inline(F.array(F.struct(value.alias(name)))))
    return df


def _count_covered_words(starts: Column) -> Column:
    def count_until_next_start(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WIDTH))

    return total(F.transform(starts, count_until_next_start))
