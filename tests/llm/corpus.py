"""Small synthetic corpora, including the edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.sources.scratch import create_literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CLASHING_NAMES = (
    """row key whole size count value spans group vector lines position fingerprint
rank random stratum copies item shingle origin kept distance place ids start end range digest
words doc hashes counts a.b""".split()
)

_SYLLABLES = "ka lo mi ren tu sa vor el in ost é ß".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic multiline text with exactly ``n_words`` words."""
    rng = random.Random(seed)
    parts = []
    starts_sentence = True
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty, blank and long texts, and duplicate rows and IDs."""
    duplicate_row = (9006, generate_text(9006, 60), "en", "web")
    return [
        (9000, None, "en", "web"),
        (9001, "", None, "web"),
        (9002, " \t\r\n\x0b\x0c\n", "en", None),
        (9003, "Single", None, None),
        (9004, "ÄÖ İ 𝒳😀 no break\x1c \x00 Ends\r\n", "de", "wéb"),
        (9005, generate_text(9005, 20_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (9007, generate_text(9007, 50), "en", "web"),
        (9007, generate_text(9008, 70), "en", "web"),
        (None, generate_text(9009, 40), "en", "web"),
        (None, generate_text(9010, 45), "en", "books"),
        (-(2**63), generate_text(9011, 30), "en", "web"),
        (None, None, None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition documents DataFrame; lang and source default to "en" and "web"."""
    full_rows = [(*row, "en", "web") if len(row) == 2 else row for row in rows]
    return create_literal_table(spark, full_rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_shingles(words: Sequence[str], width: int) -> list[str]:
    """Return all shingles of ``width`` words, or the whole sequence if it is shorter."""
    n_shingles = max(len(words) - width + 1, 1) if words else 0
    return [" ".join(words[i : i + width]) for i in range(n_shingles)]


def has_python_stage(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow|ExistingRDD", plan))
