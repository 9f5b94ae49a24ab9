"""Shared helpers for text normalization, word splitting, shingling and filtering rows by key."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import let, sliding
from matricula.sources.scratch import stage

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Broadcast up to this many row keys (about 100 MB) to avoid shuffling the texts.
MAX_BROADCAST_KEYS = 1_000_000


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a compact join key from a row's id and a hash of its text.

    The key is never null, and it distinguishes different texts with duplicate or null ids.
    """
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"))


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Deduplicate and stage fixed-size keys, adding a broadcast hint if their count is small."""
    staged_keys = stage(keys.distinct(), "keys")
    return (
        F.broadcast(staged_keys)
        if staged_keys.count() <= MAX_BROADCAST_KEYS
        else staged_keys
    )


def drop_rows_by_key(
    docs: DataFrame, key: Column, keys_to_drop: DataFrame
) -> DataFrame:
    """Drop the rows of ``docs`` whose ``key`` appears in the single-column ``keys_to_drop``."""
    return _join_on_keys(docs, key, keys_to_drop, "left_anti").select("whole.*")


def select_one_row_per_key(
    docs: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return the row with the smallest hash for each ``key`` in the single-column ``keys_to_keep``.

    Each task partially aggregates its rows first, so any number of rows can share a key.
    """
    min_hash_row = F.min_by("whole", F.xxhash64(F.col("whole").cast("string"))).alias(
        "whole"
    )
    return (
        _join_on_keys(docs, key, keys_to_keep, "left_semi")
        .groupBy("key")
        .agg(min_hash_row)
        .select("whole.*")
    )


def _join_on_keys(docs: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("whole"))
    return keyed_docs.join(materialize_keys(keys.toDF("key")), "key", how)


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses the much faster built-in ``lower``."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def join_words(*parts: Column) -> Column:
    """Join words, or arrays of words, with single spaces."""
    return F.concat_ws(" ", *parts)


def shingles(
    tokens: Column,
    width: int,
    encode: Callable[[Column], Column] = lambda shingle: shingle,
) -> Column:
    """Return all shingles of ``width`` tokens, space-joined and encoded, including duplicates.

    An array shorter than ``width`` yields a single shingle, and an empty array yields none.
    """

    def build_shingles(token_array: Column) -> Column:
        full_shingles = sliding(
            token_array, width, lambda *window: encode(join_words(*window))
        )
        is_short = F.size(token_array).between(1, width - 1)
        return F.when(is_short, F.array(encode(join_words(token_array)))).otherwise(
            full_shingles
        )

    return let(tokens, build_shingles)
