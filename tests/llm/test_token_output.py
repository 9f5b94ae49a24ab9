"""Tests for token file output, using full-text tokenization as the reference."""

from __future__ import annotations

import os
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from matricula.llm.planes import BIT, BYTE
from matricula.llm.queries import load_default_encoding
from matricula.llm.token_files import TokenFile
from matricula.llm.token_output import read_tokens, write_tokens
from matricula.llm.tokenizing import Encoding
from matricula.llm.word_cache import WordCache
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "'s",
    "Σ",
    "́",
    "<|endoftext|>",
    "a",
    "1",
    ".",
]
FRAGMENTS += ["\x01", "J", "\u030c", "S", "'", ",", "<|ENDOFTEXT|>"]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module")
def encoding():
    return load_default_encoding()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path("word_bpe_49k"))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    parts=strategies.lists(
        strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=4)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoding, tokenizer, parts):
    text = "".join(parts)
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    ids, lengths = encoding.encode(pa.array(["skipped", text, ""]).slice(1))
    assert (ids.tolist(), lengths.tolist()) == ([*expected, 1], [len(expected), 1])


def test_word_cache_collisions_do_not_change_token_ids(encoding, tokenizer):
    cache = WordCache(encoding.plain_ids, encoding.id_type, slot_bits=3)
    similar_words = " ".join(
        "a" * n + suffix
        for n in (7, 15, 22, 23, 24)
        for suffix in ("", "\x00", "b", "c")
    )
    for text in [
        similar_words,
        similar_words,
        "",
        *(generate_text(seed % 2, 300) for seed in range(4)),
    ]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert cache.encode([text.encode()])[0].tolist() == expected


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Encoding.load(tokenizer_path("byte_bpe_50k"), 1, by_word=True)


@pytest.mark.parametrize(
    ("name", "end_id", "plane_bits"),
    [("word_bpe_49k", 1, BYTE), ("byte_bpe_50k", 70_000, BIT)],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tmp_path, name, end_id, plane_bits
):
    rows = [
        (n * 37 % 200 - 50, generate_text(n, 150)) for n in range(200)
    ] + make_edge_case_rows()
    custom_encoding = Encoding.load(
        tokenizer_path(name), end_id, by_word=name.startswith("word")
    )
    docs_df = with_clashing_columns(documents(spark, rows))
    manifest_df = write_tokens(
        docs_df, str(tmp_path), custom_encoding, plane_bits, 1_001, range_bytes=50_000
    )
    token_rows = sorted(
        read_tokens(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected_ids = (
        [
            *reference_tokenizer.encode(row[1] or "", add_special_tokens=False).ids,
            end_id,
        ]
        for row in rows
    )
    assert_same_rows(
        [(row.doc_id, row.ids) for row in token_rows],
        zip((row[0] for row in rows), expected_ids),
    )
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in token_rows]
    assert manifest_df.count() > 3 and sort_keys == sorted(sort_keys)
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows[:-1]),
    ]
    for row in token_rows:
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.ids))


def test_token_file_supports_range_reads_and_detects_corruption(
    spark, tmp_path, encoding, tokenizer
):
    text = generate_text(1, 2_000)
    write_tokens(documents(spark, [(1, text)]), str(tmp_path), encoding, block_ids=500)
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    # Corrupt one byte of the first chunk; later chunks are decoded independently.
    content = bytearray(next(tmp_path.glob("*.planes")).read_bytes())
    content[100] ^= 1
    corrupted_file = TokenFile(pa.BufferReader(bytes(content)))
    assert len(content) < 2 * len(ids)
    for start, end in [(500, 1_000), (999, 1_001), (777, len(ids))]:
        assert corrupted_file.read(start, end).tolist() == ids[start:end]
    with pytest.raises(zstandard.ZstdError):
        corrupted_file.read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        TokenFile(pa.BufferReader(bytes(content[:-1])))


def test_empty_input_writes_no_token_files(spark, tmp_path, encoding):
    assert write_tokens(documents(spark, []), str(tmp_path), encoding).collect() == []
    assert read_tokens(spark, str(tmp_path)).collect() == []
