"""Tests for secret scanning against Python regex and entropy reference implementations.

All keys, tokens and passwords in this file are fake test data.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matricula.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
)
from matricula.llm.spans import summarize_spans
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    has_python_stage,
    with_clashing_columns,
)

SECRET_KINDS = ("assign", "access", "hex")
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
HIGH_ENTROPY_KEY = "q7Zr2LxV9mTb4KpW8sYd3NcH"


def reference_secret_spans(text):
    text = text or ""
    spans = [
        (m.start(), 0, m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    for kind_index, pattern, min_length in [
        (1, "AKIA[A-Z0-9]+", 20),
        (2, "[0-9a-f]+", 24),
    ]:
        matches = re.finditer(pattern, text)
        spans += [
            (m.start(), kind_index, m.end()) for m in matches if len(m[0]) >= min_length
        ]
    return [
        (SECRET_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


def detect_secret_values(spark, texts, **scan_options):
    spans_by_doc = dict(
        find_secrets(documents(spark, enumerate(texts)), **scan_options).collect()
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in spans_by_doc[n]]
        for n, text in enumerate(texts)
    ]


def test_rule_spans_match_python_reference_on_fragments_and_edge_cases(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        "abc",
        "abcdef",
        " ",
        "\n",
    ]
    fragments += ["😀", "AKIA", "QW12ER34", "0123456789ab", "é"]
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(fragments, k=80))) for n in range(300)]
    rows += [
        (400, "token=token: abcdef"),
        (401, "a" * 200_000),
        (402, "é token=abcdef\n" * 20_000),
    ]
    rows += make_edge_case_rows()
    secrets_df = find_secrets(with_clashing_columns(documents(spark, rows)))

    def reference_summary(doc_id, text):
        spans = reference_secret_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = Counter(kind for kind, *_ in spans)
        return (
            doc_id,
            *(counts[k] for k in SECRET_KINDS),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    summary_df = secrets_df.select(
        "doc_id", *summarize_spans(F.col("spans"), SECRET_KINDS)
    ).drop("spans")
    assert_same_rows(summary_df, [reference_summary(*row[:2]) for row in rows])
    assert not has_python_stage(summary_df)


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window):
        return -sum(n / 8 * math.log2(n / 8) for n in Counter(window).values())

    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdef"[: 1 + n % 6], k=1 + n)) for n in range(60)]
    max_entropy = max_window_entropy(F.col("text"), F.lit("abcdef"), F.lit(8))
    expected = [
        (n, max((entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=None))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        documents(spark, enumerate(texts)).select("doc_id", max_entropy), expected
    )


@pytest.mark.parametrize(
    "own", CHARACTER_CLASSES, ids=lambda char_class: char_class.name
)
def test_detects_random_strings_of_each_character_class(spark, own):
    rng = random.Random(3)
    keys = ["".join(rng.choices(own.alphabet, k=23)) for _ in range(300)]
    detections = detect_secret_values(spark, [f"né ({key})." for key in keys])
    assert (
        sum(
            [value for _, value in spans] == [key]
            for spans, key in zip(detections, keys)
        )
        >= 291
    )


def test_detects_key_inside_low_entropy_padding(spark):
    padded = "z" * 300 + HIGH_ENTROPY_KEY + "z" * 300
    assert detect_secret_values(spark, [padded, "Ab1" * 100]) == [
        [("entropy_base64", padded)],
        [],
    ]


def test_benign_strings_are_not_flagged(spark):
    benign_texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        "AbstractSingletonProxyFactoryBean",
        "/usr/lib/python3/dist-packages/2024-05/README",
        "Donaudampfschifffahrtsgesellschaft",
        "sha384-" + HIGH_ENTROPY_KEY,
        "EXAMPLE" + HIGH_ENTROPY_KEY,
        "98127340561928374650",
        "Word-" * 20_000,
        generate_text(1, 2_000),
    ]
    assert detect_secret_values(spark, benign_texts) == [[]] * len(benign_texts)
    assert detect_secret_values(spark, benign_texts[1:2], allow_list=[]) == [
        [("entropy_base64", benign_texts[1])]
    ]


def test_rule_matches_bypass_allow_list_and_are_reported_once(spark):
    texts = ["password=changeme", f"secret: {HIGH_ENTROPY_KEY} and {HIGH_ENTROPY_KEY}"]
    assert detect_secret_values(spark, texts) == [
        [("assign", "password=changeme")],
        [
            ("assign", f"secret: {HIGH_ENTROPY_KEY}"),
            ("entropy_base64", HIGH_ENTROPY_KEY),
        ],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
