"""Test the containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import random

import pytest
import regex

from matricula.llm.decontamination import decontaminate, find_contamination
from matricula.sources.scratch import create_literal_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    make_shingles,
    with_clashing_columns,
)


def benchmark(spark, items):
    return with_clashing_columns(
        create_literal_table(spark, items, "item_id long, text string")
    )


def brute_force_overlaps(rows, items):
    def build_shingle_sets(records):
        distinct_records = {(row[0], row[1] or "") for row in records}
        tokenize = regex.compile(r"[\p{L}\p{N}\p{M}]+").findall
        return [
            (key, set(make_shingles(tokenize(text.lower()), 5)))
            for key, text in distinct_records
        ]

    benchmark_shingles = build_shingle_sets(items)
    return [
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in build_shingle_sets(rows)
        for item_id, item in benchmark_shingles
        if item and 5 * len(item & doc) >= 4 * len(item)
    ]


def test_containment_threshold_is_80_percent_inclusive(spark):
    item_words = [f"w{n}" for n in range(14)]
    rows = [
        (n, f"{generate_text(n, 5_000)} {', '.join(item_words[:n]).upper()}!")
        for n in (11, 12, 14)
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, " ".join(item_words))])
    )
    assert_same_rows(result, [(12, 1, 10, 8, 0.8), (14, 1, 10, 10, 1.0)])


@pytest.mark.parametrize("max_broadcast_values", [0, 10_000])
def test_corrupted_items_and_edge_cases_match_brute_force(
    spark, settings, max_broadcast_values
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    items = [
        (n, generate_text(100 + n, rng.choice([6, 15, 40, 90, 300]))) for n in range(30)
    ]
    rows = make_edge_case_rows()
    for n in range(200):
        item_words = rng.choice(items)[1].split()
        corrupted_text = " ".join(
            "x" if rng.random() < 0.04 else word for word in item_words
        )
        rows.append(
            (n, f"{generate_text(n, rng.choice([0, 30, 900]))} {corrupted_text}")
        )
    items += [
        items[0],
        (None, items[1][1]),
        (2, generate_text(9009, 30)),
        (40, None),
        (41, ""),
    ]
    items += [
        (42, "single"),
        (43, generate_text(9006, 60)),
        (44, generate_text(9005, 20_000)),
    ]
    items += [(45, generate_text(9007, 9))]

    docs = with_clashing_columns(documents(spark, rows))
    result = find_contamination(
        docs, benchmark(spark, items), max_broadcast_values=max_broadcast_values
    )
    expected = brute_force_overlaps(rows, items)
    assert 80 < len(expected) < 190
    assert_same_rows(result, expected)


@pytest.mark.parametrize("max_keys", [0, 100])
def test_decontaminate_filters_rows_by_text_not_id(
    spark, settings, monkeypatch, max_keys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("matricula.llm.text.MAX_BROADCAST_KEYS", max_keys)
    rows = make_edge_case_rows()
    leaked_texts = [generate_text(9007, 50), generate_text(9009, 40)]
    docs = with_clashing_columns(documents(spark, rows))
    clean_docs = decontaminate(docs, benchmark(spark, list(enumerate(leaked_texts))))
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select(docs.columns[:4]),
        [row for row in rows if row[1] not in leaked_texts],
    )


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, rows)).collect() == []
    )
    assert decontaminate(documents(spark, rows), benchmark(spark, [])).count() == 1
