"""Test the pipeline on a corpus that exercises every stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from matricula.llm.token_output import read_tokens
from matricula.sources.scratch import create_literal_table, stage
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

BENCHMARK_TEXT = generate_text(777, 40)


@pytest.fixture
def tables(spark, tmp_path):
    benchmark = create_literal_table(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage(spark, tables):
    clean_rows = [(n, generate_text(n, 100), "en", "ab"[n % 2]) for n in range(120)]
    rejected_rows = [
        (200, "Too short.", "en", "a"),
        # Deliberately corrupted text.
        (201, generate_text(201, 100).replace(" ", "### "), "en", "a"),
        (202, generate_text(4, 100).replace(" ", "  "), "en", "a"),
        (
            203,
            f"{generate_text(203, 50)} {BENCHMARK_TEXT} {generate_text(204, 50)}",
            "en",
            "a",
        ),
        (204, None, None, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [*clean_rows, clean_rows[0], *rejected_rows])
    )
    docs.write.parquet(f"{tables}/documents.parquet")

    output_rows = corpus_pipeline.run(spark, tables, f"{tables}/tokens").collect()
    copies = Counter(row.doc_id for row in output_rows)
    # Of 18,000 words, source "a" is capped at 2 x 6,000 and "b" supplies the remaining 6,000.
    assert copies == {n: 2 - n % 2 for n in range(120)}
    assert read_tokens(spark, f"{tables}/tokens").count() == 180


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, tables, name, apply, rows):
    docs = stage(with_clashing_columns(documents(spark, rows)), "input")
    result = apply(spark, docs, tables)
    actual = result.collect()
    if name != "token_output":
        assert result.columns == docs.columns and set(actual) <= set(docs.collect())
    if name == "source_mixing" and rows:
        assert 0 < len(actual) <= 2 * len(rows)
    else:
        expected_count = {"quality_rules": 8, "near_dedup": 10}.get(name, len(rows))
        assert len(actual) == (expected_count if rows else 0)
