"""Test boilerplate line removal against a brute-force reference implementation."""

from __future__ import annotations

from collections import defaultdict

from matricula.llm.line_dedup import drop_common_lines
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if not normalize(line)
            or len(doc_ids_by_line[normalize(line)]) < min_documents
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_drops_lines_found_in_at_least_ten_documents(spark):
    rows = [(n, f"Ten\nown {n}\n\nNine\nNine") for n in range(9)] + [(9, " \ttEN\r")]
    expected = [(n, f"own {n}\n\nNine\nNine", 5, 1) for n in range(9)] + [(9, "", 1, 1)]
    assert_same_rows(drop_common_lines(documents(spark, rows)), expected)


def test_normalizes_only_ascii_case_and_whitespace(spark):
    rows = [(1, "É a\nx \nÉ B"), (2, "é a\nx\né b"), (3, "É A")]
    expected = [(1, "x \nÉ B", 3, 1), (2, "é a\nx\né b", 3, 0), (3, "", 1, 1)]
    assert_same_rows(
        drop_common_lines(documents(spark, rows), min_documents=2), expected
    )


def test_keeps_lines_shorter_than_min_length(spark):
    result = drop_common_lines(
        documents(spark, [(1, "}\nlong"), (2, "long\n}")]), 2, min_length=2
    )
    assert_same_rows(result, [(1, "}", 2, 1), (2, "}", 2, 1)])


def test_edge_cases_match_brute_force(spark):
    long_text = "\n".join(
        f"line {n % 3}" if n % 2 else f"own {n}" for n in range(30_000)
    )
    rows = [
        (n, f"Menu\n{generate_text(n % 7, 80)}\nline {n}\nmenu ") for n in range(20)
    ]
    rows += [*make_edge_case_rows(), (50, long_text)]
    result = drop_common_lines(
        with_clashing_columns(documents(spark, rows)), min_documents=2
    )
    assert_same_rows(result, brute_force_line_dedup(rows, 2))


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
