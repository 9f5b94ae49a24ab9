"""Tests for substring deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

import random

import pytest

from matricula.llm.substring_dedup import compact_paths, drop_repeated_passages
from matricula.llm.word_edges import EdgeSearch
from matricula.sources.scratch import create_literal_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)


def brute_force_dedup(rows, ngram_size):
    def iter_ngrams(doc_id, words):
        for i in range(len(words) - ngram_size + 1):
            yield tuple(words[i : i + ngram_size]), (doc_id is None, doc_id or 0, i)

    docs = [(row[0], split_words(row[1])) for row in rows]
    first_positions = {}
    for ngram, position in (
        occurrence for doc in docs for occurrence in iter_ngrams(*doc)
    ):
        first_positions[ngram] = min(first_positions.get(ngram, position), position)
    for doc_id, words in docs:
        starts = (
            position[2]
            for ngram, position in iter_ngrams(doc_id, words)
            if first_positions[ngram] < position
        )
        removed_indices = {start + n for start in starts for n in range(ngram_size)}
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, deduplicated_text, len(words), len(removed_indices)


def test_removes_later_duplicates_of_twenty_words_but_not_nineteen(spark):
    shared_words = [f"w{n}" for n in range(20)]
    words_by_doc = {
        5: ["a", *shared_words, "b"],
        2: shared_words,
        7: [*shared_words[1:], "c"],
        9: ["ha"] * 25,
    }
    rows = [(doc_id, "\n".join(words)) for doc_id, words in words_by_doc.items()]
    results_by_doc = {
        row.doc_id: row
        for row in drop_repeated_passages(documents(spark, rows)).collect()
    }
    assert [results_by_doc[n].removed for n in (2, 5, 7, 9)] == [
        [],
        [(1, 21)],
        [],
        [(1, 25)],
    ]
    assert (results_by_doc[5].text, results_by_doc[9].text) == ("a b", "ha")


def test_compacted_paths_split_where_an_overlap_starts_or_ends(spark):
    line = "a b c d e f g h i j k l"
    rows = [(1, line), (2, f" x {line}\n"), (3, "e f g h i"), (4, "tick tock " * 500)]
    docs_df = create_literal_table(spark, rows, "doc long, text string").coalesce(1)
    paths_df = compact_paths(EdgeSearch(width=3, buckets=4).repeated_edges(docs_df))
    assert sorted(paths_df.collect()) == [
        (1, 0, 4, [(2, 1)]),
        (1, 4, 3, [(2, 1), (3, -4)]),
        (1, 7, 3, [(2, 1)]),
        (4, 0, 996, [(4, 2)]),
    ]


@pytest.mark.parametrize(
    "search",
    [{}, {"mark_bits": 9}, {"buckets": 20, "fan_out": 3}],
    ids=["usual", "colliding marks", "three hops"],
)
def test_overlapping_passages_and_edge_cases_match_brute_force(spark, search):
    rng = random.Random(1)
    sources = [
        generate_text(seed, 70).split() for seed in (1, 2, 9006, 9007, 9008, 9009)
    ]

    def sample_excerpt():
        return " ".join(rng.choice(sources)[rng.randrange(40) :][: rng.randint(3, 30)])

    rows = [
        (
            n * 150,
            f"{sample_excerpt()} {generate_text(n + 10, 9)} {sample_excerpt()} {sample_excerpt()}",
        )
        for n in range(80)
    ]
    rows += [(n, " ".join(rng.choices("ab", k=90))) for n in range(1, 6)]
    rows += [
        *make_edge_case_rows(),
        (9007, "moved " + generate_text(9008, 70)),
        (7, "la " * 5_000),
    ]
    result_df = drop_repeated_passages(
        with_clashing_columns(documents(spark, rows)), 8, **search
    )
    assert_same_rows(result_df.drop("removed"), brute_force_dedup(rows, 8))


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []
