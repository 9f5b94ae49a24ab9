"""Tests for SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from matricula.llm.pivots import PivotTable, find_near_duplicate_pairs
from matricula.llm.simhash import drop_near_duplicates, group_near_duplicates
from matricula.sources.scratch import create_literal_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    make_shingles,
    with_clashing_columns,
    split_words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    shingles = make_shingles(split_words(lower_ascii(text)), 3)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def brute_force_dedup(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(list(components), 2):
        if distance(a, b) <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    docs_with_ids = [
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ]
    result = [
        (
            row[0],
            fingerprint,
            min(
                (
                    doc_id
                    for doc_id, value in docs_with_ids
                    if value in components[fingerprint]
                ),
                default=None,
            ),
        )
        for row, fingerprint in zip(rows, fingerprints)
    ]
    return result, len(set(components.values()))


@pytest.fixture(scope="module")
def rows():
    """Return chains of incrementally edited documents whose endpoints match only transitively."""
    rng, edited_rows = random.Random(1), []
    for n in range(120):
        words = (
            generate_text(n, 300).split()
            if n % 30 == 0
            else list(split_words(edited_rows[-1][1]))
        )
        words[rng.randrange(300)] = f"edit{n}"
        edited_rows.append((500 - n, " ".join(words)))
    return [
        *edited_rows,
        (1, "Two Words"),
        (2, "two\nwords"),
        (None, "two words"),
        *make_edge_case_rows(),
    ]


def test_components_match_brute_force(spark, rows):
    expected, n_components = brute_force_dedup(rows)
    assert n_components < len({row[1] for row in expected}) - 20
    assert_same_rows(
        group_near_duplicates(with_clashing_columns(documents(spark, rows))), expected
    )


def test_keeps_exactly_one_row_per_component(spark, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    expected, n_components = brute_force_dedup(rows)
    doc_ids = [row.doc_id for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == docs_df.columns and len(doc_ids) == n_components
    assert set(doc_ids) == {component for *_, component in expected}


def test_deduplicates_repeated_keys_without_broadcast_join(
    spark, settings, monkeypatch
):
    monkeypatch.setattr("matricula.llm.text.MAX_BROADCAST_KEYS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    duplicates = [(7, generate_text(7, 40), "en", f"source{n % 5}") for n in range(300)]
    rows = [
        *duplicates,
        (8, generate_text(7, 40)),
        (9, generate_text(9, 40)),
        *[(None, None, None, None)] * 50,
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduplicated_df,
        [(7, generate_text(7, 40)), (9, generate_text(9, 40)), (None, None)],
    )


@pytest.mark.parametrize(
    "table", [PivotTable(0), PivotTable(2, tile_rows=4), PivotTable(4, 1)]
)
def test_pivot_search_finds_all_pairs_in_dense_cells(spark, settings, table):
    # Fail instead of falling back when the generated code is too large to compile.
    settings({"spark.sql.codegen.fallback": "false"})
    rng = random.Random(2)
    fingerprints = []
    for n in range(600):
        centre = [0, 2**64 - 1, 0x0123_4567_89AB_CDEF][n % 3]
        flipped_bits = rng.sample(
            range(64) if n % 2 else range(54, 64), rng.randint(0, 4)
        )
        fingerprints.append(
            to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
        )
    result_df = find_near_duplicate_pairs(
        create_literal_table(spark, zip(fingerprints), "fingerprint long"), table
    )
    pairs = combinations(sorted(set(fingerprints)), 2)
    assert_same_rows(
        result_df, [pair for pair in pairs if distance(*pair) <= table.max_distance]
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
