"""Test source mixing: per-source targets, guaranteed copies and Pareto sampling."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matricula.llm.mixing import MixConfig, allocate_copies, mix_sources
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)

RECIPE = MixConfig((5, 2, 1), volume=1.5)


def make_sized_rows(sizes_by_source):
    source_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(source_sizes)
    ]


def group_by_source(df):
    rows_by_source = defaultdict(list)
    for row in df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # 1,500 words split 5:2:1:5. "B" is capped immediately, the null source only after redistribution.
    rows = make_sized_rows(
        {"B": [10] * 5, "a": [10] * 30, "é": [10] * 35, None: [10] * 30}
    )
    rows_by_source = group_by_source(allocate_copies(documents(spark, rows), RECIPE))
    targets = {source: group[0].target for source, group in rows_by_source.items()}
    assert targets == pytest.approx({"B": 100, "a": 1600 / 3, "é": 800 / 3, None: 600})
    copies = {
        source: Counter(row.copies for row in group)
        for source, group in rows_by_source.items()
    }
    assert copies == {
        "B": {2: 5},
        "a": {2: 23, 1: 7},
        "é": {1: 27, 0: 8},
        None: {2: 30},
    }


def test_named_weights_exclude_unlisted_sources_and_max_copies_caps_volume(spark):
    docs = documents(
        spark, make_sized_rows({"a": [5, 7], "b": [9], None: [4], "empty": [0]})
    )
    result = allocate_copies(
        docs, MixConfig({"a": 1, None: 2, "empty": 9}, volume=50, max_copies=3)
    )
    assert_same_rows(
        result.select("doc_id", "taken"), [(0, 15), (1, 21), (2, 0), (3, 12), (4, 0)]
    )


def test_sample_is_pareto_ranking_prefix_closest_to_target(spark):
    rng = random.Random(1)
    sizes = [rng.randint(1, 40) for _ in range(5_000)] + [3_000]
    docs = documents(spark, make_sized_rows({"a": sizes}))
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "text"), 12)
    uniform_draws = dict(docs.select("doc_id", (hash_bits + 0.5) / 2.0**52).collect())
    remaining_words = 0.3 * sum(sizes)
    scale = remaining_words / sum(size**2 for size in sizes)

    def pareto_sort_key(doc_id):
        p = min(1, scale * sizes[doc_id])
        u = uniform_draws[doc_id]
        return u / (1 - u) * (1 - p) / p

    expected = set()
    for doc_id in sorted(uniform_draws, key=pareto_sort_key):
        if 2 * remaining_words < sizes[doc_id]:
            break
        expected.add(doc_id)
        remaining_words -= sizes[doc_id]
    result = allocate_copies(docs, MixConfig((1,), volume=0.3, length_power=1, seed=7))
    assert {row.doc_id for row in result.collect() if row.copies} == expected
    assert 5_000 in expected


@pytest.mark.parametrize(("power", "ratio"), [(0, 1), (0.5, 2), (1, 4)])
def test_sampling_probability_scales_with_length(spark, power, ratio):
    docs = documents(spark, make_sized_rows({"a": [2, 8] * 5_000}))
    result = allocate_copies(docs, MixConfig((1,), volume=0.4, length_power=power))
    copies_by_size = dict(result.groupBy("size").sum("copies").collect())
    assert copies_by_size[8] / copies_by_size[2] == pytest.approx(ratio, rel=0.12)


def test_edge_case_mix_is_close_to_targets_regardless_of_partitioning(spark):
    rows = [
        *make_edge_case_rows(),
        *make_sized_rows(
            {"web": range(1, 60), "books": range(100, 140), None: [9] * 30}
        ),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = allocate_copies(docs, RECIPE)
    assert_same_rows(
        result.select("doc_id", "size"), [(r[0], len(split_words(r[1]))) for r in rows]
    )
    assert_same_rows(allocate_copies(docs.repartition(7), RECIPE), result.collect())
    for group in group_by_source(result).values():
        assert all(
            0 <= row.copies <= 2 and row.taken == row.copies * row.size for row in group
        )
        assert abs(sum(row.taken for row in group) - group[0].target) <= max(
            row.size for row in group
        )

    mixed = mix_sources(docs, RECIPE)
    assert mixed.columns == docs.columns
    expected = [
        (row.doc_id, row.source) for row in result.collect() for _ in range(row.copies)
    ]
    assert_same_rows(mixed.select("doc_id", "source"), expected)


def test_empty_input_returns_no_rows(spark):
    assert allocate_copies(documents(spark, []), RECIPE).collect() == []


def test_mix_config_rejects_empty_weights():
    with pytest.raises(ValueError):
        MixConfig(())
