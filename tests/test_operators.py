"""Tests for the generic operators, using hand-computed cases and brute-force references."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from matricula.operators import medians, pivot, prior, records, temporal
from matricula.operators.components import connected_components
from matricula.operators.effects import fit_two_way_effects
from matricula.operators.joins import cross_join_blocks, skew_join
from matricula.sources.scratch import create_literal_table
from tests.comparing import assert_same_rows

INTAKES = [
    ("A", "201010", 1, 2),
    ("A", "201010", 2, 4),
    ("A", "201020", 3, 1),
    ("A", "201020", 4, None),
    ("A", "201110", 5, 3),
    ("A", "201110", 5, 3),
    ("A", "201210", 6, 4),
    ("A", None, 10, 0),
    (None, "201010", 7, 1),
    (None, "201010", 8, 1),
    (None, "201020", 9, 1),
]
INTAKE_SCHEMA = "school string, period string, person int, value int"


def compute_supported_stats(spark):
    df = create_literal_table(spark, INTAKES, INTAKE_SCHEMA)
    return prior.filter_by_support(
        prior.prior_stats(df, ["school"], "period", "person", "value"), 1
    )


def test_skew_join_matches_plain_join_with_mixed_key_types(spark):
    left_df = create_literal_table(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, x string"
    )
    right_df = create_literal_table(
        spark, [(1, "p"), (1, "q"), (None, "r")], "k bigint, y string"
    )
    for how in ("left", "inner"):
        assert_same_rows(
            skew_join(left_df, right_df, ["k"], how),
            left_df.join(right_df, "k", how).collect(),
        )


@pytest.mark.parametrize(("items", "block_rows"), [(0, 5), (3, 5), (40, 5)])
def test_cross_join_blocks_yields_each_pair_once(spark, items, block_rows):
    blocks = cross_join_blocks(
        spark.range(4), spark.range(items).toDF("item"), "items", block_rows
    )
    assert_same_rows(
        blocks.select("id", F.inline("items")), product(range(4), range(items))
    )


def test_max_row_per_key_respects_null_ordering_and_breaks_ties_by_content(spark):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, None, "c"), (2, None, None), (None, 1, "d")]
    df = create_literal_table(spark, rows, "k int, rank int, payload string")
    other_rows = [(2, None, None), (None, 1, "d")]
    assert_same_rows(
        records.get_max_row_per_key(df, ["k"], ["rank"]), [(1, 5, "b"), *other_rows]
    )
    nulls_first_df = records.get_max_row_per_key(
        df, ["k"], ["rank"], nulls_win=["rank"]
    )
    assert_same_rows(nulls_first_df, [(1, None, "c"), *other_rows])


def test_filter_to_group_max_keeps_ties_and_all_null_groups(spark):
    max_rows = [(1, 5), (1, 5), (2, None), (2, None)]
    df = create_literal_table(
        spark, [*max_rows, (1, 4), (1, None), (None, 9)], "k int, rank int"
    )
    assert_same_rows(records.filter_to_group_max(df, ["k"], "rank"), max_rows)


@pytest.mark.parametrize("run_rows", [1, 4, 1000])
def test_row_numbers_are_consecutive_for_any_run_size(spark, run_rows):
    sorted_periods = ["a"] * 9 + ["b"] + ["c"] * 4 + [None] * 5
    df = create_literal_table(
        spark, [*product([1, 2], reversed(sorted_periods))], "k int, period string"
    )
    expected = [
        (k, period, n)
        for k in (1, 2)
        for n, period in enumerate(sorted_periods, start=1)
    ]
    assert_same_rows(
        records.number_rows(df, ["k"], ["period"], "n", run_rows), expected
    )


def test_prior_stats_count_distinct_persons_and_average_over_rows(spark):
    expected = [
        ("A", "201020", 2, 2, 3.0),
        ("A", "201110", 4, 3, 7 / 3),
        ("A", "201210", 5, 5, 2.6),
    ]
    assert_same_rows(compute_supported_stats(spark), expected)


def test_prior_stats_match_brute_force_with_recurring_entities(spark):
    rng = random.Random(2)
    domains = [["A", "B", None], [*"pqrst", None], [*range(12), None], [1, 2, 7, None]]
    rows = [tuple(map(rng.choice, domains)) for _ in range(300)]
    expected = []
    for school, period in {row[:2] for row in rows if None not in row[:2]}:
        prior_rows = [
            row for row in rows if row[0] == school and row[1] and row[1] < period
        ]
        values = [row[3] for row in prior_rows if row[3] is not None]
        persons = {row[2] for row in prior_rows} - {None}
        mean = statistics.fmean(values) if values else None
        expected.append((school, period, len(persons), len(values), mean))
    df = create_literal_table(spark, rows, INTAKE_SCHEMA)
    assert_same_rows(
        prior.prior_stats(df, ["school"], "period", "person", "value"), expected
    )


def test_as_of_join_carries_latest_statistic_forward(spark):
    expected = [
        ("A", "201010", None),
        ("A", "201020", 3.0),
        ("A", "201120", 7 / 3),
        ("A", "201120", 7 / 3),
        ("A", "201310", 2.6),
        ("B", "201310", None),
        ("A", None, None),
        (None, "201310", None),
    ]
    keys_df = create_literal_table(
        spark, [row[:2] for row in expected], "school string, period string"
    )
    history = compute_supported_stats(spark).withColumnRenamed("period", "since")
    result = temporal.as_of_join(keys_df, history, ["school"], "period", "since")
    assert_same_rows(result.select("school", "period", "prior_mean"), expected)


def test_as_of_lookup_does_not_fill_nulls_from_older_rows(spark):
    history = create_literal_table(
        spark, [(1, "a", 9), (1, "b", None)], "k int, since string, value int"
    )
    keys_df = create_literal_table(spark, [(1, "c")], "k int, period string")
    result = temporal.get_values_as_of(keys_df, history, ["k"], "period", "since")
    assert_same_rows(result, [(1, "c", "b", None)])


def test_calendar_period_lookup_handles_gaps_overlaps_and_invalid_ranges(spark):
    def make_date(day):
        return day and date(2020, 1, day)

    ranges = [
        ("a", 1, 5),
        ("a", 1, 5),
        ("b", 5, 7),
        ("c", 9, None),
        ("d", 12, 10),
        (None, 1, 20),
    ]
    calendar = create_literal_table(
        spark,
        [(name, make_date(a), make_date(b)) for name, a, b in ranges],
        "p string, a date, b date",
    )
    cases = [
        (1, "a", 1),
        (5, "b", 2),
        (7, "b", 1),
        *((n, None, 0) for n in (8, 9, 11, None)),
    ]
    expected = [(make_date(day), *rest) for day, *rest in cases]
    dates = create_literal_table(spark, [row[:1] for row in expected], "day date")
    intervals = temporal.build_calendar_intervals(calendar, "p", "a", "b")
    assert_same_rows(
        temporal.with_calendar_period(dates, "day", intervals, "period", "n"), expected
    )


def test_open_ended_periods_do_not_create_extra_intervals(spark):
    boundary = date(2020, 1, 1)
    next_day = date(2020, 1, 2)
    ranges = [
        ("a", date.min, date.max),
        ("b", date.min, boundary),
        ("c", boundary, date.max),
    ]
    calendar = create_literal_table(spark, ranges, "p string, a date, b date")
    intervals = temporal.build_calendar_intervals(calendar, "p", "a", "b")
    expected = [
        (date.min, "b", 2),
        (boundary, "c", 3),
        (next_day, "c", 2),
        (date.max, "c", 2),
    ]
    dates = create_literal_table(spark, [row[:1] for row in expected], "day date")
    assert intervals.count() == 4
    assert_same_rows(
        temporal.with_calendar_period(dates, "day", intervals, "period", "n"), expected
    )


def test_pivot_categories_get_unique_sanitised_column_names(spark):
    values = ["B", "b", "B ", "", "B.D", "`", "1", "_"]
    df = create_literal_table(
        spark, enumerate([*values, None]), "person int, code string"
    )
    categories = pivot.find_categories(df, ["code"])
    assert set(categories["code"]) == set(values)
    pivoted = {
        row.person: row
        for row in pivot.pivot_sums(df, ["person"], categories).collect()
    }
    assert all(
        pivoted[person][categories["code"][value]] == 1
        for person, value in enumerate(values)
    )
    assert [sum(pivoted[person][1:]) for person in range(len(pivoted))] == [1] * len(
        values
    ) + [0]


def test_find_categories_raises_above_pivot_max_values(spark, settings):
    settings({"spark.sql.pivotMaxValues": "3"})
    df = spark.range(4).selectExpr(
        "string(id) a", "string(id % 3) b", "string(-id % 3) c"
    )
    assert [
        len(categories) for categories in pivot.find_categories(df, ["b", "c"]).values()
    ] == [3, 3]
    with pytest.raises(ValueError, match="a holds more than 3 categories"):
        pivot.find_categories(df, ["a", "b"])


def test_medians_from_counts_are_exact(spark):
    rng = random.Random(3)
    groups = {size: rng.choices([1, 2, 4, 9], k=size) for size in range(1, 30)}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    counts = medians.value_counts(
        create_literal_table(spark, rows, "k int, x int"), ["k"], "x"
    )
    expected = [
        (size, float(statistics.median(values))) for size, values in groups.items()
    ]
    assert_same_rows(counts.groupBy("k").agg(medians.median("x")), expected)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [*pairwise(range(300)), *pairwise(rng.sample(range(1000, 1300), 300))]
    edges += [(2999, leaf) for leaf in range(2000, 2200)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)]
    edges += [(5000, 5000), (5001, None), *edges[:50]]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in (edge for edge in edges if None not in edge):
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    edges_df = create_literal_table(spark, edges, "a bigint, b bigint")
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


@pytest.mark.parametrize("penalty", [1, 25])
def test_two_way_effects_match_dense_ridge_solution(spark, penalty):
    rng = random.Random(5)
    rows = [
        (rng.randrange(40), min(rng.randrange(12), 7), rng.uniform(0, 4))
        for _ in range(400)
    ]
    rows += [(40, 8, 4.0), (40, 8, 4.0)]
    design = np.zeros((len(rows), 50))
    for row_index, (a, b, _) in enumerate(rows):
        design[row_index, [a, 41 + b]] = 1
    values = np.array([row[2] for row in rows])
    normal_matrix = design.T @ design + penalty * np.eye(50)
    adjusted = values.mean() + np.linalg.solve(
        normal_matrix, design.T @ (values - values.mean())
    )

    null_rows = [(None, 1, 0.0), (1, None, 0.0), (99, 1, None)]
    df = create_literal_table(
        spark, rows + null_rows, "person int, course int, grade double"
    )
    fitted = fit_two_way_effects(df, "person", "course", "grade", penalty)
    for effects_df, col_index, offset in zip(fitted, (0, 1), (0, 41)):
        level_counts = Counter(row[col_index] for row in rows)
        expected = [
            (level, n, float(adjusted[offset + level]))
            for level, n in level_counts.items()
        ]
        assert_same_rows(effects_df.drop("raw_mean"), expected, tolerance=1e-7)


def test_two_way_effects_raise_when_not_converged(spark):
    df = create_literal_table(
        spark, [(1, 1, 0.0), (1, 2, 4.0), (2, 3, 1.0)], "p int, q int, x double"
    )
    with pytest.raises(ArithmeticError):
        fit_two_way_effects(df, "p", "q", "x", penalty=1, max_passes=1)
