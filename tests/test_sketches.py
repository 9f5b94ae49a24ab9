"""Tests comparing sketch-based estimates with exact results."""

from __future__ import annotations

from decimal import Decimal
from itertools import combinations

import pytest

from matricula.definitions import definition
from matricula.sketches import persons, queries, transcripts
from tests.building import make_extract
from tests.comparing import connect_duckdb


@pytest.fixture(params=["sample_folder", "messy_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_duckdb(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.execute(sql).fetchall()


def test_prior_student_estimates_are_within_five_percent(spark, folder):
    exact_counts = {
        row[:2]: row[2]
        for row in query_duckdb(folder, definition("course_prior_stats"))
    }
    result = queries.approx_prior_student_counts(spark, folder).collect()
    estimates = {row[:2]: row[2] for row in result}
    assert estimates.keys() == exact_counts.keys()
    for offering, count in exact_counts.items():
        assert abs(estimates[offering] - count) <= (
            max(0.05 * count, 2) if count else 0
        )


def test_overlap_estimates_cover_all_pairs_within_five_percent(spark, folder):
    result = queries.approx_source_overlap(spark, folder).collect()
    names = sorted({name for row in result for name in row[:2]})
    assert len(names) == 8 and sorted(row[:2] for row in result) == list(
        combinations(names, 2)
    )
    person_ids = {
        n: set(query_duckdb(folder, f"SELECT person_uid FROM {n}")) - {(None,)}
        for n in names
    }
    for source_a, source_b, count_a, count_b, overlap in result:
        a, b = person_ids[source_a], person_ids[source_b]
        assert (count_a, count_b) == pytest.approx((len(a), len(b)), rel=0.05)
        assert abs(overlap - len(a & b)) <= 0.05 * len(a | b)
        assert 0 <= overlap <= min(count_a, count_b)


def test_overlap_estimates_when_cardinality_far_exceeds_sketch_size(spark):
    tables = {
        "a": spark.range(600_000),
        "b": spark.range(400_000, 900_000),
        "c": spark.range(0),
    }
    result = persons.estimate_person_overlap(
        {name: ids.toDF("person_uid") for name, ids in tables.items()}
    )
    estimates = {row[:2]: row[2:] for row in result.collect()}
    assert estimates["a", "b"] == pytest.approx((600_000, 500_000, 200_000), rel=0.05)
    assert estimates["a", "c"] == (estimates["a", "b"][0], 0, 0)


def test_quantiles_are_group_values_within_one_percent_rank_error(spark, folder):
    groups = query_duckdb(
        folder,
        f"""SELECT institution, subject, list(gpa_value) FROM ({definition("transcript_values")})
            WHERE COLUMNS(* EXCLUDE (person_uid)) IS NOT NULL GROUP BY ALL HAVING count(*) > 25""",
    )
    estimates = {
        row[:2]: row for row in queries.approx_gpa_quantiles(spark, folder).collect()
    }
    assert estimates.keys() == {group[:2] for group in groups}
    for school, subject, values in groups:
        row = estimates[school, subject]
        assert row.value_count == len(values)
        for name, probability in transcripts.QUANTILES.items():
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                probability + 0.01
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                probability - 0.01
            ) * len(values)


def test_quantiles_of_a_large_group_with_distinct_values(spark):
    grades_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "'A' AS institution", "'CORE' AS subject", "string(id * 7919 % 200000) AS gpa"
    )
    row = transcripts.estimate_gpa_quantiles(grades_df).first()
    assert list(map(float, row[3:])) == pytest.approx(
        [20_000, 100_000, 180_000], abs=2_000
    )


def test_quantiles_preserve_full_decimal_precision(spark):
    value = "123456789012.345678"
    grades_df = make_extract(
        spark, "secondary_school_subject", [(1, "A", "CORE", value)] * 26
    )
    assert (
        transcripts.estimate_gpa_quantiles(grades_df).first()[3:]
        == (Decimal(value),) * 3
    )


def test_heavy_hitters_include_all_frequent_schools_and_exclude_infrequent_ones(
    spark, folder
):
    counts_sql = (
        "SELECT institution, count(*) FROM secondary_school_subject GROUP BY ALL"
    )
    exact_counts = {
        school: n
        for school, n in query_duckdb(folder, counts_sql)
        if school is not None
    }
    total = sum(exact_counts.values())
    estimates = {
        row.institution: row
        for row in queries.approx_heavy_schools(spark, folder).collect()
    }
    assert {
        school for school, n in exact_counts.items() if n > 0.005 * total
    } <= estimates.keys()
    for school, row in estimates.items():
        assert exact_counts[school] >= 0.004 * total and row.total_rows == total
        assert abs(row.approx_rows - exact_counts[school]) <= 0.001 * total


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    school_expr = "CASE WHEN id % 3 = 0 THEN 'huge' WHEN id % 195 = 1 THEN 'heavy' "
    school_expr += "WHEN id % 255 = 2 THEN 'light' ELSE string(id) END AS institution"
    result = transcripts.find_heavy_hitter_schools(
        spark.range(0, 600_000, 1, 8).selectExpr(school_expr)
    ).collect()
    estimates = {row.institution: row.approx_rows for row in result}
    assert estimates == pytest.approx({"huge": 200_000, "heavy": 3_077}, abs=600)
