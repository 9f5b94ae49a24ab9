"""Tests for labels and features, using hand-computed cases and invariant checks."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import count

from pyspark.sql import functions as F

from matricula.codes import INDICATORS, LABELS
from matricula.plans import freshness, schools
from matricula.plans.demographics import demographic_indicators
from matricula.plans.labels import first_term_labels
from matricula.plans.school_means import SchoolHistory
from matricula.plans.training import build_training_rows
from matricula.sources import Extracts
from matricula.sources.schemas import SOURCE_KEYS
from tests.building import beginner, make_extract, extracts, final_grade
from tests.comparing import assert_same_rows


def build_history(spark, intakes, nations, clusters):
    """Build a SchoolHistory from ``(school, period, size, GPA)``; GPA ``"none"`` omits the grade row."""
    person_ids = count()
    students = [
        (next(person_ids), s, p, gpa)
        for s, p, size, gpa in intakes
        for _ in range(size)
    ]
    tables = {
        "student_profile_pu": [
            beginner(person, period) for person, _, period, _ in students
        ],
        "previous_education": [
            (n, school, "H", None, "3.5") for n, school, *_ in students
        ],
        "frz_gpa_by_term": [
            final_grade(n, p, gpa) for n, _, p, gpa in students if gpa != "none"
        ],
        "institution": nations,
        "high_school_clusters": clusters,
        "academic_calendar": [(f"{year}10", None, None) for year in range(2010, 2015)],
    }
    return SchoolHistory.of(Extracts(spark, **extracts(spark, tables)))


def get_period_features(history, period, more_than=25):
    df = history.features(more_than).filter(F.col("profile_academic_period") == period)
    return df.drop("person_uid", "profile_academic_period")


def test_labels_at_thresholds_and_for_null_gpa(spark):
    gpas = ["2.00", "2.25", "3.00", "4.00", None]
    profile = make_extract(
        spark, "student_profile_pu", [beginner(n, "201010") for n in range(5)]
    )
    grades = [final_grade(n, "201010", gpa) for n, gpa in enumerate(gpas)]
    labels = first_term_labels(profile, make_extract(spark, "frz_gpa_by_term", grades))
    expected = [
        (0, 1, 1, 1, 1, 1, 1, 1, 1, 1),
        (1, 0, 0, 1, 1, 1, 1, 1, 1, 1),
        (2, 0, 0, 0, 0, 0, 1, 1, 1, 1),
        (3, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        (4, None, 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(labels.select("person_uid", *LABELS), expected)


def test_label_join_fans_out_on_duplicates_and_drops_null_keys(spark):
    profile = [beginner(1, "201010"), beginner(1, "201010"), beginner(None, "201010")]
    profile.append(beginner(2, "201010", campus="NTH"))
    grades = [final_grade(person, "201010", "3") for person in (1, 2, None)]
    grades += [
        final_grade(1, "201010", "2", student_number=None),
        final_grade(1, "201020", "1"),
    ]
    labels = first_term_labels(
        make_extract(spark, "student_profile_pu", profile),
        make_extract(spark, "frz_gpa_by_term", grades),
    )
    assert_same_rows(
        labels.select("person_uid", "pk1"), [(1, "0042201010"), (1, None)] * 2
    )


def test_latest_school_latest_valid_school_and_core_gpa(spark):
    attended = {
        1: [("A", "2010-06-01"), ("B", None)],
        2: [("A", None), ("B", None)],
        3: [("A", "2009-06-01"), ("UNKHSC", "2010-06-01")],
        4: [("A", "2010-06-01"), (None, "2010-06-01")],
    }
    rows = [
        (n, school, "H", day, "3")
        for n, pairs in attended.items()
        for school, day in pairs
    ]
    education = make_extract(
        spark, "previous_education", [*rows, (1, "C", "C", "2020-01-01", "3")]
    )
    latest_df = schools.latest_school(education).select("person_uid", "institution")
    assert_same_rows(latest_df, [(1, "A"), (2, "B"), (3, "UNKHSC"), (4, None)])
    latest_valid_df = schools.get_latest_valid_school(education).select(
        "person_uid", "institution"
    )
    assert_same_rows(latest_valid_df, [(1, "B"), (2, "B"), (3, "A"), (4, "A")])

    grades = [
        (1, "A", "CORE", "9.5"),
        (1, "A", "CORE", "10.25"),
        (1, "A", "MATH", "11"),
    ]
    grades += [(1, "B", "CORE", "12"), (2, "B", "CORE", "N/A"), (4, None, "CORE", "3")]
    core_gpa_df = schools.core_gpa(
        education, make_extract(spark, "secondary_school_subject", grades)
    )
    assert_same_rows(core_gpa_df, [(1, Decimal("10.25")), (2, None)])


def test_indicators_count_distinct_records(spark):
    records = [
        (1, "Y", "M", "B"),
        (1, "Y", "M", "B"),
        (1, "Y", "M", "C"),
        (2, "N", None, "Z"),
    ]
    records += [(3, "Y", "F", "Q"), (4, "y", "F ", ""), (None, "Y", "M", "B")]
    result = demographic_indicators(
        make_extract(spark, "person_detail_pu", records)
    ).collect()
    assert {
        row.person_uid: {c: row[c] for c in INDICATORS if row[c] != 0} for row in result
    } == {
        1: {"citizenship_ind_y": 2, "gender_m": 2, "race_white": 1, "race_black": 1},
        2: {"citizenship_ind_n": 1, "race_unk": 1},
        3: {"citizenship_ind_y": 1, "gender_f": 1},
        4: {},
    }


def test_small_schools_fall_back_to_cluster_then_nation(spark):
    intakes = [
        ("A", "201010", 26, "3"),
        ("B", "201010", 25, "2"),
        ("C", "201010", 9, "4"),
    ]
    intakes += [(school, "201110", 1, "1") for school in "ABCD"] + [
        ("A", "201120", 1, "1")
    ]
    nations = [(school, "X") for school in "ABC"]
    history = build_history(spark, intakes, nations, [("A", 1), ("B", 1), ("D", 1)])
    expected = [
        ("A", 3.0, 26, 0.5),
        ("B", 128 / 51, None, 3.5 - 128 / 51),
        ("C", 164 / 60, None, 3.5 - 164 / 60),
        ("D", None, None, None),
    ]
    assert_same_rows(get_period_features(history, "201110"), expected)
    with_means = history.features().filter("hs_inst_gpa IS NOT NULL")
    assert (
        with_means.count() == 3
    ), "the first period and one outside the calendar have no mean"


def test_ungraded_intake_uses_stats_lagged_by_one_intake(spark):
    intakes = [
        ("A", "201010", 2, "3"),
        ("A", "201110", 5, "1"),
        ("A", "201310", 1, "none"),
    ]
    history = build_history(spark, intakes, [("A", None)], [])
    assert_same_rows(
        get_period_features(history, "201310", more_than=1), [("A", 3.0, 2, 0.5)]
    )


def test_school_with_enough_students_but_null_gpas_falls_back(spark):
    intakes = [
        ("A", "201010", 3, None),
        ("B", "201010", 1, "2"),
        ("A", "201110", 1, "4"),
    ]
    history = build_history(spark, intakes, [("A", "X"), ("B", "X")], [])
    assert_same_rows(
        get_period_features(history, "201110", more_than=2), [("A", 2.0, None, 1.5)]
    )


def test_cluster_fallback_prefers_latest_stats_then_lowest_cluster_id(spark):
    intakes = [("P", "201010", 2, "1"), ("P", "201110", 1, "1")]
    intakes += [
        ("Q", "201010", 2, "4"),
        ("Q", "201110", 1, "4"),
        ("Q", "201310", 1, "4"),
    ]
    intakes += [("S", "201210", 1, "none"), ("S", "201410", 1, "none")]
    history = build_history(
        spark, intakes, [("S", None)], [("P", 2), ("Q", 10), ("S", 2), ("S", 10)]
    )
    lineage_df = (
        history.lineage(more_than=1).filter("group_level <> 'none'").drop("person_uid")
    )
    expected = [
        ("201210", 1.0, "cluster", "2", "201110", 2),
        ("201410", 4.0, "cluster", "10", "201310", 3),
    ]
    assert_same_rows(lineage_df, expected)


def test_duplicate_cluster_rows_increase_school_weight_but_not_student_count(spark):
    intakes = [("A", "201010", 1, "4"), ("B", "201010", 1, "1")]
    intakes += [("B", "201110", 1, "0"), ("C", "201110", 1, "0")]
    nations = [(school, "X") for school in "ABC"]
    history = build_history(
        spark, intakes, nations, [("A", 1), ("A", 1), ("A", None), ("B", 1)]
    )
    lineage_df = history.lineage(more_than=1).filter("group_level <> 'none'")
    lineage_df = lineage_df.select("group_level", "hs_inst_gpa", "number_of_students")
    assert_same_rows(lineage_df, [("cluster", 9 / 3, 2), ("nation", 13 / 4, 2)])


def test_training_rows_are_invariant_to_row_order_and_partitioning(messy):
    shuffled = {
        table: messy.table(table).repartition(3).sortWithinPartitions(F.rand(1))
        for table in SOURCE_KEYS
    }
    expected = build_training_rows(messy).collect()
    assert_same_rows(
        build_training_rows(messy.with_tables(**shuffled)), expected, tolerance=0
    )


def test_messy_extracts_cover_every_fallback_level(messy):
    levels = (
        SchoolHistory.of(messy).lineage().select("group_level").distinct().collect()
    )
    assert {row.group_level for row in levels} == {
        "school",
        "cluster",
        "nation",
        "none",
    }


def test_staleness_by_age_and_by_period(spark):
    build_times = {
        "fresh": "2000-06-01",
        "spring": "2000-05-31 23:59:59",
        "between": "1999-12-25",
    }
    log = [
        ("s", table, "CREATE", "TABLE", timestamp)
        for table, timestamp in build_times.items()
    ]
    log += [("s", "never", "CREATE", "INDEX", "1990-01-01")]
    log += [("s", "spring", "ALTER", "TABLE", "2000-06-03")]
    periods = [
        ("200010", "2000-01-01", "2000-05-31"),
        ("200020", "2000-06-01", "2000-10-31"),
    ]
    builds = freshness.get_latest_builds(make_extract(spark, "build_log", log))
    calendar = make_extract(spark, "academic_calendar", periods)

    by_age = freshness.flag_stale_by_age(builds, date(2000, 6, 3), wait_days=2)
    assert_same_rows(
        by_age.select("table_name", "age_days", "is_stale"),
        [
            ("fresh", 2, False),
            ("spring", 3, True),
            ("between", 161, True),
            ("never", None, False),
        ],
    )
    by_period = freshness.flag_stale_by_period(builds, calendar, date(2000, 6, 3))
    assert_same_rows(by_period.filter("is_stale").select("table_name"), [("spring",)])
    assert (
        freshness.flag_stale_by_period(builds, calendar, date(2001, 1, 1))
        .filter("is_stale")
        .isEmpty()
    )
