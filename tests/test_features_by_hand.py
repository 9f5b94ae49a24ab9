"""Tests for features and feature audits on a small synthetic college, with hand-computed results.

The 2016 cohort has 26 students from school A with a first-term GPA of 3, and only 25 from school B
with a GPA of 2. The 2017 cohort has one student each from A, B (same cluster), C (same nation only)
and D (missing from the institution table).
"""

from __future__ import annotations

from decimal import Decimal
from math import sqrt

import pytest

from tests.building import beginner, final_grade, make_high_school_row
from tests.comparing import assert_same_rows

# Mean GPA of all 51 students in the 2016 cohort, which is also their cluster and nation mean.
POOLED_MEAN = 128 / 51


@pytest.fixture
def college():
    students = [(n, "201610", "A", "3") for n in range(1, 27)]
    students += [(n, "201610", "B", "2") for n in range(101, 126)]
    students += [
        (201 + n, "201710", *pair) for n, pair in enumerate(zip("ABCD", "4213"))
    ]
    context_row = (201, "1", "u", "201710", "Z", 1, "0.5", "0.5", 0, "r")
    return {
        "student_profile_pu": [beginner(n, period) for n, period, *_ in students],
        "frz_gpa_by_term": [
            final_grade(n, p, gpa, "2018-01-01") for n, p, _, gpa in students
        ],
        "previous_education": [
            make_high_school_row(n, school, "4") for n, _, school, _ in students
        ],
        "institution": [("A", "XA"), ("B", "XA"), ("C", "XA")],
        "high_school_clusters": [("A", 1), ("B", 1)],
        "academic_calendar": [
            (period, None, None) for period in ("201610", "201710", "202510")
        ],
        "secondary_school_subject": [
            (201, "A", "CORE", "4"),
            (202, "B", "CORE", "3"),
            (203, "C", "CORE", "N/A"),
        ],
        "person_detail_pu": [(201, "Y", "M", "B"), (202, "Y", "F", "B")],
        "hs_context_features": [context_row, context_row],
        "aid_features": [(201, "1617", "1")] * 3 + [(202, "1718", "1")],
    }


def test_backtest_reports_each_fallback_level(run_query, college):
    expected = [
        ("201610", "none", 51, 51, POOLED_MEAN, None, None),
        ("201710", "school", 1, 1, 4.0, 3.0, 1.0),
        ("201710", "cluster", 1, 1, 2.0, POOLED_MEAN, POOLED_MEAN - 2),
        ("201710", "nation", 1, 1, 1.0, POOLED_MEAN, POOLED_MEAN - 1),
        ("201710", "none", 1, 1, 3.0, None, None),
    ]
    assert_same_rows(run_query("fallback_level_backtest", college), expected)


def test_higher_support_thresholds_fall_back_to_coarser_levels(run_query, college):
    def rmse(mean_a, mean_b):
        return sqrt(
            ((4 - mean_a) ** 2 + (2 - mean_b) ** 2 + (1 - POOLED_MEAN) ** 2) / 3
        )

    expected = [(threshold, 2, 0, 1, 52, rmse(3, 2)) for threshold in (0, 5, 10)]
    expected += [
        (25, 1, 1, 1, 52, rmse(3, POOLED_MEAN)),
        (50, 0, 2, 1, 52, rmse(POOLED_MEAN, POOLED_MEAN)),
    ]
    expected.append((100, 0, 0, 0, 55, None))
    assert_same_rows(run_query("support_threshold_sweep", college), expected)


def test_prior_mean_excludes_history_from_other_campuses(run_query, college):
    college["student_profile_pu"].append(beginner(201, "202510", "NTH"))
    result = run_query("prior_mean_per_campus", college).filter(
        "person_uid IN (201, 202)"
    )
    expected = [
        ("PWL", 201, "201710", "A", 3.0, 26, 1.0),
        ("PWL", 202, "201710", "B", POOLED_MEAN, None, 4 - POOLED_MEAN),
        ("NTH", 201, "202510", "A", None, None, None),
    ]
    assert_same_rows(result, expected)


def test_join_audit_counts_unmatched_rows_and_fan_out(run_query, college):
    expected = [
        ("personal_details", 55, 53, 0, 55),
        ("hs_inst_gpa", 55, 0, 0, 55),
        ("hs_core_gpa", 55, 52, 0, 55),
        ("hs_context_features", 55, 54, 1, 56),
        ("aid_features", 55, 54, 1, 57),
    ]
    assert_same_rows(run_query("feature_join_audit", college), expected)


def test_coverage_by_period(run_query, college):
    rows = run_query("feature_coverage_by_period", college).collect()
    features = ("gender_m", "hs_inst_gpa", "hs_core_gpa")
    expected = [("201610", feature, 51, 51, None, None, None) for feature in features]
    expected += [
        ("201710", "gender_m", 4, 2, 0.0, 0.5, 1.0),
        ("201710", "hs_inst_gpa", 4, 1, POOLED_MEAN, (3 + 2 * POOLED_MEAN) / 3, 3.0),
        ("201710", "hs_core_gpa", 4, 2, 3.0, 3.5, 4.0),
    ]
    assert len(rows) == 34
    assert_same_rows([row for row in rows if row.feature in features], expected)


def test_correlations_require_two_pairs_and_nonzero_variance(run_query, college):
    rows = run_query("feature_label_correlations", college).collect()
    gpa_col = "first_term_term_gpa"
    probation_col = "probation_ind"
    expected = [
        ("hs_core_gpa", gpa_col, 2, 1.0),
        ("hs_core_gpa", probation_col, 2, -1.0),
    ]
    for target in (gpa_col, probation_col):
        expected.append(("race_white", target, 2, None))
        expected.append(("num_students_for_inst_gpa", target, 1, None))
    assert len(rows) == 34
    assert_same_rows(
        [row for row in rows if row.feature in {entry[0] for entry in expected}],
        expected,
    )


def test_missing_feature_reason_is_first_failed_step(run_query, college):
    college["student_profile_pu"] += [
        beginner(301, "201830"),
        *map(beginner, [302, 303], "qq"),
    ]
    college["previous_education"] += [
        make_high_school_row(302, None),
        make_high_school_row(303, "A"),
    ]
    expected = [
        ("201610", "hs_inst_gpa", "too_little_history", 51),
        ("201610", "hs_core_gpa", "no_core_row", 51),
        ("201710", "hs_inst_gpa", "school_not_listed", 1),
        ("201710", "hs_core_gpa", "no_core_row", 1),
        ("201710", "hs_core_gpa", "no_readable_gpa", 1),
        ("201830", "hs_inst_gpa", "not_a_beginner", 1),
        ("201830", "hs_core_gpa", "no_high_school", 1),
        ("q", "hs_inst_gpa", "no_real_school", 1),
        ("q", "hs_inst_gpa", "period_not_listed", 1),
        ("q", "hs_core_gpa", "school_code_missing", 1),
        ("q", "hs_core_gpa", "no_core_row", 1),
    ]
    assert_same_rows(run_query("missing_feature_reasons", college), expected)


def test_drift_is_total_variation_distance_over_bins(run_query, college):
    college["student_profile_pu"] += [beginner(301, "202510"), beginner(302, "202510")]
    college["previous_education"].append(make_high_school_row(301, "A"))
    college["secondary_school_subject"].append((301, "A", "CORE", "4.24"))
    result = run_query("incoming_feature_drift", college).filter(
        "feature = 'hs_core_gpa'"
    )
    # The bin from 4 to 4.25 contains half of the incoming cohort but only 1 of 55 training rows.
    assert_same_rows(result, [("hs_core_gpa", 55, 2, 53 / 55, 0.5, 1 / 2 - 1 / 55)])


def test_grade_posted_on_snapshot_date_changes_all_later_means(run_query, college):
    college["frz_gpa_by_term"][0] = final_grade(1, "201610", "3", "2022-06-01")
    expected = [("201610", 50, 51, 1, 0), ("201710", 4, 4, 0, 3)]
    assert_same_rows(run_query("training_snapshot_diff", college), expected)


def test_percentile_uses_midrank_for_ties_and_requires_26_peers(run_query, college):
    gpas = ["3"] * 10 + ["4.0"] * 6 + ["87"] * 10
    college["previous_education"][:26] = [
        make_high_school_row(n + 1, "A", gpa) for n, gpa in enumerate(gpas)
    ]
    college["student_profile_pu"].append(beginner(205, "201710"))
    college["previous_education"].append(make_high_school_row(205, "A", "N/A"))
    result = run_query("school_gpa_percentile", college).filter(
        "person_uid IN (1, 201, 202, 205)"
    )
    expected = [
        (1, "201610", "A", Decimal(3), 0, None),
        (201, "201710", "A", Decimal(4), 26, 0.5),
        (202, "201710", "B", Decimal(4), 25, None),
        (205, "201710", "A", None, 26, None),
    ]
    assert_same_rows(result, expected)


def test_course_mean_falls_back_to_faculty_then_global_mean(run_query):
    prior_rows = [(n, "p", "CALC1", None, "3") for n in range(26)]
    prior_rows += [(n, "p", "CALC2", None, "1") for n in range(25)]
    prior_rows += [(n, "p", "ARTS1", None, None) for n in range(1, 27)]
    current_rows = [
        (99, "q", course, None, "0") for course in ("CALC1", "CALC1", "CALC2", "ARTS1")
    ]
    result = run_query(
        "course_fallback_mean", {"course_base": prior_rows + current_rows}
    )
    expected = [(*row[:3], None, None, None) for row in prior_rows]
    expected += [
        (99, "q", "CALC1", "course", 26, 3.0),
        (99, "q", "CALC2", "faculty", 26, 103 / 51),
        (99, "q", "ARTS1", "all", 27, 103 / 51),
    ]
    assert_same_rows(result, expected)


def test_subject_gpas_use_latest_school_only(run_query):
    education = [
        make_high_school_row(1, "A", graduated="2015-06-01"),
        make_high_school_row(1, "B"),
    ]
    transcripts = [
        (1, "A", "MATH", "9.5"),
        (1, "A", "MATH", "10"),
        (1, "A", "CORE", "3,4"),
    ]
    transcripts += [(1, "B", "ENGL", "4"), (2, "A", "math", "4"), (3, "A", "MATH", "4")]
    tables = {"previous_education": [*education, make_high_school_row(2, "A")]}
    result = run_query(
        "subject_gpa_features", tables | {"secondary_school_subject": transcripts}
    )
    assert_same_rows(
        result, [(1, None, None, Decimal(10), None, None, None), (2, *[None] * 6)]
    )


def test_overall_gpa_uses_latest_posting_of_latest_period(run_query):
    overall_gpas = [
        ("b", "4", None),
        ("b", "2", "2020-01-01"),
        ("b", "3", "2020-01-01"),
    ]
    overall_gpas.append(("d", None, None))
    grades = [
        (1, "1", p, gpa, "TERM_END", "GR", "O", posted)
        for p, gpa, posted in overall_gpas
    ]
    tables = {
        "student_profile_pu": [beginner(1, period) for period in "abbcd"],
        "frz_gpa_by_term": [*grades, final_grade(1, "a", "1")],
    }
    expected = [
        (1, "a", None, None),
        (1, "b", "b", 3),
        (1, "c", "b", 3),
        (1, "d", "d", None),
    ]
    assert_same_rows(run_query("gpa_as_of_period", tables), expected)
