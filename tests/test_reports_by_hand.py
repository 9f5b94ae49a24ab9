"""Edge-case tests for each report, using small synthetic inputs and hand-computed results."""

from __future__ import annotations

from tests.building import beginner, final_grade, make_high_school_row
from tests.comparing import assert_same_rows

PROFILE = "student_profile_pu"
GRADES = "frz_gpa_by_term"
EDUCATION = "previous_education"


def test_cohort_funnel_drops_one_student_per_filter(run_query):
    profile = [
        (1, "201610", "GR", "Y", "PWL", "B"),
        (2, "201610", "UG", "N", "PWL", "B"),
    ]
    profile += [beginner(3, "201610", "NTH"), (4, "201610", "UG", "Y", "PWL", "T")]
    profile += [
        beginner(5, "201610"),
        *[beginner(6, "201610")] * 2,
        beginner(None, "201610"),
    ]
    profile += [beginner(6, "201630"), beginner(7, None)]
    tables = {
        PROFILE: profile,
        GRADES: [final_grade(4, "201610", None), final_grade(5, "201620", "3")],
        EDUCATION: [
            make_high_school_row(4, "A"),
            make_high_school_row(5, "UNKHS1"),
            make_high_school_row(6, "A"),
        ],
    }
    expected = [("201610", 6, 5, 4, 3, 1, 2, 1), ("201630", 1, 1, 1, 1, 0, 0, 0)]
    assert_same_rows(run_query("cohort_funnel", tables), expected)


def test_retention_counts_each_subsequent_year_independently(run_query):
    profile = [beginner(n, "201610") for n in (1, 1, 2, 3)] + [beginner(4, "2016")]
    profile += [
        (n, p, "GR", "N", "NTH", "T") for n, p in [(1, "201810"), (2, "201710")]
    ]
    profile += [
        (2, "201910", "UG", "N", "PWL", "B"),
        (3, "201720", "UG", "N", "PWL", "B"),
    ]
    gpas = [(1, "2"), (1, "4"), (2, "2.000001"), (2, None), (3, None)]
    grades = [final_grade(n, "201610", gpa) for n, gpa in gpas] + [
        final_grade(4, "2016", "3")
    ]
    result = run_query(
        "retention_by_first_term_standing", {PROFILE: profile, GRADES: grades}
    )
    standings = [
        ("probation", 1, 0, 1, 0),
        ("good", 1, 1, 0, 1),
        ("unknown", 1, 0, 0, 0),
    ]
    assert_same_rows(result, [("201610", *row) for row in standings])


def test_label_rates_at_thresholds_and_for_null_gpa(run_query):
    grades = [final_grade(1, "p", gpa) for gpa in ("2", "2.25", "4", None)]
    result = run_query(
        "label_rates_by_period", {PROFILE: [beginner(1, "p")], GRADES: grades}
    )
    expected = [("p", "probation_ind", 3, 1, 1 / 3), ("p", "gpa_225_ind", 4, 1, 0.25)]
    expected += [
        ("p", f"gpa_{threshold}_ind", 4, 2, 0.5)
        for threshold in (25, 275, 3, 325, 35, 375, 4)
    ]
    assert_same_rows(result, expected)


def test_demographic_groups_require_at_least_26_persons(run_query):
    # All 26 persons have two citizenship values and a null ethnicity, but only 25 share a gender.
    details = [(n, flag, "M" if n else "F", None) for n in range(26) for flag in "YN"]
    grades = [final_grade(n, "p", "3") for n in range(26)]
    grades += [final_grade(1, "p", "2"), final_grade(2, "p", None)]
    profile = [beginner(n, "p") for n in range(26)]
    tables = {PROFILE: profile, GRADES: grades, "person_detail_pu": details}
    expected = [
        (citizenship, "(all)", ethnicity, 26, 27, 80 / 27, 1 / 27)
        for citizenship in ("(all)", "(several)")
        for ethnicity in ("(all)", "(none)")
    ]
    assert_same_rows(run_query("outcomes_by_demographics", tables), expected)


def test_core_gpa_bands_include_lower_bounds_and_top_band_includes_five(run_query):
    core_gpas = ["N/A", "2.499999", "2.5", "3", "3.5", "4", "5", "5.000001"]
    gpas = [*((n, "3") for n in range(8)), (5, "2"), (6, "0"), (6, None)]
    tables = {
        PROFILE: [beginner(n, "201610") for n in range(8)],
        GRADES: [final_grade(n, "201610", gpa) for n, gpa in gpas],
        EDUCATION: [make_high_school_row(n, "A") for n in range(8)],
        "secondary_school_subject": [
            (n, "A", "CORE", gpa) for n, gpa in enumerate(core_gpas)
        ],
    }
    single_row_bands = [
        "missing",
        "below_2.5",
        "2.5_to_3",
        "3_to_3.5",
        "3.5_to_4",
        "other_scale",
    ]
    expected = [("2016", band, 1, 3.0, 3.0, 0.0) for band in single_row_bands]
    expected.append(("2016", "4_to_5", 4, 2.0, 2.5, 0.5))
    assert_same_rows(run_query("core_gpa_band_outcomes", tables), expected)


def test_census_vs_term_end_compares_latest_postings(run_query):
    def census_grade(person, gpa, posted_at=None):
        return person, "1", "p", gpa, "CENSUS", "UG", "I", posted_at

    grades = [census_grade(1, "2"), final_grade(1, "p", "1")]
    grades += [
        census_grade(2, "4"),
        census_grade(2, "2", "2020-01-01"),
        final_grade(2, "p", "2.5"),
    ]
    grades += [census_grade(3, "1"), census_grade(3, "3.5"), final_grade(3, "p", "2")]
    grades += [
        final_grade(3, "p", None, "2021-01-01"),
        census_grade(4, None),
        final_grade(4, "p", "1"),
    ]
    assert_same_rows(
        run_query("census_vs_term_end", {GRADES: grades}), [("p", 3, 1.0, 1, 1, 1)]
    )


def test_feeder_school_outside_top_ten_is_excluded_but_counted_in_share_denominator(
    run_query,
):
    students = [("p", "K"), ("q", "K"), *(("q", school) for school in "ABCDEFGHIJK")]
    tables = {
        PROFILE: [beginner(n, period) for n, (period, _) in enumerate(students)],
        EDUCATION: [
            make_high_school_row(n, school) for n, (_, school) in enumerate(students)
        ],
    }
    expected = [("p", "K", 1, 1, 1.0, 0), ("q", "K", 1, 2, 2 / 12, 1)]
    expected += [
        ("q", school, n, 1, 1 / 12, 0) for n, school in enumerate("ABCDEFGHI", start=2)
    ]
    assert_same_rows(run_query("top_feeder_schools", tables), expected)


def test_grade_gap_requires_at_least_26_students_on_standard_scale(run_query):
    education = [make_high_school_row(n, "A", "5" if n % 2 else "0") for n in range(26)]
    education += [
        make_high_school_row(n, "B", "3" if n > 26 else "5.01") for n in range(26, 52)
    ]
    grades = [final_grade(n, "p", "2") for n in range(52)]
    grades += [final_grade(0, "p", "4"), final_grade(0, "p", None)]
    tables = {
        PROFILE: [beginner(n, "p") for n in range(52)],
        GRADES: grades,
        EDUCATION: education,
    }
    assert_same_rows(
        run_query("school_grade_gap", tables), [("A", 26, 2.5, 53 / 26, 12 / 26)]
    )


def test_in_scale_share_excludes_mistyped_grades_but_includes_low_valid_grades(
    run_query,
):
    school_grades = {
        "typos": ["345"] * 9 + ["3.45", "N/A"],
        "tens": ["4.8", "7", "10"],
        "even": ["5", "10.01"],
        "mostly": ["3", "4", "87", "-1"],
        "none": ["101"],
        "UNKHSC": ["3"],
    }
    rows = [
        (1, school, "MATH", grade)
        for school, grades in school_grades.items()
        for grade in grades
    ]
    expected = [("typos", 10, 4, 0.1), ("tens", 3, 10, 1.0), ("even", 2, 100, 1.0)]
    expected += [("mostly", 4, 4, 0.5), ("none", 1, None, 0.0)]
    result = run_query("school_marking_scales", {"secondary_school_subject": rows})
    assert_same_rows(result, expected)


def test_cluster_variance_within_and_between_schools(run_query):
    students = [("A", "1"), ("A", "3"), ("B", "4"), ("B", None), ("C", "2"), ("D", "2")]
    tables = {
        PROFILE: [beginner(n, "p") for n in range(6)],
        GRADES: [final_grade(n, "p", gpa) for n, (_, gpa) in enumerate(students)],
        EDUCATION: [
            make_high_school_row(n, school) for n, (school, _) in enumerate(students)
        ],
        "high_school_clusters": [("A", 1), ("B", 1), ("B", 1), ("C", 2), ("D", None)],
    }
    # Cluster 1 has GPAs 1, 3, 4 and 4 because school B's cluster row is duplicated.
    expected = [(1, 2, 3, 3.0, 1.5, 0.5), (2, 1, 1, 2.0, 0.0, 0.0)]
    assert_same_rows(run_query("cluster_homogeneity", tables), expected)
