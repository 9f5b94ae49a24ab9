"""Tests for the extract audits using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date

from matricula.sources.schemas import SOURCE_KEYS
from tests.building import beginner, final_grade, make_high_school_row
from tests.comparing import assert_same_rows


def test_counts_duplicates_null_keys_and_conflicts_separately(run_query):
    schools = (
        [("A", "X")] * 3 + [("B", "X"), ("B", None), ("b", "X")] + [(None, None)] * 4
    )
    expected = [
        (table, 0, 0, 0, 0, 0) for table in SOURCE_KEYS if table != "institution"
    ]
    expected.append(("institution", 10, 5, 4, 1, 3))
    assert_same_rows(
        run_query("source_grain_audit", {"institution": schools}), expected
    )


def test_code_suggestions_normalize_only_spaces_and_ascii_case(run_query):
    details = [
        (1, "Y", " m ", "B"),
        (1, "Y", " m ", "B"),
        (2, "", "\tF", "ı"),
        (3, None, "N", "Z"),
    ]
    expected = [
        ("gender", " m ", 2, "M"),
        ("gender", "\tF", 1, None),
        ("gender", "N", 1, None),
    ]
    expected += [
        ("citizenship_ind", "", 1, None),
        ("reporting_ethnicity_code", "ı", 1, None),
    ]
    assert_same_rows(
        run_query("unknown_code_audit", {"person_detail_pu": details}), expected
    )


def test_ties_require_two_distinct_non_null_schools_on_latest_date(run_query):
    earlier_date = "2014-06-01"
    later_date = "2015-06-01"
    records = [
        (1, "A", later_date),
        (1, "A", later_date),
        (1, "UNKHSC", later_date),
        (1, "C", earlier_date),
        (1, "D", None),
    ]
    records += [
        (2, "A", None),
        (2, "B", None),
        (3, "A", earlier_date),
        (3, "B", earlier_date),
        (3, None, later_date),
    ]
    education = [
        make_high_school_row(n, school, graduated=graduation_date)
        for n, school, graduation_date in records
    ]
    expected = [(1, "A", date(2015, 6, 1), 2, 2), (1, "UNKHSC", date(2015, 6, 1), 2, 1)]
    expected += [(2, "A", None, 2, 1), (2, "B", None, 2, 1)]
    assert_same_rows(
        run_query("latest_school_ties", {"previous_education": education}), expected
    )


def test_reports_reason_for_each_school_rule_disagreement(run_query):
    other_schools = [
        (None, "2015-06-01"),
        ("UNKHS2", "2016-06-01"),
        ("B", None),
        ("B", "2016-06-01"),
    ]
    education = [make_high_school_row(n, "A", graduated="2015-06-01") for n in range(4)]
    education += [
        make_high_school_row(n, school, graduated=graduation_date)
        for n, (school, graduation_date) in enumerate(other_schools)
    ]
    profiles = [beginner(n, "p") for n in range(4)]
    tables = {"student_profile_pu": profiles, "previous_education": education}
    expected = [(0, "A", None, "null_code"), (1, "A", "UNKHS2", "placeholder")]
    expected.append((2, "B", "A", "undated"))
    assert_same_rows(run_query("school_rule_disagreements", tables), expected)


def test_label_keys_conflict_when_gpas_span_threshold_of_two(run_query):
    rows = [
        (1, "2", "a"),
        (2, "2.000001", "a"),
        (3, "2", "b"),
        (3, "1", "b"),
        (3, None, "b"),
    ]
    rows += [(4, None, "c"), (5, "3", "d"), (5, "1", None), (5, "4", None)]
    tables = {
        "student_profile_pu": [beginner(n, "p") for n in (1, 2, 3, 4, 4, 5)],
        "frz_gpa_by_term": [
            final_grade(n, "p", gpa, None, student_number)
            for n, gpa, student_number in rows
        ],
    }
    expected = [("ap", 2, 2, 2, True), ("bp", 3, 1, 2, False), ("cp", 2, 1, 0, False)]
    assert_same_rows(run_query("label_key_conflicts", tables), expected)


def test_groups_identities_transitively_by_exact_student_number(run_query):
    rows = [
        (3, "07"),
        (2, "07"),
        (2, "08"),
        (1, "08"),
        (4, "7"),
        (4, ""),
        (5, ""),
        (5, None),
    ]
    rows += [(6, None), (None, "7"), (None, "07")]
    grades = [
        final_grade(n, "p", "3", student_number=student_number)
        for n, student_number in rows
    ]
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    assert_same_rows(
        run_query("student_identity_groups", {"frz_gpa_by_term": grades}), expected
    )
