"""Tests for the data leakage, late-arriving grade and orphan key audits."""

from __future__ import annotations

from functools import partial

import pytest

from matricula.audits import extracts, school_feature
from matricula.operators import prior, temporal
from matricula.plans.school_means import SchoolHistory
from matricula.sources.scratch import create_literal_table
from tests.comparing import assert_same_rows


def test_leakage_check_detects_feature_using_current_period(messy, monkeypatch):
    monkeypatch.setattr(prior, "before_now", temporal.up_to_now)
    with pytest.raises(school_feature.LeakageError, match="who entered in 201810"):
        school_feature.check_leakage(SchoolHistory.of(messy), messy.term_gpa, "201810")


def test_full_and_on_time_features_match_without_late_grades(messy):
    compute_impact = partial(
        school_feature.late_grade_impact, SchoolHistory.of(messy), messy.term_gpa
    )
    mismatch_condition = (
        "NOT (full_mean <=> on_time_mean AND full_students <=> on_time_students)"
    )
    assert compute_impact(grace_days=10_000).filter(mismatch_condition).isEmpty()
    assert not compute_impact().filter(mismatch_condition).isEmpty()


def test_orphan_keys_are_written_to_warehouse(spark, warehouse):
    child_df = create_literal_table(
        spark, zip(["A", "B", "B", None]), "institution string"
    )
    parent_df = create_literal_table(spark, zip(["A", "A", None]), "institution string")
    foreign_keys = {"listed": extracts.ForeignKey(child_df, parent_df, ["institution"])}
    report_df = extracts.audit_orphan_keys(foreign_keys, warehouse)
    assert_same_rows(report_df, [("listed", 4, 1, 2, 1)])
    assert_same_rows(warehouse.read(extracts.ORPHAN_KEYS), [("listed", 2, "B")])
