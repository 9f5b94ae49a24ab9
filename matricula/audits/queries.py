"""Built-in audit queries over a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matricula.audits import (
    extracts,
    features,
    gaps,
    identities,
    school_choice,
    school_feature,
)
from matricula.codes import ENTRY_PERIOD, INCOMING_PERIOD, PERSON
from matricula.plans import standard, training
from matricula.plans.school_means import SchoolHistory
from matricula.sources import Extracts, Warehouse
from matricula.sources.scratch import stage

# Use a period in the middle of the history so there are many entrants on both sides of the cutoff.
LEAKAGE_CUTOFF = "201810"


def source_grain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows and conflicting keys per source; both cause fan-out and bias means."""
    return extracts.audit_grain(Extracts(spark, folder))


def orphan_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count orphan foreign keys, which silently drop labels or features."""
    foreign_keys = extracts.get_foreign_keys(Extracts(spark, folder))
    return extracts.audit_orphan_keys(foreign_keys, Warehouse.scratch(spark))


def unknown_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find code values that filters and indicators ignore, and flag likely misspellings."""
    return extracts.find_unknown_codes(Extracts(spark, folder))


def latest_school_ties(spark: SparkSession, folder: str) -> DataFrame:
    """List all tied schools for each person whose latest high school is ambiguous."""
    return school_choice.latest_school_ties(Extracts(spark, folder).education)


def school_rule_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find students for whom the two rules for selecting the latest high school disagree."""
    data = Extracts(spark, folder)
    return school_choice.find_school_mismatches(data.profile, data.education)


def label_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find label keys with multiple rows, multiple persons or conflicting outcomes."""
    return identities.label_key_conflicts(
        standard.build_labels(Extracts(spark, folder))
    )


def student_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group person records linked by shared student IDs, which cause label key collisions."""
    return identities.find_identity_groups(Extracts(spark, folder).term_gpa)


def feature_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count label rows that would be unmatched or fan out when joined to each feature table."""
    data = Extracts(spark, folder)
    tables = training.build_student_features(data)
    tables |= {"hs_context_features": data.school_context, "aid_features": data.aid}
    labels = stage(standard.build_labels(data).select(PERSON, ENTRY_PERIOD), "labels")
    return features.audit_joins(labels, tables)


def feature_coverage_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null count, range and mean of each numeric feature by entry period."""
    return features.compute_coverage_by_period(
        training.build_training_rows(Extracts(spark, folder))
    )


def feature_label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric feature's correlation with first-term GPA and with probation."""
    return features.compute_label_correlations(
        training.build_training_rows(Extracts(spark, folder))
    )


def missing_feature_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count entrants missing the school mean or core GPA, by entry period and reason."""
    return gaps.missing_feature_reasons(Extracts(spark, folder))


def incoming_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the incoming cohort and the training data."""
    df = training.build_training_and_scoring_rows(
        Extracts(spark, folder), INCOMING_PERIOD
    )
    return features.compute_feature_drift(df, INCOMING_PERIOD)


def leakage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the school feature for temporal leakage on the full dataset; raise if any is found."""
    data = Extracts(spark, folder)
    return school_feature.check_leakage(
        SchoolHistory.of(data), data.term_gpa, LEAKAGE_CUTOFF
    )


def late_grade_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how grades posted over 30 days after term end affect each student's school mean."""
    data = Extracts(spark, folder)
    return school_feature.late_grade_impact(SchoolHistory.of(data), data.term_gpa)


def fallback_level_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each fallback level's coverage and GPA prediction error by entry period."""
    data = Extracts(spark, folder)
    return school_feature.backtest_fallback_levels(
        SchoolHistory.of(data), standard.build_labels(data)
    )


def support_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the school feature's coverage and error at six minimum group sizes."""
    data = Extracts(spark, folder)
    return school_feature.sweep_support_thresholds(
        SchoolHistory.of(data), standard.build_labels(data)
    )
