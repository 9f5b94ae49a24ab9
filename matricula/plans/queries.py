"""Predefined, read-only feature queries over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matricula.codes import ENTRY_PERIOD, EXTRACT_DATE, LABEL_GPA, PERSON, SCHOOL
from matricula.plans import (
    courses,
    freshness,
    school_means,
    schools,
    standard,
    terms,
    training,
)
from matricula.plans.school_means import SchoolHistory
from matricula.sources import Extracts


def latest_school_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's latest high school, preferring dated records, then the highest code."""
    return schools.latest_school(Extracts(spark, folder).education).select(
        PERSON, SCHOOL
    )


def cohort_school(spark: SparkSession, folder: str) -> DataFrame:
    """Return each beginner's valid high school, its nation, their school GPA and entry period."""
    extracts = Extracts(spark, folder)
    cohort = schools.with_nation(standard.cohort(extracts), extracts.schools)
    return cohort.select(PERSON, SCHOOL, "hs_nation", "hs_gpa", ENTRY_PERIOD)


def subject_gpa_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's maximum GPA per main subject at their latest high school."""
    extracts = Extracts(spark, folder)
    return schools.compute_subject_gpas(extracts.education, extracts.transcripts)


def first_term_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return beginners' first-term grades with school, cluster and nation, used for prior means."""
    extracts = Extracts(spark, folder)
    cohort = standard.cohort(extracts)
    return school_means.first_term_history(
        cohort, extracts.term_gpa, extracts.schools, extracts.clusters
    )


def school_prior_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and mean first-term GPA of prior entrants per school and entry period."""
    return school_means.compute_school_prior_means(_intakes(Extracts(spark, folder)))


def cluster_prior_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return prior entrant counts and means per cluster, the first fallback for small schools."""
    extracts = Extracts(spark, folder)
    return school_means.compute_cluster_prior_means(
        _intakes(extracts), _get_school_groups(extracts)
    )


def nation_prior_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return prior entrant counts and means per school nation, the final fallback."""
    extracts = Extracts(spark, folder)
    return school_means.compute_nation_prior_means(
        _intakes(extracts), _get_school_groups(extracts)
    )


def carry_forward_means(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill each school's own, cluster and nation means across all calendar periods."""
    return SchoolHistory.of(Extracts(spark, folder)).carried_forward()


def school_feature_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source and period of the statistic used for each beginner's school feature."""
    return SchoolHistory.of(Extracts(spark, folder)).lineage()


def prior_mean_per_campus(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the school feature for all campuses in one pass, each from its own prior entrants."""
    return SchoolHistory.of(Extracts(spark, folder), per_campus=True).features()


def term_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's final term GPAs, numbered chronologically, excluding summer terms."""
    return terms.build_term_sequence(Extracts(spark, folder).term_gpa)


def gpa_as_of_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return each enrolment with the student's latest overall GPA as of that period."""
    extracts = Extracts(spark, folder)
    return terms.get_overall_gpa_as_of(extracts.profile, extracts.term_gpa)


def registration_date_to_period(spark: SparkSession, folder: str) -> DataFrame:
    """Map each registration's date to a period, exposing calendar gaps and overlaps."""
    extracts = Extracts(spark, folder)
    return courses.assign_registration_periods(extracts.courses, extracts.calendar)


def course_prior_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the prior distinct student count and mean grade per course and period."""
    return courses.course_prior_stats(Extracts(spark, folder).courses)


def course_fallback_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registration's prior course mean, falling back to faculty, then all courses."""
    return courses.compute_course_fallback_means(Extracts(spark, folder).courses)


def labels_with_aid(spark: SparkSession, folder: str) -> DataFrame:
    """Join first-term GPAs to that year's financial aid, using the aid table's join rule."""
    extracts = Extracts(spark, folder)
    labels = standard.build_labels(extracts).select(PERSON, ENTRY_PERIOD, LABEL_GPA)
    return training.with_features(labels, {"aid_features": extracts.aid})


def stale_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Flag warehouse tables last built before the extract date."""
    builds = freshness.get_latest_builds(Extracts(spark, folder).build_log)
    return freshness.flag_stale_by_age(builds, EXTRACT_DATE, wait_days=0)


def stale_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Flag warehouse tables whose last build period differs from the extract date's period."""
    extracts = Extracts(spark, folder)
    builds = freshness.get_latest_builds(extracts.build_log)
    return freshness.flag_stale_by_period(builds, extracts.calendar, EXTRACT_DATE)


def _intakes(extracts: Extracts) -> DataFrame:
    return school_means.aggregate_school_intakes(standard.build_graded_cohort(extracts))


def _get_school_groups(extracts: Extracts) -> DataFrame:
    return school_means.build_school_groups(extracts.schools, extracts.clusters)
