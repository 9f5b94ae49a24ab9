"""Predefined report queries over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matricula.plans import standard
from matricula.reports import enrolment, outcomes, schools
from matricula.sources import Extracts


def cohort_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count students per period at each funnel stage, from enrolment to having a valid school."""
    extracts = Extracts(spark, folder)
    return enrolment.cohort_funnel(
        extracts.profile, extracts.term_gpa, extracts.education
    )


def retention_by_first_term_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Count entrants enrolled one to three years later, by entry period and probation status."""
    extracts = Extracts(spark, folder)
    return enrolment.compute_retention(
        standard.build_labels(extracts), extracts.profile
    )


def label_rates_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the positive rate of each of the nine labels per entry period."""
    return outcomes.compute_label_rates(standard.build_labels(Extracts(spark, folder)))


def outcomes_by_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate first-term outcomes by citizenship, gender and ethnicity, with subtotals."""
    extracts = Extracts(spark, folder)
    return outcomes.outcomes_by_demographics(
        standard.build_labels(extracts), extracts.person_detail
    )


def core_gpa_band_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the admissions expectancy table by entry year and high-school core GPA band."""
    extracts = Extracts(spark, folder)
    return outcomes.core_gpa_band_outcomes(
        standard.build_labels(extracts), standard.core_gpa(extracts)
    )


def census_vs_term_end(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the provisional GPA predicts end-of-term probation, per period."""
    return outcomes.census_vs_term_end(Extracts(spark, folder).term_gpa)


def top_feeder_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten high schools by number of beginners in each entry period."""
    return schools.top_feeder_schools(standard.cohort(Extracts(spark, folder)))


def school_grade_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare high-school and first-term GPAs per school to identify lenient or strict grading."""
    return schools.school_grade_gap(
        standard.build_graded_cohort(Extracts(spark, folder))
    )


def school_marking_scales(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each high school's grading scale (4, 10 or 100) so that GPAs can be compared."""
    return schools.infer_marking_scales(Extracts(spark, folder).transcripts)


def cluster_homogeneity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure GPA variance across each cluster's schools to assess the cluster as a fallback."""
    return schools.cluster_homogeneity(
        standard.weighted_history(Extracts(spark, folder))
    )
