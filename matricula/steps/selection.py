"""Steps that filter rows and project columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.codes import BEGINNER_POPULATIONS, LABEL_GPA, PERIOD, PERSON, SCHOOL
from matricula.functions.periods import is_regular_term
from matricula.functions.values import all_not_null
from matricula.plans import cohorts
from matricula.plans.schools import GRAD_DATE
from matricula.plans.training import CONVENTIONS
from matricula.sources import Extracts


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Select the term GPA columns used by the label table and rename them to match its schema."""
    grades = Extracts(spark, folder).term_gpa.select(PERSON, "id", PERIOD, "gpa")
    return grades.withColumnsRenamed({"id": "puid", "gpa": LABEL_GPA})


def project_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Add a constant ``weight`` of 1 to the person details for a pivot to sum."""
    return Extracts(spark, folder).person_detail.withColumn("weight", F.lit(1))


def project_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the school context columns that are allowed as model features."""
    school_context = Extracts(spark, folder).school_context
    return school_context.select(CONVENTIONS.feature_columns(school_context.columns))


def filter_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Filter profiles to first-time, full-time undergraduates at the main campus."""
    return Extracts(spark, folder).profile.filter(cohorts.is_entrant())


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Filter profiles to students who were admitted as beginners."""
    population = F.col("profile_admissions_population")
    return Extracts(spark, folder).profile.filter(
        population.isin(*BEGINNER_POPULATIONS)
    )


def filter_placeholder_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Filter education rows to valid, non-placeholder school codes."""
    return Extracts(spark, folder).education.filter(cohorts.is_real_school())


def filter_term_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Filter term GPAs to non-null, non-summer periods."""
    return Extracts(spark, folder).term_gpa.filter(is_regular_term(PERIOD))


def filter_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return education rows that have a person ID but a null school or graduation date."""
    is_incomplete = ~all_not_null(SCHOOL, GRAD_DATE)
    return Extracts(spark, folder).education.filter(F.isnotnull(PERSON) & is_incomplete)
