"""Steps that aggregate, rank and number rows within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.codes import (
    COURSE,
    DEMOGRAPHIC_CODES,
    MIN_SUPPORT,
    PERIOD,
    PERSON,
    SCHOOL,
)
from matricula.functions.values import exact_mean
from matricula.operators.pivot import pivot_sums
from matricula.operators.prior import prior_stats, filter_by_support
from matricula.operators.records import get_max_row_per_key, number_rows
from matricula.plans import cohorts
from matricula.plans.schools import GRAD_DATE, get_latest_valid_school
from matricula.sources import Extracts
from matricula.steps.selection import project_constant


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the person detail rows."""
    return Extracts(spark, folder).person_detail.distinct()


def group_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's latest high-school graduation date."""
    records = Extracts(spark, folder).education.filter(cohorts.is_high_school())
    return records.groupBy(PERSON).agg(F.max(GRAD_DATE).alias("grad_date"))


def group_min(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest period in which each student was enrolled as a beginner."""
    return cohorts.get_beginners(Extracts(spark, folder).profile)


def group_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distinct count of students per school."""
    by_school = Extracts(spark, folder).education.groupBy(SCHOOL)
    return by_school.agg(F.count_distinct(PERSON).alias("students"))


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unrounded mean final GPA per period."""
    grades = Extracts(spark, folder).term_gpa.filter(cohorts.is_final_grade())
    return grades.groupBy(PERIOD).agg(exact_mean("gpa").alias("mean_gpa"))


def pivot_sum_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot on gender code and sum the record weights per person, including duplicates."""
    gender_codes = {"gender": DEMOGRAPHIC_CODES["gender"]}
    return pivot_sums(
        project_constant(spark, folder), [PERSON], gender_codes, F.col("weight")
    )


def prior_period_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute distinct students and mean final GPA of prior periods, per study level and period."""
    grades = Extracts(spark, folder).term_gpa.filter(cohorts.is_final_grade())
    return prior_stats(grades, ["academic_study_value"], PERIOD, PERSON, "gpa")


def filter_min_support(spark: SparkSession, folder: str) -> DataFrame:
    """Return prior-period course statistics whose student count passes the support threshold."""
    stats = prior_stats(
        Extracts(spark, folder).courses, [COURSE], PERIOD, PERSON, "grade_points"
    )
    return filter_by_support(stats, MIN_SUPPORT)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's latest valid high-school record, ranking a null date as the latest."""
    return get_latest_valid_school(Extracts(spark, folder).education).drop("school_gpa")


def greatest_code_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the greatest school code per person and graduation date, ranking nulls highest."""
    records = Extracts(spark, folder).education.filter(cohorts.is_high_school())
    key = [PERSON, GRAD_DATE]
    return get_max_row_per_key(
        records.select(*key, SCHOOL), key, [SCHOOL], nulls_win=[SCHOOL]
    )


def sequence_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign row numbers to each student's registrations, ordered by period and course."""
    courses = Extracts(spark, folder).courses.filter(F.isnotnull(PERSON))
    return number_rows(
        courses.select(PERSON, PERIOD, COURSE), [PERSON], [PERIOD, COURSE], "nr"
    )
