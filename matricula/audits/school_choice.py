"""Detect ties and mismatches in the selection of each person's high school."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import PERSON, PLACEHOLDER_SCHOOLS, SCHOOL
from matricula.operators.joins import skew_join
from matricula.operators.records import get_max_row_per_key
from matricula.plans.cohorts import is_high_school
from matricula.plans.schools import GRAD_DATE, build_history_cohort, latest_school


def latest_school_ties(education: DataFrame) -> DataFrame:
    """Return the tied schools for persons with multiple schools on their latest graduation date."""
    school_records = (
        education.filter(is_high_school())
        .groupBy(PERSON, SCHOOL, F.col(GRAD_DATE).alias("grad_date"))
        .agg(F.count("*").alias("row_count"))
    )
    by_date = school_records.groupBy(PERSON, F.col("grad_date").alias("latest"))
    by_date = by_date.agg(F.count(SCHOOL).alias("tied_schools"))
    ties = get_max_row_per_key(by_date, [PERSON], ["latest"]).filter("tied_schools > 1")
    return (
        skew_join(school_records, ties, [PERSON], "inner")
        .filter(F.isnotnull(SCHOOL) & F.equal_null("grad_date", "latest"))
        .select(PERSON, SCHOOL, "grad_date", "tied_schools", "row_count")
    )


def find_school_mismatches(profile: DataFrame, education: DataFrame) -> DataFrame:
    """Return beginners whose school mean and core GPA use different schools, with the reason."""
    history_schools = build_history_cohort(profile, education).selectExpr(
        PERSON, f"{SCHOOL} AS history_school"
    )
    core_schools = latest_school(education).selectExpr(
        PERSON, f"{SCHOOL} AS core_school"
    )
    reason = (
        F.when(F.isnull("core_school"), "null_code")
        .when(F.col("core_school").isin(*PLACEHOLDER_SCHOOLS), "placeholder")
        .otherwise("undated")
    )
    mismatches = history_schools.join(core_schools, PERSON).filter(
        ~F.equal_null("history_school", "core_school")
    )
    return mismatches.withColumn("reason", reason)
