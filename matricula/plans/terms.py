"""Per-student term GPA sequences and as-of GPA lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, OVERALL_GPA, PERIOD, PERSON
from matricula.functions.periods import is_regular_term
from matricula.operators.records import number_rows
from matricula.operators.temporal import get_values_as_of
from matricula.plans.cohorts import is_final_grade


def build_term_sequence(term_gpa: DataFrame) -> DataFrame:
    """Return each student's final non-summer GPA rows, numbered in period order as ``nr``."""
    regular_terms = term_gpa.filter(
        is_final_grade() & is_regular_term(PERIOD) & F.isnotnull(PERSON)
    )
    grades = regular_terms.select(PERSON, PERIOD, "gpa")
    gpa_bucket = F.floor(F.col("gpa") * 100)
    numbered_df = number_rows(grades, [PERSON], [PERIOD], "nr", split=gpa_bucket)
    return numbered_df.select(PERSON, F.col("nr").cast("int"), PERIOD, "gpa")


def get_overall_gpa_as_of(profile: DataFrame, term_gpa: DataFrame) -> DataFrame:
    """Return each person's latest overall GPA at or before each of their enrolment periods.

    Ties within a period are broken by latest posting time, then highest GPA.
    """
    history = term_gpa.filter(is_final_grade(OVERALL_GPA)).selectExpr(
        PERSON, f"{PERIOD} AS gpa_period", "posted_at", "gpa AS overall_gpa"
    )
    return get_values_as_of(
        profile, history, [PERSON], ENTRY_PERIOD, "gpa_period"
    ).drop("posted_at")
