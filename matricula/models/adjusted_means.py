"""Group means adjusted for a second factor, such as entry period or course."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matricula.codes import COURSE, ENTRY_PERIOD, PERSON, SCHOOL
from matricula.operators.effects import fit_two_way_effects


def compute_school_and_period_means(
    history: DataFrame, penalty: float = 25
) -> DataFrame:
    """Compute mean first-term GPA per school and per period, each adjusted for the other.

    ``history`` is a weighted history. ``penalty`` shrinks each level towards the overall mean, and
    is equivalent to adding that many average students to the level.
    """
    schools, periods = fit_two_way_effects(
        history, SCHOOL, ENTRY_PERIOD, "first_term_gpa", penalty, copies="copies"
    )
    metric_cols = ["row_count", "adjusted_mean"]
    schools = schools.selectExpr(
        "'school' AS effect_kind", f"{SCHOOL} AS code", *metric_cols
    )
    periods = periods.selectExpr(
        "'period' AS effect_kind", f"{ENTRY_PERIOD} AS code", *metric_cols
    )
    return schools.unionByName(periods)


def compute_course_adjusted_grades(courses: DataFrame, penalty: float = 1) -> DataFrame:
    """Compute each student's mean grade, both raw and adjusted for course difficulty."""
    students, _ = fit_two_way_effects(courses, PERSON, COURSE, "grade_points", penalty)
    return students.withColumnRenamed("row_count", "graded_rows")
