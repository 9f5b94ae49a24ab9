"""Model labels: each entrant's first-term GPA and nine threshold flags derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import (
    ENTRY_PERIOD,
    LABEL_GPA,
    GPA_LABEL_THRESHOLDS,
    PERSON,
    PROBATION,
    PROBATION_THRESHOLD,
)
from matricula.functions.thresholds import flag_at_most, build_threshold_flags
from matricula.plans import cohorts


def first_term_labels(profile: DataFrame, term_gpa: DataFrame) -> DataFrame:
    """Build labels by joining entrant profile rows to final grades on person and period.

    Duplicate and corrected rows are kept, so the join can fan out. ``pk1`` concatenates the
    student number and the period.
    """
    return select_label_columns(
        filter_label_grades(term_gpa).join(
            cohorts.get_entrants(profile), [PERSON, ENTRY_PERIOD]
        )
    )


def filter_label_grades(term_gpa: DataFrame) -> DataFrame:
    """Return the GPA rows used for labels, keyed by entry period. Supports streaming input."""
    return cohorts.rename_to_entry_period(term_gpa.filter(cohorts.is_label_grade()))


def select_label_columns(entrant_grades: DataFrame) -> DataFrame:
    """Select the label columns from :func:`filter_label_grades` output joined to entrants."""
    return entrant_grades.select(
        PERSON,
        F.col("id").alias("puid"),
        ENTRY_PERIOD,
        F.concat("id", ENTRY_PERIOD).alias("pk1"),
        F.col("gpa").alias(LABEL_GPA),
        flag_at_most("gpa", PROBATION_THRESHOLD).alias(PROBATION),
        *build_threshold_flags("gpa", GPA_LABEL_THRESHOLDS),
    )


def filter_graded(labels: DataFrame) -> DataFrame:
    """Return the label rows with a non-null GPA."""
    return labels.filter(F.isnotnull(LABEL_GPA))
