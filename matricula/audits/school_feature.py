"""Audit the school feature for temporal leakage, data support and predictive accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, LABEL_GPA, PERIOD, PERSON
from matricula.functions.values import differs, exact_mean
from matricula.operators.joins import skew_join
from matricula.operators.unions import union_all
from matricula.plans.calendar import with_days_after_end
from matricula.plans.labels import filter_graded
from matricula.plans.school_means import (
    LEVELS,
    SchoolHistory,
    baseline,
    school_level_support,
)
from matricula.sources.scratch import create_literal_table, stage

SUPPORT_THRESHOLDS = (0, 5, 10, 25, 50, 100)


class LeakageError(RuntimeError):
    """Raised when a student's school feature depends on grades from their entry period or later."""


def check_leakage(
    history: SchoolHistory, term_gpa: DataFrame, cutoff: str
) -> DataFrame:
    """Zero out GPAs from period ``cutoff`` onward, recompute the feature and compare by period.

    Raises :class:`LeakageError` if the feature changes for anyone who entered by the cutoff.
    """
    should_zero = (F.col(PERIOD) >= cutoff) & F.isnotnull("gpa")
    zeroed_grades = term_gpa.withColumn(
        "gpa", F.when(should_zero, 0).otherwise(F.col("gpa"))
    )
    report = (
        _compare_baselines(history, zeroed_grades)
        .groupBy(ENTRY_PERIOD)
        .agg(
            F.count("*").alias("persons"),
            F.count_if(differs("given.mean", "other.mean")).alias("changed_persons"),
            F.avg("given.mean").alias("mean_given"),
            F.avg("other.mean").alias("mean_changed"),
        )
    )
    report = stage(report, "leakage")
    if (
        leak := report.filter(F.col(ENTRY_PERIOD) <= cutoff)
        .filter("changed_persons > 0")
        .first()
    ):
        raise LeakageError(
            f"grades from {cutoff} on change the school feature of "
            f"{leak.changed_persons} students who entered in {leak[ENTRY_PERIOD]}"
        )
    return report


def late_grade_impact(
    history: SchoolHistory, term_gpa: DataFrame, grace_days: int = 30
) -> DataFrame:
    """Compare each beginner's school feature with and without late-arriving grades."""
    grade_delays = with_days_after_end(
        term_gpa, F.to_date("posted_at"), history.calendar
    )
    on_time_grades = grade_delays.filter(
        F.coalesce(F.col("days_after_end") <= grace_days, F.lit(True))
    )
    return _compare_baselines(history, on_time_grades).select(
        PERSON,
        ENTRY_PERIOD,
        F.col("given.mean").alias("full_mean"),
        F.col("other.mean").alias("on_time_mean"),
        school_level_support("given").alias("full_students"),
        school_level_support("other").alias("on_time_students"),
    )


def backtest_fallback_levels(history: SchoolHistory, labels: DataFrame) -> DataFrame:
    """Compute student counts and prediction error by entry period and fallback level."""
    persons = history.lineage().select(
        PERSON, ENTRY_PERIOD, "group_level", "hs_inst_gpa"
    )
    abs_error = F.abs(F.col(LABEL_GPA) - F.col("hs_inst_gpa"))
    return (
        _with_outcomes(persons, history, labels)
        .groupBy(ENTRY_PERIOD, "group_level")
        .agg(
            F.count_if(F.isnull(LABEL_GPA)).alias("persons"),
            F.count(LABEL_GPA).alias("graded_rows"),
            exact_mean(LABEL_GPA).alias("mean_gpa"),
            F.avg(F.when(F.isnotnull(LABEL_GPA), F.col("hs_inst_gpa"))).alias(
                "mean_feature"
            ),
            F.avg(abs_error).alias("mean_abs_error"),
        )
    )


def sweep_support_thresholds(
    history: SchoolHistory,
    labels: DataFrame,
    thresholds: Sequence[int] = SUPPORT_THRESHOLDS,
) -> DataFrame:
    """Compute student counts per fallback level and overall RMSE for each support threshold.

    Group statistics are computed once. Only the fallback level selection is repeated per threshold.
    """
    persons = history.with_baselines(choices=F.array(*map(baseline, thresholds)))
    outcomes = _with_outcomes(
        persons.select(PERSON, ENTRY_PERIOD, "choices"), history, labels
    )
    trials = outcomes.select(
        "*", F.posexplode(F.lit(list(thresholds))).alias("n", "more_than")
    )
    trials = trials.selectExpr(
        "more_than",
        f"IF({LABEL_GPA} IS NULL, coalesce(choices[n].level, 'none'), NULL) AS level",
        f"{LABEL_GPA} - choices[n].mean AS error",
    )
    # Add a placeholder row per threshold so it appears in the result even with no students.
    placeholders = create_literal_table(
        labels.sparkSession, zip(thresholds), "more_than int"
    )
    level_counts = (
        F.count_if(F.col("level") == level).alias(f"{level}_persons")
        for level in (*LEVELS, "none")
    )
    rmse = F.expr("sqrt(avg(error * error)) AS rmse")
    return (
        union_all([trials, placeholders]).groupBy("more_than").agg(*level_counts, rmse)
    )


def _compare_baselines(history: SchoolHistory, modified_grades: DataFrame) -> DataFrame:
    """Join the cohort to baselines from original (``given``) and modified (``other``) grades."""
    original = history.baselines(given=baseline())
    modified = history.under(modified_grades).baselines(other=baseline())
    return skew_join(
        history.cohort, original.join(modified, history.cell), history.cell
    )


def _with_outcomes(
    persons: DataFrame, history: SchoolHistory, labels: DataFrame
) -> DataFrame:
    """Return a null-GPA row per beginner for counting, plus a row per graded label for scoring."""
    join_keys = [PERSON, ENTRY_PERIOD]
    outcomes = union_all(
        [
            filter_graded(labels).select(*join_keys, LABEL_GPA),
            history.cohort.select(*join_keys),
        ]
    )
    return skew_join(outcomes, persons, join_keys, "inner")
