"""Diagnose why entrants are missing high school features, to identify which extract to fix."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, PERIOD, PERSON, SCHOOL
from matricula.operators.joins import skew_join
from matricula.plans import cohorts, standard
from matricula.plans.school_means import SchoolHistory
from matricula.plans.schools import latest_school
from matricula.sources import Extracts

# Each feature's reasons in build order, mapped to the column that is null when the reason applies.
_REASONS = {
    "hs_inst_gpa": {
        "not_a_beginner": "first_period",
        "no_real_school": SCHOOL,
        "school_not_listed": "school_listed",
        "period_not_listed": "period_listed",
        "too_little_history": "hs_inst_gpa",
    },
    "hs_core_gpa": {
        "no_high_school": "attended",
        "school_code_missing": "core_school",
        "no_core_row": "has_core_row",
        "no_readable_gpa": "hs_core_gpa",
    },
}


def missing_feature_reasons(extracts: Extracts) -> DataFrame:
    """Count entrants with missing features by entry period, feature and reason."""
    reasons = {
        feature: _first_missing_reason(reason_cols)
        for feature, reason_cols in _REASONS.items()
    }
    return (
        _build_entrant_diagnostics(extracts)
        .withColumns(reasons)
        .unpivot(ENTRY_PERIOD, list(reasons), "feature", "reason")
        .dropna()
        .groupBy(ENTRY_PERIOD, "feature", "reason")
        .agg(F.count("*").alias("entrants"))
    )


def _build_entrant_diagnostics(extracts: Extracts) -> DataFrame:
    """Join each distinct entrant to the intermediate results of both feature builds."""
    school_means = SchoolHistory.of(extracts).features()
    person_tables = [
        cohorts.get_beginners(extracts.profile).withColumnRenamed(
            ENTRY_PERIOD, "first_period"
        ),
        school_means.select(PERSON, SCHOOL, "hs_inst_gpa"),
        latest_school(extracts.education).selectExpr(
            PERSON, "true attended", f"{SCHOOL} core_school"
        ),
        standard.core_gpa(extracts).withColumn("has_core_row", F.lit(True)),
    ]
    entrants = cohorts.get_entrants(extracts.profile).distinct()
    for table in person_tables:
        entrants = entrants.join(table, PERSON, "left")
    schools = extracts.schools.selectExpr(SCHOOL, "true AS school_listed").distinct()
    periods = extracts.calendar.selectExpr(
        f"{PERIOD} AS first_period", "true AS period_listed"
    )
    return skew_join(
        skew_join(entrants, schools, [SCHOOL]), periods.distinct(), ["first_period"]
    )


def _first_missing_reason(reason_cols: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(F.when(F.isnull(column), reason) for reason, column in reason_cols.items())
    )
