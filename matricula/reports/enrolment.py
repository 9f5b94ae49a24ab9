"""Cohort funnel and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, PERIOD, PERSON, PROBATION
from matricula.functions.periods import is_well_formed, add_years_to_period
from matricula.operators.pieces import reduce_in_chunks
from matricula.operators.unions import union_all
from matricula.plans import cohorts

RETENTION_YEARS = {"after_1_year": 1, "after_2_years": 2, "after_3_years": 3}

_ENROLMENT_KEYS = [PERSON, ENTRY_PERIOD]


def cohort_funnel(
    profile_df: DataFrame, term_gpa_df: DataFrame, education_df: DataFrame
) -> DataFrame:
    """Count the distinct persons remaining after each cohort filter, per period.

    The inputs are unioned and reduced to one row per person and period, which turns seven
    distinct counts into plain counts in a single aggregation.
    """
    enrolled_df = profile_df.filter(F.isnotnull(ENTRY_PERIOD)).select(
        *_ENROLMENT_KEYS,
        F.lit(True).alias("has_profile"),
        cohorts.is_undergraduate().alias("undergraduate"),
        cohorts.is_first_time().alias("first_time"),
        cohorts.is_entrant().alias("entrant"),
        cohorts.is_beginner().alias("beginner"),
    )
    grades_df = cohorts.rename_to_entry_period(
        term_gpa_df.filter(cohorts.is_label_grade())
    )
    high_school_df = education_df.filter(
        cohorts.is_high_school() & cohorts.is_real_school()
    )
    flags_df = union_all(
        [
            enrolled_df,
            grades_df.select(*_ENROLMENT_KEYS, F.lit(True).alias("has_grade")),
            high_school_df.select(PERSON, F.lit(True).alias("has_school")),
        ]
    )

    def aggregate_enrolment_flags(chunk_df: DataFrame) -> DataFrame:
        flag_aggs = (
            F.bool_or(c).alias(c) for c in chunk_df.columns if c not in _ENROLMENT_KEYS
        )
        return (
            chunk_df.groupBy(*_ENROLMENT_KEYS)
            .agg(*flag_aggs)
            .withColumn(
                "has_school", F.bool_or("has_school").over(Window.partitionBy(PERSON))
            )
            .filter("has_profile")
        )

    enrolments_df = reduce_in_chunks(flags_df, PERSON, aggregate_enrolment_flags)
    stages = {
        "enrolled": "true",
        "undergraduate": "undergraduate",
        "first_time": "first_time",
        "entrants": "entrant",
        "labelled": "entrant AND has_grade",
        "beginners": "beginner",
        "with_school": "beginner AND has_school",
    }
    counts = (
        F.expr(f"count({PERSON}) FILTER (WHERE {cond}) AS {name}")
        for name, cond in stages.items()
    )
    return enrolments_df.groupBy(ENTRY_PERIOD).agg(*counts)


def _with_match_flag(
    df: DataFrame, other_df: DataFrame, keys: list[str], flag_col: str
) -> DataFrame:
    return df.join(
        other_df.select(*keys).distinct().withColumn(flag_col, F.lit(True)),
        keys,
        "left",
    )


def compute_retention(labels_df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Count entrants enrolled one to three years later, by entry period and first-term standing."""
    standing = F.expr(f"decode(max({PROBATION}), 1, 'probation', 0, 'good', 'unknown')")
    years = F.col("years")
    follow_up_df = (
        labels_df.filter(is_well_formed(ENTRY_PERIOD))
        .groupBy(*_ENROLMENT_KEYS)
        .agg(standing.alias("standing"))
        .withColumn("years", F.explode(F.lit(list(RETENTION_YEARS.values()))))
        .withColumn(PERIOD, add_years_to_period(ENTRY_PERIOD, years))
    )
    enrolments_df = profile_df.withColumnRenamed(ENTRY_PERIOD, PERIOD)
    retained_counts = (
        F.count_if((years == n) & F.col("enrolled")) for n in RETENTION_YEARS.values()
    )
    return (
        _with_match_flag(follow_up_df, enrolments_df, [PERSON, PERIOD], "enrolled")
        .groupBy(ENTRY_PERIOD, "standing")
        .agg(F.count_if(years == 1), *retained_counts)
        .toDF(ENTRY_PERIOD, "standing", "entrants", *RETENTION_YEARS)
    )
