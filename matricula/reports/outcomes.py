"""First-term outcomes by period, demographics and high-school record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula import codes
from matricula.codes import (
    ENTRY_PERIOD,
    LABEL_GPA,
    PERIOD,
    PERSON,
    PROBATION,
    PROBATION_THRESHOLD,
)
from matricula.functions.periods import academic_year
from matricula.functions.thresholds import flag_at_most
from matricula.functions.values import (
    all_not_null,
    exact_mean,
    zero_if_null,
    safe_divide,
)
from matricula.operators.joins import skew_join
from matricula.operators.medians import median, value_counts
from matricula.plans.labels import filter_graded

# High-school core GPA bands, mapped to their exclusive upper bounds.
_CORE_GPA_BANDS = {"below_2.5": 2.5, "2.5_to_3": 3, "3_to_3.5": 3.5, "3.5_to_4": 4}


def compute_label_rates(labels_df: DataFrame) -> DataFrame:
    """Compute the non-null count, positive count and positive rate per entry period and label."""
    counts = (
        F.struct(
            F.count(label).alias("known_rows"),
            zero_if_null(F.sum(label)).alias("positive_rows"),
        ).alias(label)
        for label in codes.LABELS
    )
    return (
        labels_df.groupBy(ENTRY_PERIOD)
        .agg(*counts)
        .unpivot(ENTRY_PERIOD, list(codes.LABELS), "label_name", "counts")
        .select(ENTRY_PERIOD, "label_name", "counts.*")
        .withColumn("positive_rate", safe_divide("positive_rows", "known_rows"))
    )


def outcomes_by_demographics(
    labels_df: DataFrame,
    person_detail_df: DataFrame,
    min_support: int = codes.MIN_SUPPORT,
) -> DataFrame:
    """Aggregate outcomes over a cube of demographic attributes, labelling subtotals ``(all)``.

    Groups with ``min_support`` or fewer persons are suppressed. Labels are pre-aggregated per
    person to avoid a distinct count in the cube.
    """
    dimensions = list(codes.DEMOGRAPHIC_CODES)
    outcomes = filter_graded(labels_df).groupBy(PERSON)
    outcomes = outcomes.agg(
        F.count("*").alias("n"),
        F.sum(LABEL_GPA).alias("gpa"),
        F.sum(PROBATION).alias("probation"),
    )
    demographics_df = person_detail_df.groupBy(PERSON).agg(
        *(_single_value_or_several(c).alias(c) for c in dimensions)
    )
    persons_df = outcomes.join(demographics_df, PERSON, "left").fillna(
        "(none)", dimensions
    )
    cube_df = persons_df.cube(*dimensions).agg(
        F.count("*").alias("persons"),
        F.sum("n").alias("label_rows"),
        safe_divide(F.sum("gpa"), F.sum("n")).alias("mean_gpa"),
        safe_divide(F.sum("probation"), F.sum("n")).alias("probation_rate"),
    )
    return cube_df.filter(F.col("persons") > min_support).fillna("(all)", dimensions)


def _single_value_or_several(column: str) -> Column:
    return F.when(F.min(column) != F.max(column), "(several)").otherwise(F.min(column))


def core_gpa_band_outcomes(labels_df: DataFrame, core_gpa_df: DataFrame) -> DataFrame:
    """Compute mean GPA, median GPA and probation rate by entry year and core GPA band."""
    group_cols = ["entry_year", "band"]
    banded_df = skew_join(filter_graded(labels_df), core_gpa_df, [PERSON]).select(
        academic_year(ENTRY_PERIOD).alias("entry_year"),
        _assign_gpa_band("hs_core_gpa").alias("band"),
        LABEL_GPA,
    )
    weight = F.col("copies")
    row_count = F.sum("copies")
    return (
        value_counts(banded_df, group_cols, LABEL_GPA)
        .groupBy(*group_cols)
        .agg(
            row_count.alias("label_rows"),
            safe_divide(F.sum(weight * F.col(LABEL_GPA)), row_count).alias("mean_gpa"),
            median(LABEL_GPA).alias("median_gpa"),
            safe_divide(
                F.sum(weight * flag_at_most(LABEL_GPA, PROBATION_THRESHOLD)), row_count
            ).alias("probation_rate"),
        )
    )


def _assign_gpa_band(column: str) -> Column:
    gpa = F.col(column)
    band = F.when(F.isnull(column), "missing")
    for name, upper_bound in _CORE_GPA_BANDS.items():
        band = band.when(gpa < upper_bound, name)
    return band.when(gpa <= codes.SCHOOL_SCALE_MAX, "4_to_5").otherwise("other_scale")


def census_vs_term_end(term_gpa_df: DataFrame) -> DataFrame:
    """Compare census and final GPAs per period by mean absolute change and probation agreement.

    Each snapshot is deduplicated to the latest posting per student and period, with ties broken
    by the highest GPA.
    """
    snapshots = {"census": codes.CENSUS_SNAPSHOT, "final": codes.FINAL_SNAPSHOT}
    snapshot = F.col("freeze_event")
    grades_df = term_gpa_df.filter(
        (F.col("academic_study_value") == codes.UNDERGRADUATE)
        & (F.col("gpa_type") == codes.INSTITUTIONAL_GPA)
        & snapshot.isin(*snapshots.values())
        & all_not_null(PERSON, PERIOD, "gpa")
    )
    latest_gpas = (
        F.max(F.when(snapshot == code, F.struct("posted_at", "gpa")))["gpa"].alias(name)
        for name, code in snapshots.items()
    )
    students_df = (
        grades_df.groupBy(PERSON, PERIOD)
        .agg(*latest_gpas)
        .filter(all_not_null(*snapshots))
    )
    census_probation = F.col("census") <= PROBATION_THRESHOLD
    final_probation = F.col("final") <= PROBATION_THRESHOLD
    return students_df.groupBy(PERIOD).agg(
        F.count("*").alias("students"),
        exact_mean(F.expr("abs(final - census)")).alias("mean_abs_change"),
        F.count_if(census_probation & final_probation).alias("both_probation"),
        F.count_if(census_probation & ~final_probation).alias("census_only"),
        F.count_if(~census_probation & final_probation).alias("term_end_only"),
    )
