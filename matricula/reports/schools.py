"""Reports on entrant counts and student performance by high school."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula import codes
from matricula.codes import ENTRY_PERIOD, MIN_SUPPORT, PERSON, SCHOOL
from matricula.functions.gpa_text import parse_gpa
from matricula.functions.values import (
    all_not_null,
    exact_mean,
    zero_if_null,
    safe_divide,
)
from matricula.operators.temporal import before_now
from matricula.plans.cohorts import is_real_school


def top_feeder_schools(cohort_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` schools by number of beginners in each entry period.

    Each row includes the school's share of the period's entrants and its total from prior periods.
    Spark applies the rank limit in each task before the shuffle, so no single task has to process
    all the schools in a period.
    """
    counts_df = cohort_df.groupBy(ENTRY_PERIOD, SCHOOL).agg(
        F.count("*").alias("entrants")
    )
    period_totals_df = counts_df.groupBy(ENTRY_PERIOD).agg(
        F.sum("entrants").alias("all_entrants")
    )
    prior_entrants = zero_if_null(
        F.sum("entrants").over(before_now([SCHOOL], ENTRY_PERIOD))
    )
    rank_window = Window.partitionBy(ENTRY_PERIOD).orderBy(F.desc("entrants"), SCHOOL)
    top_schools_df = (
        counts_df.withColumn("earlier_entrants", prior_entrants)
        .withColumn("school_rank", F.row_number().over(rank_window))
        .filter(F.col("school_rank") <= top_n)
    )
    return top_schools_df.join(period_totals_df, ENTRY_PERIOD).select(
        ENTRY_PERIOD,
        SCHOOL,
        "school_rank",
        "entrants",
        safe_divide("entrants", "all_entrants").alias("entrant_share"),
        "earlier_entrants",
    )


def school_grade_gap(
    graded_cohort_df: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the gap between mean high-school GPA and mean first-term GPA for each school.

    A large gap indicates lenient grading. Each student counts once, and only if their high-school
    GPA is on the standard scale. Schools with ``min_support`` or fewer such students are excluded.
    """
    is_on_scale = F.col("hs_gpa").between(0, codes.SCHOOL_SCALE_MAX)
    students_df = graded_cohort_df.filter(is_on_scale).filter("value_count > 0")
    return (
        students_df.groupBy(SCHOOL)
        .agg(
            F.count("*").alias("students"),
            exact_mean("hs_gpa").alias("mean_hs_gpa"),
            F.avg(safe_divide("value_sum", "value_count")).alias("mean_first_term_gpa"),
        )
        .filter(F.col("students") > min_support)
        .withColumn("mean_gap", F.expr("mean_hs_gpa - mean_first_term_gpa"))
    )


def infer_marking_scales(transcripts_df: DataFrame) -> DataFrame:
    """Infer each valid school's grading ``scale`` from its parseable ``marks``.

    Picks the smallest scale that covers a majority of the marks, ignoring marks outside every
    scale, or null if there is none. A low ``share_on_scale`` suggests that the school changed its
    scale or has frequent data entry errors.
    """
    marks_df = transcripts_df.filter(is_real_school()).select(
        SCHOOL, parse_gpa("gpa").alias("gpa")
    )
    counts = {
        scale: F.count_if(F.col("gpa").between(0, upper))
        for scale, upper in codes.GRADING_SCALES.items()
    }
    has_majority = {
        scale: 2 * count > counts[max(counts)] for scale, count in counts.items()
    }
    on_scale_count = F.coalesce(
        *(F.when(has_majority[scale], count) for scale, count in counts.items()),
        F.lit(0),
    )
    return (
        marks_df.dropna()
        .groupBy(SCHOOL)
        .agg(
            F.count("*").alias("marks"),
            F.coalesce(
                *(F.when(cond, scale) for scale, cond in has_majority.items())
            ).alias("scale"),
            safe_divide(on_scale_count, F.count("*")).alias("share_on_scale"),
        )
    )


def cluster_homogeneity(history_df: DataFrame) -> DataFrame:
    """Compute total and within-school GPA variance per cluster from a weighted history.

    The closer the two are, the better the cluster mean approximates a school's mean. Both are
    derived from per-school moments: the total is within-school plus between-school variance.
    """
    valid_df = history_df.filter(all_not_null("cluster", "first_term_gpa"))
    school_stats_df = valid_df.groupBy("cluster", SCHOOL).agg(
        F.count_distinct(PERSON).alias("students"),
        F.sum("copies").alias("n"),
        exact_mean("first_term_gpa").alias("mean"),
        F.var_pop("first_term_gpa").alias("variance"),
    )
    cluster_stats_df = school_stats_df.groupBy("cluster").agg(
        F.count("*").alias("schools"),
        F.sum("students").alias("students"),
        F.expr("sum(n * mean) / sum(n) AS mean_gpa"),
        F.expr("sum(n * mean * mean) / sum(n) AS mean_square"),
        F.expr("sum(n * variance) / sum(n) AS within"),
    )
    return cluster_stats_df.selectExpr(
        "cluster",
        "schools",
        "students",
        "mean_gpa",
        "within + greatest(mean_square - mean_gpa * mean_gpa, 0) AS total_variance",
        "within AS within_school_variance",
    )
