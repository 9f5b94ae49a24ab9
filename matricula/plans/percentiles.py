"""Within-school GPA percentile ranks, independent of the grading scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, MIN_SUPPORT, PERSON, SCHOOL
from matricula.functions.values import zero_if_null
from matricula.operators.joins import skew_join
from matricula.operators.temporal import before_now


def compute_gpa_percentiles(
    cohort: DataFrame, more_than: int = MIN_SUPPORT
) -> DataFrame:
    """Compute each beginner's high school GPA percentile among prior entrants from that school.

    ``peer_count`` is the number of prior entrants with a GPA. ``gpa_percentile`` is the fraction
    with a lower GPA, counting ties as half; it requires more than ``more_than`` peers.

    To avoid a student-level self-join, counts per school, period and GPA are joined to the school's
    later periods. A running sum over the distinct GPAs then gives the ranks.
    """
    intake_keys = [SCHOOL, ENTRY_PERIOD]
    gpa_keys = [SCHOOL, ENTRY_PERIOD, "hs_gpa"]
    gpa_counts = cohort.groupBy(*gpa_keys).agg(F.count("hs_gpa").alias("n"))
    prior_count = zero_if_null(F.sum("n").over(before_now([SCHOOL], ENTRY_PERIOD)))
    peer_counts = gpa_counts.groupBy(*intake_keys).agg(F.sum("n").alias("n"))
    peer_counts = peer_counts.select(*intake_keys, prior_count.alias("peer_count"))

    nonzero_counts = gpa_counts.filter("n > 0").withColumnRenamed(
        ENTRY_PERIOD, "entered"
    )
    cumulative_count = F.sum("equal").over(
        Window.partitionBy(*intake_keys).orderBy("hs_gpa")
    )
    percentiles = (
        skew_join(
            nonzero_counts,
            peer_counts.filter(F.col("peer_count") > more_than),
            [SCHOOL],
            "inner",
        )
        .filter(F.col("entered") <= F.col(ENTRY_PERIOD))
        .groupBy(*gpa_keys, "peer_count")
        .agg(F.expr(f"sum(IF(entered < {ENTRY_PERIOD}, n, 0)) AS equal"))
        .withColumn(
            "gpa_percentile",
            (cumulative_count - F.col("equal") / 2) / F.col("peer_count"),
        )
        .select(*gpa_keys, "gpa_percentile")
    )
    students = cohort.select(PERSON, ENTRY_PERIOD, SCHOOL, "hs_gpa")
    return skew_join(
        skew_join(students, peer_counts, intake_keys), percentiles, gpa_keys
    )
