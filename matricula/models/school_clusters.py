"""Cluster schools using transcript data and fill in missing cluster assignments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import CORE_SUBJECT, PERSON, SCHOOL, SCHOOL_SCALE_MAX
from matricula.functions.gpa_text import parse_gpa
from matricula.functions.values import exact_mean
from matricula.operators.joins import BLOCK_ROWS, cross_join_blocks
from matricula.plans.cohorts import is_real_school
from matricula.sources.scratch import stage

PROFILE_SUBJECTS = ("CORE", "ENGL", "MATH")


def learn_clusters(
    transcripts: DataFrame, n_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster schools with k-means on mean core GPA and log size, both standardised."""
    core_grades = _filter_valid_grades(transcripts, [CORE_SUBJECT]).filter(
        F.isnotnull(PERSON)
    )
    schools = core_grades.groupBy(SCHOOL).agg(
        F.count_distinct(PERSON).alias("students"),
        exact_mean("gpa").alias("mean_core_gpa"),
    )
    schools = stage(schools, "schools")

    features = [F.col("mean_core_gpa"), F.ln("students")]
    moments = (
        F.struct(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
        for x in features
    )
    standardised = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, schools.agg(*moments).first())
        if stddev
    ]
    if not standardised:
        return schools.withColumn("cluster", F.lit(0))
    features_df = schools.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(k=n_clusters, seed=seed, tol=0.01, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def assign_unclustered(
    transcripts: DataFrame,
    clusters: DataFrame,
    subjects: Sequence[str] = PROFILE_SUBJECTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each unclustered school to the nearest centroid by mean GPA in ``subjects``.

    A centroid is the mean GPA vector of a cluster's schools. Schools missing any subject are
    excluded. Ties are broken by the lowest cluster id.
    """
    feature_cols = [f"axis_{position}" for position in range(len(subjects))]
    subject_means = (
        exact_mean(F.when(F.col("subject") == subject, F.col("gpa"))).alias(col)
        for subject, col in zip(subjects, feature_cols)
    )
    profiles = (
        _filter_valid_grades(transcripts, subjects)
        .groupBy(SCHOOL)
        .agg(*subject_means)
        .dropna()
    )
    profiles = stage(profiles, "points")

    assignments = clusters.select(SCHOOL, "cluster").dropna().distinct()
    # Sum as decimals so that equal centroids compare exactly equal, regardless of row order.
    centroid_exprs = (
        exact_mean(F.col(col).cast("decimal(22,18)")).alias(col) for col in feature_cols
    )
    centroids = stage(
        assignments.join(profiles, SCHOOL).groupBy("cluster").agg(*centroid_exprs),
        "centres",
    )

    squared_distance = " + ".join(f"pow({col} - c.{col}, 2)" for col in feature_cols)
    distances = f"transform(centres, c -> struct(sqrt({squared_distance}) AS distance, c.cluster))"
    return (
        cross_join_blocks(
            profiles.join(assignments, SCHOOL, "left_anti"),
            centroids,
            "centres",
            block_rows,
        )
        .groupBy(SCHOOL)
        .agg(F.expr(f"min(array_min({distances})) AS nearest"))
        .select(SCHOOL, "nearest.cluster", "nearest.distance")
    )


def _filter_valid_grades(transcripts: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Keep rows for real schools in ``subjects`` that have a numeric GPA on the standard scale."""
    grades = transcripts.filter(is_real_school() & F.col("subject").isin(*subjects))
    grades = grades.withColumn("gpa", parse_gpa("gpa"))
    return grades.filter(F.col("gpa").between(0, SCHOOL_SCALE_MAX))
