"""Detect student IDs that do not map to a unique person and outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import LABEL_GPA, PERSON, PROBATION
from matricula.operators.components import connected_components
from matricula.operators.joins import skew_join


def label_key_conflicts(labels: DataFrame) -> DataFrame:
    """Find ``pk1`` values with multiple label rows and summarize how those rows conflict."""
    has_conflict = F.coalesce(F.min(PROBATION) != F.max(PROBATION), F.lit(False))
    keyed_labels = labels.filter(F.isnotnull("pk1"))
    row_counts = keyed_labels.groupBy("pk1", PERSON, LABEL_GPA, PROBATION).agg(
        F.count("*").alias("copies")
    )
    return (
        row_counts.groupBy("pk1")
        .agg(
            F.sum("copies").alias("label_rows"),
            F.count_distinct(PERSON).alias("persons"),
            F.count_distinct(LABEL_GPA).alias("distinct_gpas"),
            has_conflict.alias("probation_conflict"),
        )
        .filter("label_rows > 1")
    )


def find_identity_groups(term_gpa: DataFrame) -> DataFrame:
    """Group persons into connected components linked transitively by shared student IDs.

    Persons who share a student ID are linked to the smallest person UID among them rather than
    pairwise. Only persons with a shared ID are included in the graph.
    """
    valid_df = term_gpa.filter(F.isnotnull(PERSON))
    id_pairs = valid_df.filter("id <> ''").select(PERSON, "id").distinct()
    shared_ids = (
        id_pairs.groupBy("id")
        .agg(F.min(PERSON).alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        skew_join(id_pairs, shared_ids, ["id"], "inner"), PERSON, "first_holder"
    )

    sizes = components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = skew_join(components, sizes, ["root"]).unionByName(
        sizes.withColumn("node", F.col("root"))
    )
    persons = valid_df.select(PERSON).distinct()
    return persons.join(
        members.withColumnRenamed("node", PERSON), PERSON, "left"
    ).selectExpr(
        PERSON,
        f"coalesce(root, {PERSON}) AS group_uid",
        "coalesce(size, 1) AS group_size",
    )
