"""Predefined approximate queries over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matricula.codes import PERSON
from matricula.sketches import persons, transcripts
from matricula.sources import Extracts, Warehouse
from matricula.sources.schemas import SCHEMAS


def approx_prior_student_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per course and period, then merge them to estimate prior student counts."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "course_sketches",
        persons.build_course_sketches(Extracts(spark, folder).courses),
    )
    return persons.estimate_prior_students(warehouse.read("course_sketches"))


def approx_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate person overlap between extract pairs to predict feature coverage without a join."""
    table_names = [table for table, columns in SCHEMAS.items() if PERSON in columns]
    extracts = Extracts(spark, folder).check(table_names)
    return persons.estimate_person_overlap(
        {name: extracts.table(name) for name in table_names}
    )


def approx_gpa_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate GPA quantiles per school and subject to identify non-standard grading scales."""
    return transcripts.estimate_gpa_quantiles(Extracts(spark, folder).transcripts)


def approx_heavy_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent school codes in the transcripts, including placeholder codes."""
    return transcripts.find_heavy_hitter_schools(Extracts(spark, folder).transcripts)
