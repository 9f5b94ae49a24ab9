"""Steps that read and write tables. Writes go to the shared checkpoint folder and are read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matricula.codes import EXTRACT_DATE, PERSON
from matricula.jobs.model_input import Snapshot, build_training_table
from matricula.plans import cohorts
from matricula.sources import Extracts, Warehouse
from matricula.sources.scratch import stage


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the enrolment extract, applying and validating its declared schema."""
    return Extracts(spark, folder).profile


def stage_result(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise the entrants' profile rows for reuse by downstream jobs."""
    return stage(cohorts.get_entrants(Extracts(spark, folder).profile), "entrants")


def write_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Write the previous education extract, then replace the table with its high-school rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace("education", Extracts(spark, folder).education)
    warehouse.replace(
        "education", warehouse.read("education").filter(cohorts.is_high_school())
    )
    return warehouse.read("education")


def write_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Write person details bucketed by person, so joins and aggregations on it avoid a shuffle."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        "person_detail", Extracts(spark, folder).person_detail, bucket_by=[PERSON]
    )
    return warehouse.read("person_detail")


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the labels and school context features as a date-stamped snapshot table."""
    snapshot = Snapshot(["ZYX"], EXTRACT_DATE)
    return build_training_table(
        Extracts(spark, folder), Warehouse.scratch(spark), snapshot
    )
