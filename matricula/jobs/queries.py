"""Preconfigured entry points that run the batch jobs on a folder of extracts.

Each runs as of the extract date, writes to a new warehouse in the cluster's shared folder
and returns results read back from that warehouse.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.audits.snapshots import compare_snapshots
from matricula.codes import ENTRY_PERIOD, EXTRACT_DATE, INCOMING_PERIOD, PERSON, SCHOOL
from matricula.jobs import (
    categories,
    cleaning,
    incremental,
    loading,
    model_input,
    refresh,
)
from matricula.jobs.model_input import Snapshot
from matricula.jobs.tables import LABEL_TABLE, TABLE_JOBS, build_table, build_tables
from matricula.operators.unions import union_all
from matricula.plans import standard
from matricula.plans.calendar import split_by_posting_date
from matricula.plans.percentiles import compute_gpa_percentiles
from matricula.sources import Extracts, Warehouse
from matricula.sources.scratch import stage

DEFAULT_SNAPSHOT = Snapshot(["XYZ"], EXTRACT_DATE)

# Run date of the earlier snapshot, and the cutoff from which postings are incremental updates.
EARLIER_RUN_DATE = date(2022, 6, 1)
UPDATES_SINCE = date(2024, 1, 1)


class _SimulatedFailure(Exception):
    """Raised to abort the first run of the restart simulation."""


def first_term_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``dep_var``: each entrant's first-term GPA and its nine threshold labels."""
    return _build_and_read_table(spark, folder, "dep_var")


def demographic_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``personal_details``: thirteen indicators of citizenship, gender and ethnicity."""
    return _build_and_read_table(spark, folder, "personal_details")


def hierarchical_prior_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``hs_inst_gpa``: prior entrants' mean GPA by school, with cluster/nation fallback."""
    return _build_and_read_table(spark, folder, "hs_inst_gpa")


def core_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``hs_core_gpa``: each person's highest core GPA at their latest high school."""
    return _build_and_read_table(spark, folder, "hs_core_gpa")


def school_gpa_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Build ``hs_gpa_percentile``: school GPA rank among prior entrants from the same school."""
    extracts, warehouse = _create_workspace(spark, folder)
    cohort_df = stage(
        standard.cohort(extracts).select(PERSON, ENTRY_PERIOD, SCHOOL, "hs_gpa"),
        "cohort",
    )
    ranks_df = compute_gpa_percentiles(cohort_df).select(
        PERSON, "peer_count", "gpa_percentile"
    )
    warehouse.replace("hs_gpa_percentile", ranks_df, bucket_by=[PERSON], even=True)
    return cohort_df.join(warehouse.read("hs_gpa_percentile"), PERSON)


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labels and the three feature tables, and publish them as one dated table."""
    extracts, warehouse = _create_workspace(spark, folder)
    return model_input.build_training_table(extracts, warehouse, DEFAULT_SNAPSHOT)


def scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the training table's features for the incoming cohort, which has no grades yet."""
    extracts, warehouse = _create_workspace(spark, folder)
    return model_input.build_scoring_table(
        extracts, warehouse, DEFAULT_SNAPSHOT, INCOMING_PERIOD
    )


def refresh_stale_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the tracked tables that are too old or from another period, and report on each."""
    extracts, warehouse = _create_workspace(spark, folder)
    return refresh.refresh_stale_tables(extracts, warehouse, EXTRACT_DATE, wait_days=0)


def model_input_build(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on stored tables: refresh stale ones, join both groups and publish."""
    extracts, warehouse = _create_workspace(spark, folder)
    build_tables(extracts, warehouse, TABLE_JOBS)
    return model_input.build_model_input(
        extracts, ["XYZ", "ZYX"], warehouse.location, wait_days=0, run_date=EXTRACT_DATE
    )


def publish_dated_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an earlier snapshot once and the current one twice, then count rows and persons."""
    extracts, warehouse = _create_workspace(spark, folder)
    output = Warehouse.scratch(spark)
    current_snapshot = Snapshot(["ZYX"], EXTRACT_DATE)
    earlier_snapshot = replace(current_snapshot, run_date=EARLIER_RUN_DATE)
    as_of_extracts = model_input.filter_grades_posted_before(extracts, EARLIER_RUN_DATE)
    model_input.build_training_table(
        as_of_extracts, warehouse, earlier_snapshot, output
    )
    model_input.publish(as_of_extracts, warehouse, current_snapshot, output)
    model_input.build_training_table(extracts, warehouse, current_snapshot, output)
    return union_all(
        output.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(PERSON).alias("persons"),
        )
        for table in output.tables()
    )


def training_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an earlier and the current training table, and compare them by entry period."""
    extracts, warehouse = _create_workspace(spark, folder)
    earlier_snapshot = replace(DEFAULT_SNAPSHOT, run_date=EARLIER_RUN_DATE)
    current_df = model_input.build_training_table(extracts, warehouse, DEFAULT_SNAPSHOT)
    return compare_snapshots(
        model_input.publish_backdated(extracts, warehouse, earlier_snapshot), current_df
    )


def training_table_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure after two tables, resume, and report which run wrote each table."""
    extracts, warehouse = _create_workspace(spark, folder)

    def abort_after_demographics(table: str) -> None:
        if table == "personal_details":
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        model_input.resume_training_table(
            extracts, warehouse, DEFAULT_SNAPSHOT, abort_after_demographics
        )
    reopened_warehouse = Warehouse(spark, warehouse.location)
    run_by_table = model_input.resume_training_table(
        extracts, reopened_warehouse, DEFAULT_SNAPSHOT
    )
    return union_all(
        reopened_warehouse.read(table).agg(
            F.lit(table).alias("table_name"),
            F.lit(run).alias("built_in_run"),
            F.count("*").alias("row_count"),
        )
        for table, run in run_by_table.items()
    )


def load_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight raw extracts into the warehouse and profile each column of the copies."""
    return loading.profile_columns(
        loading.load_sources(*_create_workspace(spark, folder))
    )


def clean_source_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize codes, quarantine null keys, deduplicate the sources and report the row counts."""
    return cleaning.clean_sources(*_create_workspace(spark, folder))


def gpa_text_to_number(spark: SparkSession, folder: str) -> DataFrame:
    """Parse manually entered school GPAs as numbers, quarantining invalid values."""
    return loading.convert_gpa_text(*_create_workspace(spark, folder))


def pivot_found_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each demographic attribute by the categories in the data, and describe the columns."""
    extracts, warehouse = _create_workspace(spark, folder)
    discovered_categories = categories.pivot_demographics(
        extracts.person_detail, warehouse
    )
    return categories.describe_wide_tables(warehouse, discovered_categories)


def merge_grade_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Create the current term GPA table, then upsert this year's postings into it."""
    extracts, warehouse = _create_workspace(spark, folder)
    initial_df, updates_df = split_by_posting_date(extracts.term_gpa, UPDATES_SINCE)
    incremental.upsert_grades(warehouse, initial_df, "initial")
    incremental.upsert_grades(warehouse, updates_df, f"since {UPDATES_SINCE}")
    return warehouse.read(incremental.CURRENT_TERM_GPA)


def incremental_label_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build labels from older grades, then append labels for this year's postings."""
    extracts, warehouse = _create_workspace(spark, folder)
    initial_df, updates_df = split_by_posting_date(extracts.term_gpa, UPDATES_SINCE)
    build_table(
        extracts.with_tables(frz_gpa_by_term=initial_df), warehouse, LABEL_TABLE
    )
    incremental.append_labels(
        warehouse, extracts.profile, updates_df, f"since {UPDATES_SINCE}"
    )
    return incremental.read_labels_with_origin(warehouse)


def incremental_prior_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write the school, cluster and nation statistics, then append two batches of later cohorts."""
    extracts, warehouse = _create_workspace(spark, folder)
    history_df = stage(standard.weighted_history(extracts), "history")
    period = F.col(ENTRY_PERIOD)
    batch_filters = {
        "until 2022": period < "202310",
        "2023": (period >= "202310") & (period < "202410"),
        "since 2024": period >= "202410",
    }
    for batch_id, condition in batch_filters.items():
        incremental.append_prior_stats(
            warehouse, history_df.filter(condition), batch_id
        )
    return incremental.read_prior_stats(warehouse)


def _create_workspace(spark: SparkSession, folder: str) -> tuple[Extracts, Warehouse]:
    return Extracts(spark, folder), Warehouse.scratch(spark)


def _build_and_read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    extracts, warehouse = _create_workspace(spark, folder)
    build_table(extracts, warehouse, table)
    return warehouse.read(table)
