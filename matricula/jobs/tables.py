"""Jobs that build the label table and the three feature tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from matricula.codes import PERSON, SCHOOL
from matricula.functions.gpa_text import is_invalid_gpa
from matricula.parallel import map_concurrently
from matricula.plans import school_means, schools
from matricula.plans.demographics import demographic_indicators
from matricula.plans.labels import first_term_labels
from matricula.sources import Extracts, Warehouse
from matricula.sources.scratch import stage


class TableOutput(NamedTuple):
    """A job's output rows and any source rows it quarantined."""

    rows: DataFrame
    quarantined: DataFrame | None = None


@dataclass(frozen=True)
class TableJob:
    """A table's input extracts and the function that computes it for a run date.

    Set ``unique`` if the table has one row per person, to avoid unnecessary shuffles.
    """

    reads: tuple[str, ...]
    compute: Callable[[Extracts, date], TableOutput]
    unique: bool = False


Jobs = Mapping[str, TableJob]


def _build_labels(data: Extracts, run_date: date) -> TableOutput:
    return TableOutput(first_term_labels(data.profile, data.term_gpa))


def _build_demographics(data: Extracts, run_date: date) -> TableOutput:
    return TableOutput(demographic_indicators(data.person_detail))


def _build_school_means(data: Extracts, run_date: date) -> TableOutput:
    history = school_means.SchoolHistory.of(data).staged()
    invalid_gpa_df = history.cohort.filter("hs_gpa IS NULL AND school_gpa IS NOT NULL")
    return TableOutput(
        history.features(),
        invalid_gpa_df.select(PERSON, SCHOOL, schools.GRAD_DATE, "school_gpa"),
    )


def _build_core_gpa(data: Extracts, run_date: date) -> TableOutput:
    core_df = stage(
        schools.filter_core_transcripts(
            data.transcripts, schools.latest_school(data.education)
        ),
        "core",
    )
    return TableOutput(
        schools.aggregate_max_core_gpa(core_df).drop("core_rows"),
        core_df.filter(is_invalid_gpa("gpa")),
    )


LABEL_TABLE = "dep_var"

TABLE_JOBS = {
    LABEL_TABLE: TableJob(("student_profile_pu", "frz_gpa_by_term"), _build_labels),
    "personal_details": TableJob(
        ("person_detail_pu",), _build_demographics, unique=True
    ),
    "hs_inst_gpa": TableJob(
        school_means.SOURCE_TABLES, _build_school_means, unique=True
    ),
    "hs_core_gpa": TableJob(
        ("previous_education", "secondary_school_subject"), _build_core_gpa, unique=True
    ),
}


def get_quarantine_table_name(table: str) -> str:
    """Return the name of the table that stores the rejected source rows for ``table``."""
    return f"{table}_quarantine"


def check_inputs(
    extracts: Extracts, tables: Iterable[str], jobs: Jobs = TABLE_JOBS
) -> None:
    """Validate the schema of every input extract for the given tables."""
    extracts.check(source for table in tables for source in jobs[table].reads)


def build_table(
    extracts: Extracts,
    warehouse: Warehouse,
    table: str,
    run_date: date | None = None,
    jobs: Jobs = TABLE_JOBS,
    notes: Mapping | None = None,
) -> None:
    """Build and overwrite one table as of ``run_date`` (default: today).

    Quarantined rows are written first. The table is bucketed by its person column, if present.
    """
    check_inputs(extracts, [table], jobs)
    job = jobs[table]
    output_df, quarantined_df = job.compute(extracts, run_date or date.today())
    if quarantined_df is not None:
        warehouse.replace(get_quarantine_table_name(table), quarantined_df)
    warehouse.replace(
        table,
        output_df,
        bucket_by=get_storage_key(output_df),
        even=job.unique,
        notes=notes,
    )


def build_tables(
    extracts: Extracts,
    warehouse: Warehouse,
    tables: Iterable[str],
    run_date: date | None = None,
    jobs: Jobs = TABLE_JOBS,
    on_success: Callable[[str], None] = lambda table: None,
) -> None:
    """Validate all input schemas, then build and overwrite the tables concurrently."""
    tables = list(tables)
    check_inputs(extracts, tables, jobs)

    def build(table: str) -> None:
        build_table(extracts, warehouse, table, run_date, jobs)
        on_success(table)

    map_concurrently(extracts.spark, build, tables)


def get_storage_key(df: DataFrame) -> list[str]:
    """Return the bucketing columns: the person column if present, otherwise an empty list."""
    return [column for column in df.columns if column.lower() == PERSON]
