"""Helpers for building small test tables and resolving their local paths."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from matricula.sources.schemas import SCHEMAS, get_schema_ddl
from matricula.sources.scratch import create_literal_table

_PARSERS = {
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def parse_rows(table: str, rows: Sequence[Sequence]) -> list[list]:
    """Parse the decimal, date and timestamp strings in ``rows`` using the table's schema."""
    parsers = [_PARSERS.get(dtype.split("(")[0]) for dtype in SCHEMAS[table].values()]
    return [
        [
            parse(value) if parse and value else value
            for parse, value in zip(parsers, row, strict=True)
        ]
        for row in rows
    ]


def make_extract(
    spark: SparkSession, table: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create an extract DataFrame from rows in the format accepted by :func:`parse_rows`."""
    return create_literal_table(spark, parse_rows(table, rows), get_schema_ddl(table))


def extracts(
    spark: SparkSession, rows_by_table: Mapping[str, Sequence[Sequence]]
) -> dict[str, DataFrame]:
    """Create one DataFrame per table with :func:`make_extract`, keyed by table name."""
    return {
        table: make_extract(spark, table, rows) for table, rows in rows_by_table.items()
    }


def beginner(person: int | None, period: str | None, campus: str = "PWL") -> tuple:
    """Build a profile row that belongs to both cohorts."""
    return person, period, "UG", "Y", campus, "B"


def make_high_school_row(
    person: int,
    school: str | None,
    gpa: str | None = None,
    graduated: str | None = None,
) -> tuple:
    """Build an education row for a high school."""
    return person, school, "H", graduated, gpa


def final_grade(
    person: int | None,
    period: str | None,
    gpa: str | None,
    posted: str | None = None,
    student_number: str | None = "0042",
) -> tuple:
    """Build a GPA row that qualifies for both labels and school means."""
    return person, student_number, period, gpa, "TERM_END", "UG", "I", posted


def local_path(location: str) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(urlparse(location).path)
