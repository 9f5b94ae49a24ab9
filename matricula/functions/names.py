"""Helpers for parsing, quoting and formatting table names."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, hardcoded so that table names do not depend on the locale.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def split_qualified_name(name: Column) -> tuple[Column, Column]:
    """Split ``schema.table`` on the first dot. Any further dots are part of the table name."""
    parts = F.split(name, r"\.", 2)
    return F.get(parts, 0), F.get(parts, 1)


def quoted(name: str) -> str:
    """Quote an identifier with backticks so Spark SQL treats it literally, including dots."""
    return "`" + name.replace("`", "``") + "`"


def format_date_suffix(date_column: str) -> Column:
    """Format a date column as a table name suffix, such as ``05_Mar_2020``."""
    return F.date_format(date_column, "dd_MMM_yyyy")


def format_dated_table_name(
    model: str, kind: str, sources: Sequence[str], run_date: date
) -> str:
    """Return a dated table name, such as ``demo_input_table_xyz_zyx_05_mar_2020``."""
    date_suffix = (
        f"{run_date.day:02d}_{_MONTHS[run_date.month - 1]}_{run_date.year:04d}"
    )
    return "_".join([model, kind, *sources, date_suffix]).lower()
