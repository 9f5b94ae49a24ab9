"""Assertions that compare Spark results with literal rows or DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from matricula.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each extract in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        value_pairs = zip(actual_row, expected_row, strict=True)
        rows_match = actual_row == expected_row or all(
            _is_close(a, b, tolerance) for a, b in value_pairs
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as a DuckDB query."""
    with connect_duckdb(folder) as connection:
        cursor = connection.execute(sql)
        duckdb_types = [
            (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
        ]
        assert result.dtypes == [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_types
        ]
        assert_same_rows(result, cursor.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding errors cannot misalign rows."""
    floats = [value for value in row if isinstance(value, float)]
    return [
        "~" if isinstance(value, float) else _format_value(value) for value in row
    ], floats


def _format_value(value: object) -> str:
    return (
        format(value.normalize(), "f") if hasattr(value, "normalize") else repr(value)
    )


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
