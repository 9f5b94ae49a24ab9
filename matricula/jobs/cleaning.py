"""Fix the data quality issues that audits find in the raw sources, and reconcile row counts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.functions.values import zero_if_null
from matricula.jobs.incremental import GRADE_PRECEDENCE
from matricula.jobs.tables import get_quarantine_table_name, get_storage_key
from matricula.operators.pieces import reduce_in_chunks
from matricula.operators.records import get_max_row_per_key
from matricula.parallel import map_concurrently
from matricula.sources import Extracts, Warehouse
from matricula.sources.schemas import SOURCE_KEYS
from matricula.sources.scratch import create_literal_table

# String columns that do not hold codes and are therefore not normalized.
_PASSTHROUGH_COLUMNS = ("id", "school_gpa", "gpa")

_REPORT_SCHEMA = (
    "source_table string, input_rows bigint, mended_rows bigint, quarantined_rows bigint, "
    "dropped_rows bigint, clean_rows bigint, conflicting_keys bigint"
)


def clean_sources(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Write a cleaned copy of each raw source under the same name, and return a per-table report.

    Codes are trimmed and uppercased, and empty codes become null. Rows left with a null key column
    are quarantined in their original form. Exact duplicates are dropped, and term GPAs are
    deduplicated to the latest posting. Other rows that share a key are all kept, and their keys
    are counted as conflicts.
    """
    extracts.check(SOURCE_KEYS)

    def clean_source(table: str) -> tuple:
        return table, *_clean_table(extracts.table(table), warehouse, table)

    spark = extracts.spark
    return create_literal_table(
        spark, map_concurrently(spark, clean_source, SOURCE_KEYS), _REPORT_SCHEMA
    )


def load_cleaned_extracts(extracts: Extracts, warehouse: Warehouse) -> Extracts:
    """Return the extracts with each raw source replaced by its cleaned warehouse copy."""
    return extracts.with_tables(
        **{table: warehouse.read(table) for table in SOURCE_KEYS}
    )


def _is_code_column(column: str, dtype: str) -> bool:
    return dtype == "string" and column not in _PASSTHROUGH_COLUMNS


def _trim_code(column: str, dtype: str) -> Column:
    return (
        F.nullif(F.trim(column), F.lit(""))
        if _is_code_column(column, dtype)
        else F.col(column)
    )


def _normalize_code(column: str, dtype: str) -> Column:
    value = _trim_code(column, dtype)
    return (
        F.translate(value, ascii_lowercase, ascii_uppercase)
        if _is_code_column(column, dtype)
        else value
    )


def _clean_table(
    raw_df: DataFrame, warehouse: Warehouse, table: str
) -> tuple[int, ...]:
    key = SOURCE_KEYS[table]
    storage_key = get_storage_key(raw_df)
    num_buckets = warehouse.buckets if storage_key else 1

    def deduplicate(df: DataFrame) -> DataFrame:
        if table == "frz_gpa_by_term":
            return get_max_row_per_key(df, key, GRADE_PRECEDENCE)
        return df.distinct()

    normalized_columns = {
        column: _normalize_code(column, dtype) for column, dtype in raw_df.dtypes
    }
    null_checks = (
        _trim_code(column, dtype).isNull()
        for column, dtype in raw_df.dtypes
        if column in key
    )
    has_null_key = F.array_contains(F.array(*null_checks), True)
    valid_df = raw_df.filter(~has_null_key).withColumns(normalized_columns)
    clean_df = reduce_in_chunks(valid_df, key[0], deduplicate, num_buckets)
    warehouse.replace(get_quarantine_table_name(table), raw_df.filter(has_null_key))
    warehouse.replace(table, clean_df, bucket_by=storage_key, placed=True)

    normalized_row = F.struct(
        *(value.alias(column) for column, value in normalized_columns.items())
    )
    n_input, n_changed = raw_df.agg(
        F.count("*"), F.count_if(F.struct("*") != normalized_row)
    ).first()
    n_quarantined = warehouse.read(get_quarantine_table_name(table)).count()
    stored_df = warehouse.read(table)
    counts_df = reduce_in_chunks(
        stored_df, key[0], lambda df: df.groupBy(*key).count(), num_buckets
    )
    n_clean, n_conflicts = counts_df.agg(
        zero_if_null(F.sum("count")), F.count_if(F.col("count") > 1)
    ).first()
    return (
        n_input,
        n_changed,
        n_quarantined,
        n_input - n_quarantined - n_clean,
        n_clean,
        n_conflicts,
    )
