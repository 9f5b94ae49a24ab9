"""Load the raw extracts into the warehouse and validate their manually entered GPAs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.gpa_text import parse_gpa, is_invalid_gpa
from matricula.jobs.tables import get_storage_key
from matricula.operators.unions import union_all
from matricula.parallel import map_concurrently
from matricula.sources import Extracts, Warehouse
from matricula.sources.schemas import SOURCE_KEYS
from matricula.sources.scratch import create_literal_table

GPA_TEXT_QUARANTINE = "gpa_text_quarantine"
GPA_TEXT_COLUMNS = {
    "previous_education": "school_gpa",
    "secondary_school_subject": "gpa",
}


class InvalidGpaError(ValueError):
    """Raised in strict mode when a GPA string cannot be parsed."""


def load_sources(
    extracts: Extracts, warehouse: Warehouse, tables: Iterable[str] = tuple(SOURCE_KEYS)
) -> dict[str, DataFrame]:
    """Copy extracts unchanged, bucketed by person where applicable, and return the copies.

    Pass the copies to :class:`Extracts` to run downstream jobs on them.
    """
    tables = list(tables)
    extracts.check(tables)

    def load_table(table: str) -> DataFrame:
        df = extracts.table(table)
        warehouse.replace(table, df, bucket_by=get_storage_key(df))
        return warehouse.read(table)

    return dict(zip(tables, map_concurrently(extracts.spark, load_table, tables)))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts per column, for reconciling copies."""
    spark = next(iter(tables.values())).sparkSession
    key = ["source_table", "column_name"]
    unpivoted_df = union_all(
        df.selectExpr(
            *(f"CAST({column} AS STRING) AS {column}" for column in df.columns)
        )
        .unpivot([], df.columns, "column_name", "value")
        .withColumn("source_table", F.lit(table))
        for table, df in tables.items()
    )
    value_counts_df = unpivoted_df.groupBy(*key, "value").agg(
        F.count("*").alias("copies")
    )
    # Add a zero-count row per column so that columns of empty tables still appear in the result.
    zero_counts_df = create_literal_table(
        spark,
        [(table, column, 0) for table, df in tables.items() for column in df.columns],
        "source_table string, column_name string, copies bigint",
    )
    return (
        union_all([value_counts_df, zero_counts_df])
        .groupBy(*key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(copies) FILTER (WHERE value IS NULL) AS null_count"),
            F.count("value").alias("distinct_count"),
        )
    )


def convert_gpa_text(
    extracts: Extracts, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Quarantine rows with invalid GPAs, and return each distinct string with its parsed value.

    With ``strict``, an invalid GPA raises :class:`InvalidGpaError` after the quarantine is written.
    """
    extracts.check(GPA_TEXT_COLUMNS)
    gpa_df = union_all(
        extracts.table(table)
        .withColumnRenamed(column, "gpa_text")
        .select(F.lit(table).alias("source_table"), "*")
        for table, column in GPA_TEXT_COLUMNS.items()
    ).filter(F.isnotnull("gpa_text"))
    warehouse.replace(GPA_TEXT_QUARANTINE, gpa_df.filter(is_invalid_gpa("gpa_text")))
    if strict and (invalid_row := warehouse.read(GPA_TEXT_QUARANTINE).first()):
        raise InvalidGpaError(
            f"unreadable GPA text {invalid_row.gpa_text!r} in {invalid_row.source_table}; "
            f"table {GPA_TEXT_QUARANTINE} lists all such rows"
        )
    counts_df = gpa_df.groupBy("source_table", "gpa_text").agg(
        F.count("*").alias("row_count")
    )
    return counts_df.select(
        "source_table",
        "gpa_text",
        parse_gpa("gpa_text").alias("gpa_value"),
        "row_count",
    )
