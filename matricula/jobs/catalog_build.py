"""Build jobs that read from and write to catalog tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.names import quoted
from matricula.jobs.model_input import Snapshot, build_training_table
from matricula.parallel import map_concurrently
from matricula.sources import Extracts, Warehouse
from matricula.sources.scratch import create_literal_table

_DESCRIPTION_SCHEMA = (
    "table_name string, column_name string, column_position int, data_type string, "
    "is_storage_key boolean, row_count bigint, null_count bigint"
)


def build_into_schema(
    spark: SparkSession, sources: Iterable[str], schema: str, snapshot: Snapshot
) -> list[str]:
    """Build tables in ``schema`` from the qualified names in ``sources``, and return their names.

    The label, feature and dated training tables are registered as catalog tables, bucketed by
    person. Existing tables with the same names are replaced only after all writes succeed, and
    other tables in the schema are unchanged. A missing or mistyped source fails before any write.
    """
    extracts = Extracts.from_names(spark, sources)
    warehouse = Warehouse.of_schema(spark, schema)
    build_training_table(extracts, warehouse, snapshot)
    tables = [*snapshot.own_tables, snapshot.name()]
    for table in tables:
        warehouse.expose(table, schema)
    return tables


def describe_tables(
    spark: SparkSession, schema: str, tables: Sequence[str]
) -> DataFrame:
    """Return each column's catalog metadata, with row and null counts from a table scan."""

    def describe_table(table: str) -> list[tuple]:
        qualified_name = f"{quoted(schema)}.{quoted(table)}"
        columns = spark.catalog.listColumns(qualified_name)
        count_exprs = (F.count(quoted(column.name)) for column in columns)
        row_count, *non_null_counts = (
            spark.table(qualified_name).agg(F.count("*"), *count_exprs).first()
        )
        return [
            (
                table,
                column.name,
                position,
                column.dataType,
                column.isBucket,
                row_count,
                row_count - non_null,
            )
            for position, (column, non_null) in enumerate(
                zip(columns, non_null_counts), start=1
            )
        ]

    descriptions = map_concurrently(spark, describe_table, tables)
    return create_literal_table(
        spark, [row for rows in descriptions for row in rows], _DESCRIPTION_SCHEMA
    )
