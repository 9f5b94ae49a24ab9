"""Validate the schema of every file in an extract, on the executors.

Spark infers a folder's schema from one file and reads columns missing from other files as nulls,
so filters silently drop those rows. Each Parquet footer is checked against the declared schema.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from matricula.sources.folders import resolve_arrow_location
from matricula.sources.schemas import SCHEMAS, SchemaMismatch, describe_schema_errors
from matricula.sources.scratch import create_literal_table
from matricula.sources.shipping import ship_package


def check_file_schemas(spark: SparkSession, table: str, files: Sequence[str]) -> None:
    """Raise ``SchemaMismatch``, naming the file and column, if any file fails schema validation."""
    errors_df = _find_schema_errors(
        create_literal_table(spark, zip(files), "file string"), table
    )
    first_error, error_count = errors_df.agg(F.min("complaint"), F.count("*")).first()
    if error_count:
        raise SchemaMismatch(
            f"{first_error} ({error_count} of {len(files)} files differ)"
        )


def with_file_schema_check(stream_df: DataFrame, table: str) -> DataFrame:
    """Add schema validation to a file stream, failing an invalid micro-batch before it commits.

    Validation runs as a separate branch over the batch's files. It reads no data columns and adds
    no rows.
    """
    files_df = stream_df.where("_metadata.row_index = 0").select(
        F.col("_metadata.file_path").alias("file")
    )

    def validate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for error in _iter_schema_errors(batches, table):
            raise SchemaMismatch(error)
        return iter(())

    ship_package(stream_df.sparkSession)
    return stream_df.unionByName(files_df.mapInArrow(validate_files, stream_df.schema))


def _find_schema_errors(files_df: DataFrame, table: str) -> DataFrame:
    def emit_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = list(_iter_schema_errors(batches, table))
        yield pa.record_batch({"complaint": pa.array(errors, pa.string())})

    ship_package(files_df.sparkSession)
    return files_df.mapInArrow(emit_errors, "complaint string")


def _iter_schema_errors(batches: Iterator[pa.RecordBatch], table: str) -> Iterator[str]:
    expected = SCHEMAS[table]
    for file in (
        unquote(uri) for batch in batches for uri in batch["file"].to_pylist()
    ):
        file_system, path = resolve_arrow_location(file)
        # Partition columns are encoded in the folder names instead of the file footer.
        actual = {
            name: dtype
            for name, dtype in expected.items()
            if f"/{name}=" in path.lower()
        }
        for field in pq.read_schema(path, filesystem=file_system):
            if field.name.lower() in expected:
                dtype = from_arrow_type(field.type, prefer_timestamp_ntz=True)
                actual[field.name.lower()] = dtype.simpleString()
        if errors := describe_schema_errors(table, actual):
            yield f"{table}, file {file}: {errors}"
