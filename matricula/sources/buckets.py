"""Read and write bucketed Parquet folders. Paths must be absolute.

Spark reads bucketing metadata only from a catalog, so each folder is registered on write as an
external table in a dedicated database. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matricula.functions.names import quoted
from matricula.session import get_shuffle_partitions
from matricula.sources.scratch import create_scratch_folder

REGISTRY_DATABASE = "matricula_buckets"


def write_buckets(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
    even: bool,
    prepartitioned: bool = False,
) -> None:
    """Write and register a new folder that is bucketed and sorted by ``keys``.

    Set ``even`` if the keys are not skewed, so that data just aggregated by them needs no extra
    shuffle. Otherwise, Spark may split a large bucket across several tasks and files.
    Set ``prepartitioned`` to skip repartitioning when each partition already holds few buckets.
    """
    if even and not prepartitioned:
        df = df.repartition(num_buckets, *keys)
    elif not prepartitioned:
        df = df.hint("rebalance", num_buckets, *map(F.col, keys))
    _create_registry(df.sparkSession)
    unregister_buckets(df.sparkSession, path)
    writer = df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
    writer.saveAsTable(_get_registry_table_name(path), format="parquet", path=path)


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a folder written by :func:`write_buckets` as a table bucketed by ``keys``.

    Registers the table again if it is missing, as happens with a session-scoped catalog.
    """
    if not spark.catalog.tableExists(_get_registry_table_name(path)):
        _create_registry(spark)
        register_table(
            spark, _get_registry_table_name(path), path, schema, keys, num_buckets
        )
    return spark.table(_get_registry_table_name(path))


def unregister_buckets(spark: SparkSession, path: str) -> None:
    """Drop a folder's catalog entry. Existing DataFrames remain readable."""
    spark.sql(f"DROP TABLE IF EXISTS {_get_registry_table_name(path)}")


def stage_bucketed(df: DataFrame, keys: Sequence[str], purpose: str) -> DataFrame:
    """Stage ``df`` bucketed by ``keys`` so that joins on those keys do not shuffle it.

    The keys must not be skewed. The files are kept until the application ends.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, purpose).path("rows")
    write_buckets(df, path, keys, get_shuffle_partitions(spark), even=True)
    staged_df = spark.table(_get_registry_table_name(path))
    unregister_buckets(spark, path)
    return staged_df


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int | None,
) -> None:
    """Register an external Parquet table, bucketed by ``keys`` if ``num_buckets`` is set."""
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    key_sql = ", ".join(map(quoted, keys))
    bucket_spec = (
        f"CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {num_buckets} BUCKETS"
        if num_buckets
        else ""
    )
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) "
        f"USING parquet {bucket_spec} LOCATION '{location}'"
    )


def _create_registry(spark: SparkSession) -> None:
    if not spark.catalog.databaseExists(REGISTRY_DATABASE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {REGISTRY_DATABASE}")


def _get_registry_table_name(path: str) -> str:
    return (
        f"{REGISTRY_DATABASE}.folder_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
    )
