"""Scratch storage in the shared checkpoint folder, plus caching and literal table helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matricula.sources.folders import TemporaryFolder


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="matricula-")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Where it is unset, a local session gets a temporary folder and a cluster gets an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a subfolder of the checkpoint folder for this application's temporary files."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark), purpose)


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise ``rows`` in the checkpoint folder and return the staged copy.

    Use this to reuse a result across jobs or to truncate lineage in a loop. Unlike a cache, the
    copy survives executor loss, is read with column pruning and gives Spark a known size.
    """
    return _materialise(create_scratch_folder(rows.sparkSession, purpose), rows)


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage ``rows`` as :func:`stage` does, and delete the copy when the context exits."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _materialise(folder, rows)
    finally:
        folder.discard()


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest iteration.

    When used as a context manager, it also deletes the final checkpoint on exit.
    """

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._latest: TemporaryFolder | None = None

    def __enter__(self) -> IterationCheckpointer:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._replace(None)

    def store(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows``, then delete the previous checkpoint, which ``rows`` may depend on."""
        folder = create_scratch_folder(rows.sparkSession, self._purpose)
        staged_df = _materialise(folder, rows)
        self._replace(folder)
        return staged_df

    def _replace(self, folder: TemporaryFolder | None) -> None:
        if self._latest:
            self._latest.discard()
        self._latest = folder


def _materialise(folder: TemporaryFolder, rows: DataFrame) -> DataFrame:
    rows.write.parquet(folder.path("rows"))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path("rows"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context for iterative model fitting. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, e.g. for settings or a job summary."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
