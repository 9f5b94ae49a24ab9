"""Named Parquet tables with atomic commits.

Every write is an ordinary Spark write into a new version subfolder of the table. It is committed
by adding a small commit file that lists the subfolders that now make up the table::

    <location>/dep_var/000001/part-....parquet
    <location>/dep_var/000001/_commit.json

An interrupted job therefore leaves the previous version readable, and a table can be rewritten
from itself. Files are never overwritten or deleted, and an update writes only its own rows,
regardless of the table's size. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matricula.functions.names import quoted
from matricula.operators.records import get_max_row_per_key
from matricula.operators.unions import union_all
from matricula.session import get_shuffle_partitions
from matricula.sources.buckets import (
    unregister_buckets,
    read_buckets,
    register_table,
    write_buckets,
)
from matricula.sources.folders import Folder, generate_unique_name
from matricula.sources.scratch import create_literal_table, get_checkpoint_folder

logger = logging.getLogger(__name__)

_COMMIT_FILE = "_commit.json"
_TABLE_NAME_PATTERN = re.compile(r"[a-z0-9][a-z0-9_]*")


@dataclass(frozen=True)
class Commit:
    """Metadata describing the state of a table after a write.

    With an upsert ``key``, rows in later ``folders`` override earlier ones, and only the first
    folder is bucketed according to ``bucket_by`` and ``buckets``. Without a key, the folders are
    unioned and share the same layout. ``batches`` maps each batch name to its last applied step.
    """

    folders: list[str]
    schema: dict
    bucket_by: list[str] = field(default_factory=list)
    buckets: int | None = None
    key: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class Warehouse:
    """A collection of versioned tables under one root location.

    ``buckets`` is the bucket count for bucketed tables. It defaults to the session's shuffle
    partition count, so these tables can join each other, or shuffled data, without another shuffle.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or get_shuffle_partitions(spark)
        self._folder = Folder(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared checkpoint folder."""
        return cls(
            spark, f"{get_checkpoint_folder(spark)}/{generate_unique_name('warehouse')}"
        )

    @classmethod
    def of_schema(cls, spark: SparkSession, schema: str) -> Warehouse:
        """Return a catalog schema's warehouse, in a subfolder that cannot collide with a table."""
        if not spark.catalog.databaseExists(schema):
            raise LookupError(f"the catalog has no schema {schema}")
        return cls(
            spark,
            f"{spark.catalog.getDatabase(schema).locationUri}/matricula.warehouse",
        )

    @property
    def location(self) -> str:
        """The root folder of the warehouse."""
        return self._folder.location

    def tables(self) -> list[str]:
        """Return the names of all committed tables."""
        return [
            n
            for n in self._folder.names()
            if _TABLE_NAME_PATTERN.fullmatch(n) and self.exists(n)
        ]

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one commit."""
        return self.last_commit(name) is not None

    def last_commit(self, name: str) -> Commit | None:
        """Return the table's latest commit, or ``None`` if it has none."""
        for version in reversed(self._versions(name)):
            commit_path = f"{name}/{version}/{_COMMIT_FILE}"
            if self._folder.exists(commit_path):
                return Commit(**json.loads(self._folder.read_text(commit_path)))
        return None

    def superseded(self, name: str) -> list[str]:
        """Return paths of superseded and aborted writes, which a retention policy may delete."""
        active = self._require(name).folders
        latest_version = max(map(int, active), default=0)
        obsolete = [
            v
            for v in self._versions(name)
            if int(v) < latest_version and v not in active
        ]
        return [self._folder.path(f"{name}/{version}") for version in obsolete]

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of the table at its latest commit, unaffected by later writes."""
        return self._read(name, self._require(name))

    def read_apart(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the last full write and the rows appended since as separate DataFrames."""
        commit = self._require(name)
        if commit.key:
            raise ValueError(
                f"table {name} is kept by key {commit.key}, not appended to"
            )
        parts = commit.folders[:1], commit.folders[1:]
        base_df, appended_df = (
            self._read(name, replace(commit, folders=part)) for part in parts
        )
        return base_df, appended_df

    def expose(self, name: str, schema: str) -> None:
        """Register the current snapshot in the catalog with the same name and bucketing."""
        commit = self._require(name)
        if len(commit.folders) != 1:
            raise ValueError(
                f"table {name} must be compacted before a catalog can hold it"
            )
        full_name = f"{quoted(schema)}.{name}"
        catalog = self.spark.catalog
        if catalog.tableExists(full_name):
            object_type = (
                "VIEW" if catalog.getTable(full_name).tableType == "VIEW" else "TABLE"
            )
            self.spark.sql(f"DROP {object_type} {full_name}")
        [path], table_schema = self._paths(name, commit), StructType.fromJson(
            commit.schema
        )
        register_table(
            self.spark, full_name, path, table_schema, commit.bucket_by, commit.buckets
        )

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists(name):
            self._commit(name, self._next_version(name), Commit([], schema.jsonValue()))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        bucket_by: Sequence[str] = (),
        even: bool = False,
        placed: bool = False,
        notes: Mapping | None = None,
    ) -> None:
        """Replace the entire table, optionally bucketing and sorting it by a join key.

        Set ``even`` if the keys are evenly distributed (e.g. unique), which can save a shuffle.
        Set ``placed`` to skip shuffling if each partition already holds only a few buckets.
        ``notes`` are saved as commit metadata. The record of applied batches is preserved.
        """
        previous = self.last_commit(name) or Commit([], {})
        commit = self._write(name, rows, list(bucket_by), self.buckets, even, placed)
        commit = replace(commit, batches=previous.batches, notes=dict(notes or {}))
        self._commit(name, commit.folders[-1], commit)
        for path in self._paths(name, previous) if previous.buckets else ():
            unregister_buckets(self.spark, path)

    def compact(self, name: str) -> bool:
        """Compact a table and its updates into a single folder for faster reads.

        Updates never trigger compaction automatically. Returns whether the table was compacted.
        """
        commit = self._require(name)
        if len(commit.folders) > 1:
            rows = self._read(name, commit)
            even = bool(commit.key)
            self.replace(
                name, rows, bucket_by=commit.bucket_by, even=even, notes=commit.notes
            )
        return len(commit.folders) > 1

    def append(self, name: str, rows: DataFrame, *, batch: str, step: int = 0) -> bool:
        """Append rows idempotently, skipping the write if ``batch`` has already reached ``step``.

        Only ``rows`` are written, using the table's existing bucketing.
        A multi-batch writer, such as a stream, reuses one ``batch`` name and increments ``step``.
        Returns whether the rows were appended.
        """
        return self._add(name, rows, [], batch, step)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        *,
        key: Sequence[str],
        batch: str,
        step: int = 0,
    ) -> bool:
        """Upsert rows by ``key``, with the same idempotency and return value as :meth:`append`.

        Keys must be unique in ``rows`` and not null. The base data is bucketed by the key, so
        merging updates never shuffles it.
        """
        return self._add(name, rows, list(key), batch, step)

    def _add(
        self, name: str, rows: DataFrame, key: list[str], batch: str, step: int
    ) -> bool:
        prev = self.last_commit(name) or Commit([], rows.schema.jsonValue())
        if step <= prev.batches.get(batch, -1):
            return False
        expected = StructType.fromJson(prev.schema).simpleString()
        actual = rows.schema.simpleString()
        if expected != actual:
            raise ValueError(f"table {name} holds {expected}, not {actual}")
        if len(prev.folders) > 1 and prev.key != key:
            raise ValueError(f"table {name} is kept by key {prev.key}, not {key}")
        if not prev.folders:
            commit = self._write(name, rows, key, self.buckets, even=True)
        else:
            by = prev.bucket_by if prev.buckets and not key else []
            increment = self._write(name, rows, by, prev.buckets)
            commit = replace(prev, folders=prev.folders + increment.folders)
        commit = replace(
            commit, key=key, batches=prev.batches | {batch: step}, notes=prev.notes
        )
        self._commit(name, commit.folders[-1], commit)
        return True

    def _write(
        self,
        name: str,
        rows: DataFrame,
        by: list[str],
        buckets: int | None,
        even: bool = False,
        placed: bool = False,
    ) -> Commit:
        """Write a new version folder and return commit metadata that references only that folder."""
        version = self._next_version(name)
        path = self._folder.path(f"{name}/{version}")
        if not by:
            rows.write.parquet(path)
            return Commit([version], rows.schema.jsonValue())
        write_buckets(rows, path, by, buckets, even, placed)
        return Commit([version], rows.schema.jsonValue(), by, buckets)

    def _read(self, name: str, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        paths = self._paths(name, commit)
        reader = self.spark.read.schema(schema)

        def read_folders(folders: Sequence[str]) -> DataFrame:
            if not commit.buckets:
                return reader.parquet(*folders)
            layout = schema, commit.bucket_by, commit.buckets
            return union_all(
                read_buckets(self.spark, path, *layout) for path in folders
            )

        if not paths:
            return create_literal_table(self.spark, [], schema.toDDL())
        if not commit.key or len(paths) == 1:
            return read_folders(paths)
        return _apply_upserts(
            read_folders(paths[:1]), reader.parquet(*paths[1:]), commit.key
        )

    def _paths(self, name: str, commit: Commit) -> list[str]:
        return [self._folder.path(f"{name}/{version}") for version in commit.folders]

    def _commit(self, name: str, version: str, commit: Commit) -> None:
        self._folder.write_text(
            f"{name}/{version}/{_COMMIT_FILE}", json.dumps(asdict(commit))
        )
        logger.info("committed version %s of %s", version, self._folder.path(name))

    def _next_version(self, name: str) -> str:
        return f"{max(map(int, self._versions(name)), default=0) + 1:06d}"

    def _require(self, name: str) -> Commit:
        commit = self.last_commit(name)
        if commit is None:
            raise LookupError(f"there is no finished table {name} in {self.location}")
        return commit

    def _versions(self, name: str) -> list[str]:
        check_table_name(name)
        return sorted((v for v in self._folder.names(name) if v.isdecimal()), key=int)


def check_table_name(name: str) -> None:
    """Raise ``ValueError`` unless ``name`` is safe as both a folder name and a SQL identifier."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a table name holds lower-case letters, digits and underscores: {name!r}"
        )


def _apply_upserts(
    base: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Merge ``updates`` into ``base``, taking each key's row from the highest version folder."""
    version = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2)).cast("int")
    changes = get_max_row_per_key(
        updates.withColumn("_version", version), key, ["_version"]
    )
    changes = changes.drop("_version")
    return (
        base.join(changes, list(key), "left_anti")
        .unionByName(changes)
        .select(base.columns)
    )
