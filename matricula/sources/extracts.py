"""Load the raw extracts and validate their schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from matricula.parallel import map_concurrently
from matricula.sources.footers import check_file_schemas
from matricula.sources.schemas import (
    EXTERNAL_FEATURE_TABLES,
    SCHEMAS,
    check_schema,
    get_schema_ddl,
)


def _make_extract_property(table: str) -> property:
    return property(lambda self: self.table(table), doc=f"The rows of ``{table}``.")


class Extracts:
    """The source tables for a run, each loaded and validated on first access.

    A table is read from ``<folder>/<table>.parquet``, a file or a folder of files, unless a
    DataFrame is passed under its name, as in ``institution=spark.table("schools")``.
    """

    profile = _make_extract_property("student_profile_pu")
    term_gpa = _make_extract_property("frz_gpa_by_term")
    education = _make_extract_property("previous_education")
    transcripts = _make_extract_property("secondary_school_subject")
    person_detail = _make_extract_property("person_detail_pu")
    schools = _make_extract_property("institution")
    clusters = _make_extract_property("high_school_clusters")
    calendar = _make_extract_property("academic_calendar")
    courses = _make_extract_property("course_base")
    aid = _make_extract_property("aid_features")
    school_context = _make_extract_property("hs_context_features")
    build_log = _make_extract_property("build_log")

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ):
        self.spark = spark
        self.folder = folder
        self._tables = {name: _cast_to_schema(name, df) for name, df in tables.items()}

    @classmethod
    def from_catalog(cls, spark: SparkSession, *databases: str) -> Extracts:
        """Load each available extract from the first of ``databases`` that contains it."""
        tables = {
            name: spark.table(f"{database}.{name}")
            for database in reversed(databases)
            for name in SCHEMAS
            if spark.catalog.tableExists(f"{database}.{name}")
        }
        return cls(spark, **tables)

    @classmethod
    def from_names(cls, spark: SparkSession, names: Iterable[str]) -> Extracts:
        """Load catalog tables by qualified name, keyed by their lowercase unqualified names."""
        tables = {}
        for name in names:
            if not spark.catalog.tableExists(name):
                raise LookupError(f"the catalog has no table {name}")
            tables[name.rpartition(".")[2].lower()] = spark.table(name)
        return cls(spark, **tables)

    def table(self, name: str) -> DataFrame:
        """Return an extract by name. Raises ``SchemaMismatch`` on a missing or mistyped column."""
        if name not in self._tables:
            self._tables[name] = self._open(name)
        return self._tables[name]

    def check(self, names: Iterable[str]) -> Extracts:
        """Load and validate extracts concurrently, so bad input fails a job before it writes."""
        pending = [name for name in dict.fromkeys(names) if name not in self._tables]
        map_concurrently(self.spark, self.table, pending)
        return self

    def with_tables(self, **tables: DataFrame) -> Extracts:
        """Return a copy with some tables overridden, for example with grades as of a past date."""
        updated = Extracts(self.spark, self.folder, **tables)
        updated._tables = self._tables | updated._tables
        return updated

    def _open(self, name: str) -> DataFrame:
        if self.folder is None:
            raise LookupError(
                f"extract {name} was not given, and there is no folder to read"
            )
        path = f"{self.folder}/{name}.parquet"
        raw_df = self.spark.read.parquet(path)
        if name in SCHEMAS:
            # Schema inference already read one footer, so only multi-file extracts need this check.
            if len(files := raw_df.inputFiles()) > 1:
                check_file_schemas(self.spark, name, files)
            check_schema(name, raw_df.schema)
        if _preserves_source_schema(name) or raw_df.dtypes == list(
            SCHEMAS[name].items()
        ):
            return raw_df
        return (
            self.spark.read.schema(get_schema_ddl(name))
            .parquet(path)
            .select(*SCHEMAS[name])
        )


def _preserves_source_schema(name: str) -> bool:
    return name not in SCHEMAS or name in EXTERNAL_FEATURE_TABLES


def _cast_to_schema(name: str, df: DataFrame) -> DataFrame:
    if name in SCHEMAS:
        check_schema(name, df.schema)
    if _preserves_source_schema(name):
        return df
    return df.selectExpr(
        *(f"CAST({c} AS {dtype}) AS {c}" for c, dtype in SCHEMAS[name].items())
    )
