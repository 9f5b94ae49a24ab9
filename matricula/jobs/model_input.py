"""Publish a model's training and scoring tables under dated names."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame

from matricula.codes import PERSON
from matricula.functions.names import format_dated_table_name
from matricula.jobs import refresh
from matricula.jobs.tables import (
    LABEL_TABLE,
    TABLE_JOBS,
    Jobs,
    build_table,
    build_tables,
    check_inputs,
    get_storage_key,
)
from matricula.operators.assembly import JoinKey
from matricula.operators.joins import is_light
from matricula.parallel import map_concurrently
from matricula.plans.calendar import is_posted_before
from matricula.plans.training import JOIN_RULES, get_period_entrants, with_features
from matricula.sources import Extracts, Warehouse
from matricula.sources.warehouse import check_table_name

# The tables of each feature group, in the order in which their columns are added.
FEATURE_GROUPS = {
    "XYZ": ("personal_details", "hs_inst_gpa", "hs_core_gpa"),
    "ZYX": ("hs_context_features",),
}


@dataclass(frozen=True)
class Snapshot:
    """The definition of a model's input for one run date: its feature groups and table name.

    The label and feature tables may be built by one of the ``jobs``, or read from the warehouse or
    the extracts. ``join_rules`` override the join keys inferred from a table's schema, and
    ``exclude`` lists non-feature columns. Raises ``ValueError`` if ``sources`` is empty or contains
    an unknown or duplicate group.
    """

    sources: Sequence[str]
    run_date: date
    model: str = "demo"
    groups: Mapping[str, Sequence[str]] = field(default_factory=FEATURE_GROUPS.copy)
    label_table: str = LABEL_TABLE
    jobs: Jobs = field(default_factory=TABLE_JOBS.copy)
    join_rules: Mapping[str, Sequence[JoinKey]] = field(default_factory=JOIN_RULES.copy)
    exclude: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not self.sources:
            raise ValueError("name at least one feature group")
        if unknown := [source for source in self.sources if source not in self.groups]:
            raise ValueError(
                f"unknown feature groups {unknown}; choose from {list(self.groups)}"
            )
        if len(set(self.feature_tables)) < len(self.feature_tables):
            raise ValueError(f"the groups {list(self.sources)} would add a table twice")
        check_table_name(self.name())

    @property
    def feature_tables(self) -> list[str]:
        """The tables of the requested feature groups, in order, excluding the label table."""
        group_tables = (
            table for source in self.sources for table in self.groups[source]
        )
        return [table for table in group_tables if table != self.label_table]

    @property
    def tables(self) -> list[str]:
        """The label table and the feature tables."""
        return [self.label_table, *self.feature_tables]

    @property
    def own_tables(self) -> list[str]:
        """The subset of ``tables`` built by one of the ``jobs``."""
        return [table for table in self.tables if table in self.jobs]

    def assemble(
        self,
        base_df: DataFrame,
        tables: Mapping[str, DataFrame],
        even: bool = False,
        unskewed: Collection[str] = (),
    ) -> DataFrame:
        """Join the snapshot's features from ``tables`` onto ``base_df``."""
        features = {table: tables[table] for table in self.feature_tables}
        unique = [
            t
            for t in self.own_tables
            if self.jobs[t].unique and t not in self.join_rules
        ]
        return with_features(
            base_df, features, unique, even, self.join_rules, self.exclude, unskewed
        )

    def name(self, kind: str = "input_table") -> str:
        """Return the dated table name, so a rerun overwrites only the table for its run date."""
        return format_dated_table_name(self.model, kind, self.sources, self.run_date)


def publish(
    extracts: Extracts,
    warehouse: Warehouse,
    snapshot: Snapshot,
    output: Warehouse | None = None,
    notes: Mapping | None = None,
) -> DataFrame:
    """Join the stored feature tables onto the stored labels, write the result and read it back.

    The result is written to ``output``, which defaults to ``warehouse``. Tables that are not skewed
    by person are joined using their existing buckets.
    """
    tables = _load_tables(extracts, warehouse, snapshot, snapshot.tables)
    unskewed = _get_unskewed_tables(warehouse, snapshot, tables)
    even = snapshot.label_table in unskewed
    training_df = snapshot.assemble(
        tables[snapshot.label_table], tables, even, unskewed
    )
    return _store(training_df, output or warehouse, snapshot.name(), notes, even)


def publish_backdated(
    extracts: Extracts, warehouse: Warehouse, snapshot: Snapshot
) -> DataFrame:
    """Backfill a snapshot using only the grades posted before its run date.

    Tables that depend on grades are recomputed for this snapshot only. The others are read as
    stored, and no stored label or feature table is modified.
    """
    as_of_extracts = filter_grades_posted_before(extracts, snapshot.run_date)
    tables = _load_tables(extracts, warehouse, snapshot, snapshot.tables)
    for table in snapshot.own_tables:
        if "frz_gpa_by_term" in snapshot.jobs[table].reads:
            tables[table] = (
                snapshot.jobs[table].compute(as_of_extracts, snapshot.run_date).rows
            )
    training_df = snapshot.assemble(tables[snapshot.label_table], tables)
    return _store(training_df, warehouse, snapshot.name())


def filter_grades_posted_before(extracts: Extracts, cutoff: date) -> Extracts:
    """Return the extracts with only the grades known to have been posted before ``cutoff``."""
    return extracts.with_tables(
        frz_gpa_by_term=extracts.term_gpa.filter(is_posted_before(cutoff))
    )


def build_training_table(
    extracts: Extracts,
    warehouse: Warehouse,
    snapshot: Snapshot,
    output: Warehouse | None = None,
) -> DataFrame:
    """Rebuild the labels and all required feature tables from the extracts, then publish."""
    _check_external_tables(extracts, warehouse, snapshot)
    build_tables(
        extracts, warehouse, snapshot.own_tables, snapshot.run_date, snapshot.jobs
    )
    return publish(extracts, warehouse, snapshot, output)


def build_model_input(
    extracts: Extracts,
    sources: Sequence[str],
    location: str,
    wait_days: int,
    run_date: date,
    *,
    output: str | None = None,
    schema: str | None = None,
    tracked: Mapping[str, str] = refresh.TRACKED_TABLES,
    **snapshot_kwargs: object,
) -> DataFrame:
    """Run the daily job: refresh stale tables at ``location``, then publish the training table.

    Required tables that do not exist yet are also built, and fresh ones are reused. The training
    table is written to ``output``, which defaults to ``location``. If ``schema`` is given, it and
    the tables built for it are also registered in the catalog. ``snapshot_kwargs`` sets additional
    :class:`Snapshot` fields, such as ``groups``, ``jobs`` or ``join_rules``.
    """
    snapshot = Snapshot(sources, run_date, **snapshot_kwargs)
    warehouse = Warehouse(extracts.spark, location)
    jobs = snapshot.jobs
    _check_external_tables(extracts, warehouse, snapshot)
    statuses = refresh.check_table_freshness(
        extracts, warehouse, run_date, wait_days, tracked, jobs
    )
    to_rebuild = {
        refresh.table_of(status.qualified_name)
        for status in statuses
        if status.is_stale
    }
    to_rebuild |= {
        table for table in snapshot.own_tables if not warehouse.exists(table)
    }
    refresh.rebuild(extracts, warehouse, to_rebuild, run_date, tracked, jobs)
    destination = Warehouse(extracts.spark, output or location)
    training_df = publish(extracts, warehouse, snapshot, destination)
    if schema:
        destination.expose(snapshot.name(), schema)
        for table in snapshot.own_tables:
            warehouse.expose(table, schema)
    return training_df


def resume_training_table(
    extracts: Extracts,
    warehouse: Warehouse,
    snapshot: Snapshot,
    on_finished: Callable[[str], None] = lambda table: None,
) -> dict[str, int]:
    """Build and publish one table at a time, skipping those completed by an earlier run.

    Each table's commit records its snapshot and run number, so progress is durable and always
    consistent with the data. ``on_finished`` is called with the name of each newly completed table.
    Returns the number of the run that wrote each table.
    """
    _check_external_tables(extracts, warehouse, snapshot)
    check_inputs(extracts, snapshot.own_tables, snapshot.jobs)
    steps = [*snapshot.own_tables, snapshot.name()]
    run_by_table = {
        table: commit.notes["run"]
        for table in steps
        if (commit := warehouse.last_commit(table))
        and commit.notes.get("snapshot") == snapshot.name()
    }
    notes = {
        "snapshot": snapshot.name(),
        "run": max(run_by_table.values(), default=0) + 1,
    }
    for table in steps:
        if table in run_by_table:
            continue
        if table in snapshot.jobs:
            build_table(
                extracts, warehouse, table, snapshot.run_date, snapshot.jobs, notes
            )
        else:
            publish(extracts, warehouse, snapshot, notes=notes)
        run_by_table[table] = notes["run"]
        on_finished(table)
    return run_by_table


def build_scoring_table(
    extracts: Extracts, warehouse: Warehouse, snapshot: Snapshot, period: str
) -> DataFrame:
    """Publish the snapshot's features for the entrants of ``period``, with or without grades.

    The feature tables are rebuilt first, because even a recent one may predate these students'
    enrollment and have no features for them.
    """
    extracts.check(["student_profile_pu"])
    to_rebuild = [
        table for table in snapshot.own_tables if table != snapshot.label_table
    ]
    build_tables(extracts, warehouse, to_rebuild, snapshot.run_date, snapshot.jobs)
    tables = _load_tables(extracts, warehouse, snapshot, snapshot.feature_tables)
    scoring_df = snapshot.assemble(
        get_period_entrants(extracts.profile, period), tables, even=True
    )
    return _store(scoring_df, warehouse, snapshot.name("scoring_table"))


def _load_tables(
    extracts: Extracts, warehouse: Warehouse, snapshot: Snapshot, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables from the warehouse, falling back to the extracts for externally managed ones."""
    return {
        table: (
            warehouse.read(table)
            if table in snapshot.jobs or warehouse.exists(table)
            else extracts.table(table)
        )
        for table in tables
    }


def _get_unskewed_tables(
    warehouse: Warehouse, snapshot: Snapshot, tables: Mapping[str, DataFrame]
) -> list[str]:
    """Return all tables if each has few rows per person, else none: one hot key skews all joins."""

    def is_unskewed(table: str) -> bool:
        if not get_storage_key(tables[table]):
            return False
        is_declared_unique = table in snapshot.jobs and snapshot.jobs[table].unique
        return is_declared_unique or is_light(tables[table], PERSON)

    rules = (snapshot.join_rules.get(table) for table in snapshot.feature_tables)
    if any(rule and JoinKey(PERSON, PERSON) not in rule for rule in rules):
        return []
    return (
        list(tables)
        if all(map_concurrently(warehouse.spark, is_unskewed, tables))
        else []
    )


def _store(
    df: DataFrame,
    output: Warehouse,
    name: str,
    notes: Mapping | None = None,
    even: bool = False,
) -> DataFrame:
    output.replace(name, df, bucket_by=get_storage_key(df), even=even, notes=notes)
    return output.read(name)


def _check_external_tables(
    extracts: Extracts, warehouse: Warehouse, snapshot: Snapshot
) -> None:
    external_tables = [table for table in snapshot.tables if table not in snapshot.jobs]
    extracts.check(table for table in external_tables if not warehouse.exists(table))
