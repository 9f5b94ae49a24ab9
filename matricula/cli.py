"""Command-line interface for the recurring jobs and built-in queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from matricula.catalog import get_all_queries
from matricula.jobs import (
    catalog_build,
    cleaning,
    incremental,
    loading,
    model_input,
    refresh,
)
from matricula.jobs.configuration import Configuration
from matricula.jobs.model_input import Snapshot
from matricula.models import jobs as model_jobs
from matricula.session import start_session
from matricula.sources import Extracts, Warehouse
from matricula.streaming.jobs import STREAM_JOBS

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matricula").setLevel(logging.INFO)
    try:
        options.command(options)
    except (ValueError, LookupError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _build(options: argparse.Namespace) -> None:
    """Refresh stale tables and publish the training table for the run date."""
    snapshot = _create_snapshot(options)
    training_df = model_input.build_model_input(
        _create_extracts(options),
        options.sources,
        options.warehouse,
        options.wait_days,
        options.run_date,
        output=options.publish_to,
        schema=options.database,
        model=options.model,
    )
    print(f"published {snapshot.name()} with {training_df.count()} rows")


def _publish(options: argparse.Namespace) -> None:
    """Build the model tables defined in a config file, reading from and writing to the catalog."""
    config = Configuration.read(options.config)
    snapshot = config.snapshot(options.sources, options.run_date)
    source_tables = config.tables
    schema = options.schema
    for table in catalog_build.build_into_schema(
        _get_or_create_session(), source_tables, schema, snapshot
    ):
        print(f"published {schema}.{table}")


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild all tables for the run date and publish; rerun to resume after an interruption."""
    snapshot = _create_snapshot(options)
    model_input.resume_training_table(
        *_create_workspace(options),
        snapshot,
        on_finished=lambda table: print(f"finished {table}"),
    )


def _score(options: argparse.Namespace) -> None:
    """Publish the scoring table for one period's entrants; grades are not required."""
    snapshot = _create_snapshot(options)
    scoring_df = model_input.build_scoring_table(
        *_create_workspace(options), snapshot, options.period
    )
    print(f"published {snapshot.name('scoring_table')} with {scoring_df.count()} rows")


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild stale warehouse tables."""
    report = refresh.refresh_stale_tables(
        *_create_workspace(options), options.run_date, options.wait_days
    )
    report.show(MAX_DISPLAY_ROWS, truncate=False)


def _load(options: argparse.Namespace) -> None:
    """Load the raw extracts into the warehouse and profile the loaded tables."""
    loaded_tables = loading.load_sources(*_create_workspace(options))
    loading.profile_columns(loaded_tables).show(MAX_DISPLAY_ROWS, truncate=False)


def _clean(options: argparse.Namespace) -> None:
    """Clean up misspelled codes, null keys and duplicates in the extracts and save the result."""
    cleaning.clean_sources(*_create_workspace(options)).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _update(options: argparse.Namespace) -> None:
    """Append labels for newly posted grades to the label table; idempotent per batch."""
    extracts, warehouse = _create_workspace(options)
    new_grades = Extracts(extracts.spark, options.postings).term_gpa
    incremental.append_labels(warehouse, extracts.profile, new_grades, options.batch)


def _compact(options: argparse.Namespace) -> None:
    """Compact tables with accumulated updates; must not run concurrently with other writers."""
    warehouse = Warehouse(_get_or_create_session(), options.warehouse)
    for table in options.tables:
        print(
            f"compacted {table}"
            if warehouse.compact(table)
            else f"{table} has had no updates"
        )


def _advise(options: argparse.Namespace) -> None:
    """Train and save the GPA model, and publish predictions for one period's entrants."""
    predictions = model_jobs.publish_advising_list(
        *_create_workspace(options), options.period, options.run_date, options.model
    )
    predictions.groupBy("needs_advising").count().show()


def _tune(options: argparse.Namespace) -> None:
    """Validate probation models on cohorts from the given period onward and save the best model."""
    report = model_jobs.tune_probation_model(
        *_create_workspace(options), options.period
    )
    report.show(MAX_DISPLAY_ROWS, truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """Update a streaming table from files in the inbox directory, once or continuously."""
    stream = STREAM_JOBS[options.stream].open(
        options.inbox, *_create_workspace(options)
    )
    stream.start(options.every).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query and show its first rows or write the full result as Parquet."""
    result = get_all_queries()[options.name](_get_or_create_session(), options.extracts)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in get_all_queries().items():
        print(f"{name:34}{query.__doc__.splitlines()[0]}")


def _get_or_create_session() -> SparkSession:
    """Return the caller's active Spark session unchanged, or start one if there is none."""
    return SparkSession.getActiveSession() or start_session()


def _create_extracts(options: argparse.Namespace) -> Extracts:
    return Extracts(_get_or_create_session(), options.extracts)


def _create_workspace(options: argparse.Namespace) -> tuple[Extracts, Warehouse]:
    extracts = _create_extracts(options)
    return extracts, Warehouse(extracts.spark, options.warehouse)


def _create_snapshot(options: argparse.Namespace) -> Snapshot:
    return Snapshot(options.sources, options.run_date, options.model)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": {"choices": list(get_all_queries()), "metavar": "NAME"},
        "stream": {"choices": list(STREAM_JOBS)},
        "--inbox": {
            "required": True,
            "help": "folder with one subfolder of files per extract",
        },
        "--every": {"help": "keep running with this interval, such as '5 minutes'"},
        "--publish-to": {"help": "folder for the training table, if not the warehouse"},
        "--database": {
            "help": "catalog database in which to register all tables of the build"
        },
        "tables": {"nargs": "+", "metavar": "TABLE"},
        "--config": {
            "required": True,
            "help": "JSON file with the model's tables and groups",
        },
        "--schema": {
            "required": True,
            "help": "catalog schema for the resulting tables",
        },
        "--postings": {
            "required": True,
            "help": "folder with the new frz_gpa_by_term.parquet",
        },
        "--batch": {
            "required": True,
            "help": "name under which the update is applied once",
        },
        "--extracts": {
            "required": True,
            "help": "folder with one <table>.parquet per extract",
        },
        "--warehouse": {"required": True, "help": "folder that holds the saved tables"},
        "--sources": {
            "nargs": "+",
            "default": ["XYZ"],
            "help": "feature groups, in order",
        },
        "--model": {
            "default": "demo",
            "help": "first part of the published table's name",
        },
        "--run-date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "YYYY-MM-DD",
        },
        "--wait-days": {
            "type": int,
            "default": 0,
            "help": "age up to which a table is fresh",
        },
        "--period": {"required": True, "help": "entry period, such as 202510"},
        "--output": {"help": "new folder for the result as Parquet"},
    }
    path_flags = ["--extracts", "--warehouse"]
    snapshot_flags = [*path_flags, "--sources", "--model", "--run-date"]
    commands = {
        "build": (
            _build,
            [*snapshot_flags, "--wait-days", "--publish-to", "--database"],
        ),
        "publish": (_publish, ["--config", "--schema", "--sources", "--run-date"]),
        "rebuild": (_rebuild, snapshot_flags),
        "score": (_score, [*snapshot_flags, "--period"]),
        "refresh": (_refresh, [*path_flags, "--run-date", "--wait-days"]),
        "load": (_load, path_flags),
        "clean": (_clean, path_flags),
        "update": (_update, [*path_flags, "--postings", "--batch"]),
        "compact": (_compact, ["tables", "--warehouse"]),
        "advise": (_advise, [*path_flags, "--period", "--model", "--run-date"]),
        "tune": (_tune, [*path_flags, "--period"]),
        "stream": (_stream, ["stream", *path_flags, "--inbox", "--every"]),
        "query": (_query, ["name", "--extracts", "--output"]),
        "list": (_list, []),
    }
    parser = argparse.ArgumentParser(prog="matricula", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (command, flags) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in flags:
            subparser.add_argument(flag, **arg_specs[flag])
    return parser
