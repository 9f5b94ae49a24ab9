"""Detect and rebuild stale warehouse tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.names import split_qualified_name
from matricula.jobs.tables import TABLE_JOBS, Jobs, build_tables
from matricula.parallel import map_concurrently
from matricula.plans import freshness
from matricula.sources import Extracts, Warehouse
from matricula.sources.scratch import create_literal_table

REFRESH_LOG = "refresh_log"

# Grades arrive daily, whereas demographics are captured once per academic period.
TRACKED_TABLES = {
    "features.dep_var": "age",
    "features.hs_inst_gpa": "age",
    "features.hs_core_gpa": "age",
    "features.personal_details": "period",
}


class RefreshStatus(NamedTuple):
    """Result of the freshness check for one tracked table."""

    qualified_name: str
    rule: str
    last_build_date: date | None
    is_stale: bool


def table_of(qualified_name: str) -> str:
    """Return the table name from ``schema.table``."""
    return qualified_name.partition(".")[2]


def check_table_freshness(
    extracts: Extracts,
    warehouse: Warehouse,
    run_date: date,
    wait_days: int,
    tracked: Mapping[str, str] = TRACKED_TABLES,
    jobs: Jobs = TABLE_JOBS,
) -> list[RefreshStatus]:
    """Check each tracked table's latest build against its freshness rule (``age`` or ``period``).

    Build history comes from the ``build_log`` extract and the warehouse's refresh log. A table
    already refreshed on ``run_date`` is always considered fresh.
    """
    for name, rule in tracked.items():
        if rule not in ("age", "period") or table_of(name) not in jobs:
            raise ValueError(f"cannot track {name} by {rule}: no such job or rule")
    extracts.check(["build_log", "academic_calendar"])
    join_keys = list(freshness.TABLE_KEY)
    tracked_df = create_literal_table(
        extracts.spark, tracked.items(), "qualified_name string, rule string"
    )
    tracked_df = tracked_df.withColumns(
        dict(zip(join_keys, split_qualified_name(F.col("qualified_name"))))
    )

    log_df, refreshed_today = extracts.build_log, set()
    if warehouse.exists(REFRESH_LOG):
        refresh_log_df = warehouse.read(REFRESH_LOG)
        log_df = log_df.unionByName(refresh_log_df)
        today_log_df = refresh_log_df.filter(F.to_date("event_time") == F.lit(run_date))
        refreshed_today = {
            row.qualified_name
            for row in tracked_df.join(today_log_df, join_keys, "left_semi").collect()
        }

    log_df = log_df.filter(
        F.col("table_name").isin([table_of(name) for name in tracked])
    )
    builds_df = tracked_df.join(freshness.get_latest_builds(log_df), join_keys, "left")
    age_status_df = freshness.flag_stale_by_age(builds_df, run_date, wait_days)
    age_status_df = age_status_df.withColumnRenamed("is_stale", "is_old")
    status_df = freshness.flag_stale_by_period(
        age_status_df, extracts.calendar, run_date
    ).selectExpr(
        "qualified_name",
        "rule",
        "last_build_date",
        "IF(rule = 'age', is_old, is_stale)",
    )
    return [
        RefreshStatus(
            name, rule, last_build_date, is_stale and name not in refreshed_today
        )
        for name, rule, last_build_date, is_stale in status_df.collect()
    ]


def rebuild(
    extracts: Extracts,
    warehouse: Warehouse,
    tables: Iterable[str],
    run_date: date,
    tracked: Mapping[str, str] = TRACKED_TABLES,
    jobs: Jobs = TABLE_JOBS,
) -> None:
    """Rebuild tables concurrently and log each successful tracked build, even if another fails."""
    completed_tables = []
    try:
        build_tables(
            extracts, warehouse, tables, run_date, jobs, completed_tables.append
        )
    finally:
        if tables_to_log := [
            name for name in tracked if table_of(name) in completed_tables
        ]:
            _log_builds(warehouse, tables_to_log, run_date)


def refresh_stale_tables(
    extracts: Extracts,
    warehouse: Warehouse,
    run_date: date,
    wait_days: int = 0,
    tracked: Mapping[str, str] = TRACKED_TABLES,
    jobs: Jobs = TABLE_JOBS,
) -> DataFrame:
    """Rebuild only the stale tables and return a status report for all tracked tables."""
    statuses = check_table_freshness(
        extracts, warehouse, run_date, wait_days, tracked, jobs
    )
    stale_tables = [status.qualified_name for status in statuses if status.is_stale]
    rebuild(
        extracts, warehouse, set(map(table_of, stale_tables)), run_date, tracked, jobs
    )
    row_counts = map_concurrently(
        extracts.spark,
        lambda name: warehouse.read(table_of(name)).count(),
        stale_tables,
    )
    rows_written = dict(zip(stale_tables, row_counts))
    return create_literal_table(
        extracts.spark,
        [(*status, rows_written.get(status.qualified_name)) for status in statuses],
        "qualified_name string, rule string, last_build_date date, rebuilt boolean, "
        "rows_written bigint",
    )


def _log_builds(
    warehouse: Warehouse, qualified_names: Sequence[str], run_date: date
) -> None:
    events_df = create_literal_table(
        warehouse.spark,
        [(*name.split(".", 1), "CREATE", "TABLE") for name in qualified_names],
        "schema_name string, table_name string, action string, object_type string",
    ).withColumn("event_time", F.lit(run_date).cast("timestamp_ntz"))
    warehouse.append(REFRESH_LOG, events_df, batch=uuid.uuid4().hex)
