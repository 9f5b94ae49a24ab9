"""Freshness checks that use the build log to find warehouse tables due for a rebuild."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.operators.temporal import lookup_period, with_calendar_period
from matricula.plans.calendar import build_academic_intervals

TABLE_KEY = ("schema_name", "table_name")


def build_time() -> Column:
    """Return ``event_time`` for CREATE TABLE events, and null otherwise."""
    is_build = (F.col("action") == "CREATE") & (F.col("object_type") == "TABLE")
    return F.when(is_build, F.col("event_time"))


def get_latest_builds(build_log: DataFrame) -> DataFrame:
    """Return the ``last_build_date`` of each table in the log; null if it was never built."""
    last_build_date = F.max(build_time()).cast("date")
    return build_log.groupBy(*TABLE_KEY).agg(last_build_date.alias("last_build_date"))


def flag_stale_by_age(builds: DataFrame, run_date: date, wait_days: int) -> DataFrame:
    """Add ``age_days`` and ``is_stale``, which is true if the age exceeds ``wait_days``.

    Tables that were never built are not considered stale.
    """
    age_days = F.datediff(F.lit(run_date), "last_build_date")
    return builds.select(
        "*",
        age_days.alias("age_days"),
        F.coalesce(age_days > wait_days, F.lit(False)).alias("is_stale"),
    )


def flag_stale_by_period(
    builds: DataFrame, calendar: DataFrame, run_date: date
) -> DataFrame:
    """Add ``build_period``, ``current_period`` and ``is_stale`` (both are non-null and differ)."""
    intervals = build_academic_intervals(calendar)
    return (
        with_calendar_period(builds, "last_build_date", intervals, "build_period")
        .withColumn("current_period", lookup_period(intervals, run_date))
        .withColumn(
            "is_stale", F.expr("coalesce(build_period <> current_period, false)")
        )
    )
