"""Monitoring streams that show when tables need rebuilding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import PERIOD, PROBATION_THRESHOLD
from matricula.functions.values import all_not_null
from matricula.operators.unions import union_all
from matricula.plans.calendar import with_days_after_end
from matricula.plans.cohorts import is_final_grade
from matricula.plans.freshness import TABLE_KEY, build_time
from matricula.sources import Warehouse
from matricula.streaming.sinks import TableStream, upsert_into


def table_freshness(log_feed: DataFrame, warehouse: Warehouse) -> TableStream:
    """Upsert each table's build count and latest timestamps into ``live_table_freshness``.

    Only builds are stored individually in state, since they must be deduplicated before counting.
    """
    builds = (
        log_feed.select(*TABLE_KEY, build_time().alias("build_time"))
        .dropna()
        .distinct()
    )
    freshness = (
        union_all([builds, log_feed.select(*TABLE_KEY, "event_time")])
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("build_time").alias("builds"),
            F.max("build_time").alias("last_build_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    return upsert_into(freshness, warehouse, "live_table_freshness", TABLE_KEY)


def daily_postings(
    grade_feed: DataFrame, calendar: DataFrame, warehouse: Warehouse
) -> TableStream:
    """Upsert final grade counts per posting day and period into ``live_daily_postings``.

    There is no watermark, so a row that arrives months late still counts towards its posting day.
    """
    grades = grade_feed.filter(is_final_grade() & all_not_null("posted_at", PERIOD))
    daily_counts = grades.groupBy(
        F.to_date("posted_at").alias("posted_day"), PERIOD
    ).agg(
        F.count("*").alias("postings"),
        F.count_if(F.col("gpa") <= PROBATION_THRESHOLD).alias("probation_postings"),
    )
    counts_with_delay = with_days_after_end(daily_counts, F.col("posted_day"), calendar)
    return upsert_into(
        counts_with_delay, warehouse, "live_daily_postings", ["posted_day", PERIOD]
    )
