"""Temporal joins, implemented as equi-joins or windows over one row per key and period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matricula.functions.values import all_not_null, zero_if_null
from matricula.operators.joins import cross_join_blocks, skew_join
from matricula.operators.unions import union_all


def up_to_now(keys: Sequence[str], period: str) -> WindowSpec:
    """Return a window over prior and current periods. Assumes one row per key and period."""
    return (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def before_now(keys: Sequence[str], period: str) -> WindowSpec:
    """Return a window over strictly prior periods. Assumes one row per key and period."""
    return (
        Window.partitionBy(*keys)
        .orderBy(period)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def get_values_as_of(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    period: str,
    history_period: str,
) -> DataFrame:
    """Return the latest ``history`` row as of each distinct key and ``period`` in ``df``.

    ``history_period`` is the period column of ``history``; it matches at or before ``period``.
    Ties within a period are broken by the remaining history columns in order, descending with
    nulls last. All values come from the selected row, so its nulls are not forward-filled from
    older rows. Rows with a null key or period are dropped.
    """
    value_cols = [
        history_period,
        *(c for c in history.columns if c not in keys and c != history_period),
    ]
    lookup_keys = df.filter(all_not_null(*keys, period)).select(
        *keys, period, F.lit(True).alias("_asked")
    )
    history_rows = history.filter(all_not_null(*keys, history_period)).select(
        *keys, F.col(history_period).alias(period), F.struct(*value_cols).alias("_row")
    )
    timeline = (
        union_all([lookup_keys, history_rows])
        .groupBy(*keys, period)
        .agg(F.max("_asked").alias("_asked"), F.max("_row").alias("_row"))
    )
    latest_row = F.last("_row", ignorenulls=True).over(up_to_now(keys, period))
    return (
        timeline.withColumn("_row", latest_row)
        .filter("_asked")
        .select(*keys, period, "_row.*")
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    period: str,
    history_period: str,
) -> DataFrame:
    """Left join the result of :func:`get_values_as_of` to ``df``; unmatched rows get nulls."""
    return skew_join(
        df, get_values_as_of(df, history, keys, period, history_period), [*keys, period]
    )


def build_period_grid(members: DataFrame, periods: DataFrame) -> DataFrame:
    """Cross join distinct members and periods, generating rows within the members' partitions."""
    blocks = cross_join_blocks(members.distinct(), periods.distinct(), "_periods")
    return blocks.select(*members.columns, F.inline("_periods"))


def build_calendar_intervals(
    calendar: DataFrame, period: str, start_col: str, end_col: str
) -> DataFrame:
    """Split a calendar at its range boundaries into contiguous, non-overlapping intervals.

    ``since`` is the interval's start in epoch days, ``period`` is the maximum period covering it
    (null if none), and ``periods`` is the number of covering periods. Ranges are inclusive at both
    ends and are ignored if the period or either bound is null, or the start is after the end.
    Each range produces at most two intervals.
    """
    valid_ranges = calendar.filter(
        F.isnotnull(period) & (F.col(start_col) <= F.col(end_col))
    )
    last_day = F.unix_date(end_col)
    boundaries = valid_ranges.select(
        F.explode(F.array(F.unix_date(start_col), last_day + 1)).alias("since"),
        F.struct(F.col(period).alias("period"), last_day.alias("last_day")).alias(
            "range"
        ),
    ).distinct()
    return (
        boundaries.withColumn(
            "begun", F.collect_set("range").over(Window.orderBy("since"))
        )
        .selectExpr(
            "since", "filter(begun, range -> range.last_day >= since).period AS open"
        )
        .selectExpr(
            "since",
            "array_max(open) AS period",
            "size(array_distinct(open)) AS periods",
        )
        .distinct()
    )


def lookup_period(intervals: DataFrame, lookup_date: date) -> Column:
    """Return the period of a date in :func:`build_calendar_intervals` output, or null."""
    started_intervals = intervals.filter(
        F.col("since") <= F.unix_date(F.lit(lookup_date))
    )
    return started_intervals.agg(F.max_by("period", "since")).scalar()


def with_calendar_period(
    df: DataFrame,
    date_col: str,
    intervals: DataFrame,
    output_col: str,
    count_col: str | None = None,
) -> DataFrame:
    """Add ``output_col``, the period of ``date_col`` in :func:`build_calendar_intervals` output.

    Only distinct dates are matched to intervals. Each row then needs a single hash lookup, and
    overlapping periods cannot cause join fan-out. If ``count_col`` is set, the number of matching
    periods is added under that name.
    """
    dated_df = df.withColumn("_day", F.unix_date(date_col))
    period_lookup = intervals.selectExpr(
        "since AS _since", "period AS _period", "periods AS _periods"
    )
    joined_df = as_of_join(dated_df, period_lookup, [], "_day", "_since")
    count_exprs = [zero_if_null("_periods").alias(count_col)] if count_col else []
    return joined_df.select(
        *df.columns, F.col("_period").alias(output_col), *count_exprs
    )
