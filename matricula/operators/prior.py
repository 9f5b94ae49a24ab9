"""Point-in-time group statistics over strictly earlier periods, computed in linear time.

Rows are first aggregated to additive *totals* per group and period:

``new_entities``
    number of distinct entities that appear in the group for the first time
``value_sum``, ``value_count``
    sum and count of the non-null values

Running sums of the totals then give exact historical distinct counts and means. Each window
partition holds one row per period, regardless of the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.values import all_not_null
from matricula.operators.temporal import before_now, up_to_now
from matricula.operators.unions import union_all

TOTAL_COLUMNS = ("new_entities", "value_sum", "value_count")


def sum_totals(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the totals, grouped by ``keys``."""
    return totals_df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in TOTAL_COLUMNS)
    )


def compute_period_totals(
    df: DataFrame, group: Sequence[str], period: str, entity_col: str, value_col: str
) -> DataFrame:
    """Compute totals for each non-null group and period. An entity may appear in many periods."""
    df = df.filter(all_not_null(*group, period))
    value_totals_df = df.groupBy(*group, period).agg(
        F.sum(value_col).alias("value_sum"), F.count(value_col).alias("value_count")
    )
    first_seen_df = (
        df.filter(F.isnotnull(entity_col))
        .groupBy(*group, entity_col)
        .agg(F.min(period).alias(period))
        .select(*group, period, F.lit(1).alias("new_entities"))
    )
    return sum_totals(union_all([value_totals_df, first_seen_df]), [*group, period])


def with_prior_stats(
    totals_df: DataFrame, group: Sequence[str], period: str
) -> DataFrame:
    """Add ``prior_entities``, ``prior_values`` and ``prior_mean`` to each group and period.

    For a group's first period, these are 0, 0 and null respectively.
    """
    prior_window = before_now(group, period)
    running_sums = (
        F.sum(column).over(prior_window).alias(f"_{column}") for column in TOTAL_COLUMNS
    )
    return totals_df.select("*", *running_sums).selectExpr(
        *totals_df.columns,
        "coalesce(_new_entities, 0) AS prior_entities",
        "coalesce(_value_count, 0) AS prior_values",
        "try_divide(double(_value_sum), _value_count) AS prior_mean",
    )


def prior_stats(
    df: DataFrame, group: Sequence[str], period: str, entity_col: str, value_col: str
) -> DataFrame:
    """Compute the prior distinct entity count, value count and mean per observed group and period."""
    totals_df = compute_period_totals(df, group, period, entity_col, value_col)
    return with_prior_stats(totals_df, group, period).drop(*TOTAL_COLUMNS)


def filter_by_support(stats_df: DataFrame, more_than: int) -> DataFrame:
    """Keep statistics based on strictly more than ``more_than`` entities."""
    return stats_df.filter(F.col("prior_entities") > more_than)


def with_latest_prior_stat(
    totals_df: DataFrame, group: Sequence[str], period: str
) -> DataFrame:
    """Add ``stat``, the prior statistic as of the group's latest period with new entities so far.

    It is a struct of ``period``, ``entities`` and ``mean``. Periods without new entities are
    forward-filled from the last period that had any, so they still exclude that period's own rows.
    """
    stat_sql = (
        f"struct({period} AS period, prior_entities AS entities, prior_mean AS mean)"
    )
    latest_stat = F.last(
        F.expr(f"IF(new_entities > 0, {stat_sql}, NULL)"), ignorenulls=True
    )
    return with_prior_stats(totals_df, group, period).select(
        *totals_df.columns, latest_stat.over(up_to_now(group, period)).alias("stat")
    )
