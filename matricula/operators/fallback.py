"""Point-in-time means that fall back to parent groups when a member has too little history.

The input has one row (a *cell*) per requested member and period. Each cell holds the totals from
:mod:`matricula.operators.prior`, which are empty if the member had no new entities, and ``groups``:
the member's parent groups in priority order, as an array of structs with these fields.

``group_level``, ``group_code``
    the group's type and identifier
``weight``
    the weight of the member's values in the group; 0 if it uses the mean without contributing

Each entity must belong to exactly one cell, so that a group's totals are the sum of its members'
totals. ``scope_cols`` partition the cells into independent populations. Cost is linear in the
number of cells: members are never cross-joined with each other or with unrequested periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.operators.joins import skew_join
from matricula.operators.prior import sum_totals, with_latest_prior_stat

GROUP_KEYS = ("group_level", "group_code")


def compute_group_totals(
    cells_df: DataFrame, period: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each parent group's totals for every period in which any member has a cell."""
    keys = [*scope_cols, *GROUP_KEYS, period]
    weighted_df = cells_df.select("*", F.inline("groups")).selectExpr(
        *keys,
        "IF(weight > 0, new_entities, 0) AS new_entities",
        "weight * value_sum AS value_sum",
        "weight * value_count AS value_count",
    )
    return sum_totals(weighted_df, keys)


def compute_candidate_stats(
    cells_df: DataFrame, member_col: str, period: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the candidate statistics for each cell, regardless of support.

    Returns one row per cell and group, or a single row for a cell with no groups. ``own`` is the
    member's latest prior statistic and ``stat`` is the group's.
    """
    keys = [*scope_cols, *GROUP_KEYS]
    group_stats_df = with_latest_prior_stat(
        compute_group_totals(cells_df, period, scope_cols), keys, period
    )
    candidates_df = (
        with_latest_prior_stat(cells_df, [*scope_cols, member_col], period)
        .withColumnRenamed("stat", "own")
        .select("*", F.posexplode_outer("groups").alias("preference", "membership"))
        .select(*cells_df.columns, "own", "preference", "membership.*")
    )
    return skew_join(
        candidates_df, group_stats_df.select(*keys, period, "stat"), [*keys, period]
    )


def select_member_stat(member_col: str, level: str, more_than: int) -> Column:
    """Aggregate a cell's candidates to the member's own statistic, if it has enough support."""
    return _select_best_stat(
        "own",
        level,
        code=member_col,
        rank="0",
        eligible=f"own.entities > {more_than:d}",
    )


def select_group_stat(level: str, more_than: int) -> Column:
    """Aggregate a cell's candidates to the latest statistic at ``level`` with enough support.

    Ties on period are broken by group priority. A group's support never decreases, so if its
    latest statistic has too little, so do all its earlier ones.
    """
    eligible = f"group_level = '{level}' AND stat.entities > {more_than:d}"
    return _select_best_stat(
        "stat", level, code="group_code", rank="-preference", eligible=eligible
    )


def coalesce_stats(stats: Sequence[Column]) -> Column:
    """Return the first statistic with a non-null mean, or null if there is none."""
    return F.coalesce(*(F.when(F.isnotnull(stat["mean"]), stat) for stat in stats))


def _select_best_stat(
    stat: str, level: str, code: str, rank: str, eligible: str
) -> Column:
    """Select the latest eligible statistic and its source, breaking ties by highest rank."""
    source_sql = f"'{level}' AS level, string({code}) AS code"
    struct_sql = f"struct({stat}.period, {rank} AS rank, {source_sql}, {stat}.entities, {stat}.mean)"
    return F.expr(f"max(IF({eligible}, {struct_sql}, NULL))")
