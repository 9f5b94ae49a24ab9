"""Exact medians, computed without collecting a group's values in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.functions.values import exact_mean


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each non-null value per group as ``copies``, flagging middle values as ``is_middle``."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    running_count = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("copies").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    count_below = running_count - F.col("copies")
    return counts_df.withColumn(
        "is_middle", (count_below * 2 <= total) & (running_count * 2 >= total)
    )


def median(value_col: str) -> Column:
    """Aggregate a :func:`value_counts` group to its middle value, or the mean if there are two."""
    return exact_mean(F.when(F.col("is_middle"), F.col(value_col)))
