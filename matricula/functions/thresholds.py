"""Binary flags derived from numeric thresholds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_at_most(column: str, threshold: float) -> Column:
    """Return 1 if the value is at most ``threshold``, 0 if it is greater and null if it is null."""
    return (F.col(column) <= threshold).cast("int")


def build_threshold_flags(column: str, thresholds: Mapping[str, float]) -> list[Column]:
    """Build a named flag per threshold: 1 if the value is strictly below it, 0 if not or null."""
    value = F.col(column)
    return [
        F.when(value < threshold, 1).otherwise(0).alias(name)
        for name, threshold in thresholds.items()
    ]
