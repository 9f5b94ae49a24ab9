"""Column expressions for null handling, means and comparisons."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true if none of the columns is null."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator.cast("double"), denominator)


def exact_mean(value: Column | str) -> Column:
    """Return the mean of a decimal column as a double, avoiding the decimal rounding of ``avg``."""
    return safe_divide(F.sum(value), F.count(value))


def differs(left: str, right: str, tolerance: float = 1e-9) -> Column:
    """Return true if two numbers differ by more than ``tolerance``, or exactly one is null."""
    exceeds_tolerance = F.abs(F.col(left) - F.col(right)) > tolerance
    return F.coalesce(exceeds_tolerance, F.isnull(left) != F.isnull(right))
