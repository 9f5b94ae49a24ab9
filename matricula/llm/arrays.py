"""Array column expressions that run in subquadratic time in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates expressions inside a lambda for each element, and the optimiser may inline
    a named column there. Only a lambda variable is guaranteed to be computed once.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def sliding(items: Column, window_size: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window; return an empty array if no full window fits."""

    def map_windows(arr: Column) -> Column:
        first_elements = F.slice(
            arr, 1, F.greatest(F.size(arr) - (window_size - 1), F.lit(0))
        )
        return F.transform(
            first_elements,
            lambda first, i: combine(
                first, *(arr[i + n] for n in range(1, window_size))
            ),
        )

    return let(items, map_windows)


def total(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array using a Hillis-Steele scan."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def scan(arr: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int"))
        return F.aggregate(exponents, arr, scan_step)

    return let(numbers, scan)


def remove_ranges(items: Column, ranges: Column) -> Column:
    """Remove the elements in ``ranges``: sorted, disjoint ``[start, end)`` index intervals."""

    def concat_gaps(arr: Column) -> Column:
        def slice_gap_before(range_index: Column) -> Column:
            start = F.coalesce(F.get(ranges, range_index - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(ranges, range_index)["start"], F.size(arr))
            return F.slice(arr, start + 1, end - start)

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.size(ranges)), slice_gap_before)
        )

    return let(items, concat_gaps)
