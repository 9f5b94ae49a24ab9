"""Pivoting of categorical values into columns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.functions.values import zero_if_null

# Maps attribute -> category -> output column name.
Categories = Mapping[str, Mapping[str, str]]


def pivot_sums(
    df: DataFrame,
    index: Sequence[str],
    categories: Categories,
    value: Column | None = None,
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per category, summing ``value`` (0 if none).

    Counts rows if ``value`` is omitted. All attributes are pivoted in a single aggregation. Rows
    with a null or unlisted category add to no column, but their index still appears in the result.
    """
    agg_exprs = []
    for attribute, output_cols in categories.items():
        column = F.col(attribute)
        for category, output_col in output_cols.items():
            matches = column == category
            agg_expr = (
                F.count_if(matches)
                if value is None
                else zero_if_null(F.sum(F.when(matches, value)))
            )
            agg_exprs.append(agg_expr.alias(output_col))
    return (
        df.groupBy(*index).agg(*agg_exprs)
        if agg_exprs
        else df.select(*index).distinct()
    )


def find_categories(df: DataFrame, attributes: Sequence[str]) -> Categories:
    """Map each distinct non-null value of the string attributes to a unique column name.

    Names are numbered, so values that differ only in case, spaces or punctuation cannot collide.
    Each category becomes a column, so as in Spark's built-in pivot, an attribute with more than
    ``spark.sql.pivotMaxValues`` categories raises an error.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    values_df = (
        df.unpivot([], list(attributes), "attribute", "category").dropna().distinct()
    )
    category_rows = values_df.take(max_values * len(attributes) + 1)
    for attribute, count in Counter(row.attribute for row in category_rows).items():
        if count > max_values:
            raise ValueError(
                f"{attribute} holds more than {max_values} categories to pivot"
            )
    categories: dict[str, dict[str, str]] = {attribute: {} for attribute in attributes}
    for attribute, category in sorted(category_rows):
        output_cols = categories[attribute]
        suffix = (
            f"_{category.lower()}"
            if re.fullmatch(r"[A-Za-z0-9]{1,20}", category)
            else ""
        )
        output_cols[category] = f"{attribute}_{len(output_cols) + 1}{suffix}"
    return categories
