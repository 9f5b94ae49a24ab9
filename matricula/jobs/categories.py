"""Pivot demographic attributes into wide tables, using categories discovered in the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import DEMOGRAPHIC_CODES, PERSON
from matricula.operators.pivot import Categories, find_categories, pivot_sums
from matricula.operators.unions import union_all
from matricula.parallel import map_concurrently
from matricula.plans.demographics import deduplicate_person_details
from matricula.sources import Warehouse
from matricula.sources.scratch import create_literal_table, stage

CATEGORY_COLUMNS = "category_columns"


def get_wide_table_name(attribute: str) -> str:
    """Return the name of an attribute's pivoted table."""
    return f"{attribute}_wide"


def pivot_demographics(person_detail_df: DataFrame, warehouse: Warehouse) -> Categories:
    """Write one wide table per attribute, plus a category-to-column mapping table."""
    spark = warehouse.spark
    details_df = stage(deduplicate_person_details(person_detail_df), "details")
    categories = find_categories(details_df, list(DEMOGRAPHIC_CODES))
    tables = {
        get_wide_table_name(attribute): pivot_sums(
            details_df, [PERSON], {attribute: names}
        )
        for attribute, names in categories.items()
    }
    tables[CATEGORY_COLUMNS] = create_literal_table(
        spark,
        [
            (attribute, *entry)
            for attribute, names in categories.items()
            for entry in names.items()
        ],
        "attribute string, category string, column_name string",
    )
    map_concurrently(spark, lambda item: warehouse.replace(*item), tables.items())
    return categories


def describe_wide_tables(warehouse: Warehouse, categories: Categories) -> DataFrame:
    """Return each stored category column's sum and person counts with and without the category."""
    empty_df = create_literal_table(
        warehouse.spark, [], "column_name string, cell bigint"
    )
    unpivoted_dfs = [
        warehouse.read(get_wide_table_name(attribute)).unpivot(
            [], list(names.values()), *empty_df.columns
        )
        for attribute, names in categories.items()
        if names
    ]
    stats_df = (
        union_all([empty_df, *unpivoted_dfs])
        .groupBy("column_name")
        .agg(
            F.sum("cell").alias("total"),
            F.expr("count_if(cell > 0) AS persons_with"),
            F.expr("count_if(cell = 0) AS persons_without"),
        )
    )
    return (
        warehouse.read(CATEGORY_COLUMNS)
        .join(stats_df, "column_name")
        .drop("column_name")
    )
