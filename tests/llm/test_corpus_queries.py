"""Test the reports on a realistic sample against labels and, where available, reference SQL."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from matricula.definitions import definition
from matricula.llm import queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "common_lines", "repeated_passages"]
)
def test_report_matches_reference_sql(spark, sample_folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'"
            )
        expected = connection.sql(definition(name))
        result = getattr(queries, name)(spark, sample_folder)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_outlier_detection_matches_quality_labels(spark, sample_folder):
    verdicts = queries.quality_verdicts(spark, sample_folder).filter("NOT base_failed")
    labelled = verdicts.join(
        queries.read_table(spark, sample_folder, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


@pytest.mark.parametrize(
    "name", ["source_mix", "token_ids", "web_archive", "near_copies", "secrets"]
)
def test_report_returns_one_row_per_input_row(spark, sample_folder, name):
    table, id_col = (
        ("pages", "page_id") if name == "web_archive" else ("documents", "doc_id")
    )
    output_ids = [
        (row[id_col],) for row in getattr(queries, name)(spark, sample_folder).collect()
    ]
    assert_same_rows(
        queries.read_table(spark, sample_folder, table).select(id_col), output_ids
    )
