"""Tests that jobs with high-cardinality keys keep tasks small and minimise shuffles."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from matricula.audits import extracts
from matricula.jobs.cleaning import clean_sources
from matricula.jobs.model_input import Snapshot, publish
from matricula.operators import pieces
from matricula.reports.enrolment import cohort_funnel
from tests.comparing import assert_same_rows
from tests.test_scale import NO_BROADCAST_CONF, get_physical_plan, make_skewed_df


@pytest.fixture(autouse=True)
def small_pieces(monkeypatch, settings):
    settings(NO_BROADCAST_CONF)
    monkeypatch.setattr(pieces, "PIECE_ROWS", 10_000)


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each warehouse table's latest write, keyed by table name."""
    plans = {}

    def with_plan_capture(write):
        def wrapper(writer, target, **options):
            plans[options.get("path", target).split("/")[-2]] = get_physical_plan(
                writer._df
            )
            write(writer, target, **options)

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def get_person_shuffle_partition_counts(plan):
    """Return the partition count of each shuffle on person_uid in the plan."""
    return list(
        map(
            int,
            re.findall(r"Exchange hashpartitioning\(.*person_uid.*, (\d+)\), ", plan),
        )
    )


def test_skewed_key_is_partially_aggregated_before_shuffle(spark):
    skewed_df = make_skewed_df(spark, "k").selectExpr("nullif(k, 0) AS k")
    counts_df = pieces.reduce_in_chunks(
        skewed_df, "k", lambda chunk: chunk.groupBy("k").count()
    )
    assert re.search(r"Exchange .*\n.*partial_count", get_physical_plan(counts_df))
    assert_same_rows(counts_df.groupBy("count").count(), [(1, 200_000), (100_000, 1)])


def test_orphan_key_audit_uses_small_partitions_without_sorting(
    spark, warehouse, written
):
    parent_df = spark.range(1, 299_998).toDF("person_uid")
    foreign_keys = {
        "known": extracts.ForeignKey(
            make_skewed_df(spark, "person_uid"), parent_df, ["person_uid"]
        )
    }
    assert_same_rows(
        extracts.audit_orphan_keys(foreign_keys, warehouse),
        [("known", 300_000, 0, 100_002, 3)],
    )
    plan = written[extracts.ORPHAN_KEYS]
    assert max(get_person_shuffle_partition_counts(plan)) > 50 and "Sort" not in plan


@pytest.mark.parametrize("repeats", [2, 2_000])
def test_publish_uses_bucketed_join_unless_person_key_is_skewed(
    spark, messy, warehouse, written, repeats
):
    join_keys = ["person_uid", "academic_period"]
    period_expr = "string(nullif(id % 3, 0)) AS academic_period"
    labels_df = spark.range(60).selectExpr(
        "nullif(id DIV 2, 5) AS person_uid", period_expr, "id AS label"
    )
    loads_df = spark.range(50).union(spark.range(repeats).selectExpr("1L"))
    loads_df = loads_df.selectExpr(
        "nullif(id DIV 3, 7) AS person_uid", period_expr, "id AS courses"
    )
    warehouse.replace("labels", labels_df, bucket_by=["person_uid"])
    warehouse.replace("loads", loads_df, bucket_by=["person_uid"])
    snapshot = Snapshot(
        ["OWN"], date(2024, 9, 16), groups={"OWN": ["loads"]}, label_table="labels"
    )
    expected = labels_df.join(loads_df, join_keys, "left").collect()
    assert_same_rows(publish(messy, warehouse, snapshot), expected)
    assert ("Exchange" in written[snapshot.name()]) == (repeats == 2_000)


def test_cohort_funnel_shuffles_by_person_once_into_small_partitions(spark):
    def make_person_df(num_persons, **literals):
        columns = (f"'{value}' AS {column}" for column, value in literals.items())
        return spark.range(num_persons).selectExpr("id AS person_uid", *columns)

    profile_df = make_person_df(
        200_000,
        profile_academic_period="202010",
        profile_level="UG",
        profile_firstime_fulltime_ind="Y",
        profile_reporting_campus="PWL",
        profile_admissions_population="B",
    )
    final_grade_codes = {
        "freeze_event": "TERM_END",
        "academic_study_value": "UG",
        "gpa_type": "I",
    }
    grades_df = make_person_df(70, academic_period="202010", **final_grade_codes).union(
        make_person_df(90, academic_period="202020", **final_grade_codes)
    )
    funnel_df = cohort_funnel(
        profile_df, grades_df, make_person_df(30, institution="A", institution_type="H")
    )
    [num_partitions] = get_person_shuffle_partition_counts(get_physical_plan(funnel_df))
    assert num_partitions > 15
    assert_same_rows(funnel_df, [("202010", *[200_000] * 4, 70, 200_000, 30)])


def test_cleaning_shuffles_once_into_small_bucket_aligned_partitions(
    spark, messy, warehouse, written
):
    transcripts_df = spark.range(200_000).selectExpr(
        "id DIV 4 AS person_uid",
        "' a' AS institution",
        "'CORE' AS subject",
        "string(id % 2) gpa",
    )
    report_df = clean_sources(
        messy.with_tables(secondary_school_subject=transcripts_df), warehouse
    )
    expected_counts = 200_000, 200_000, 0, 100_000, 100_000, 50_000
    assert ("secondary_school_subject", *expected_counts) in report_df.collect()
    [num_partitions] = get_person_shuffle_partition_counts(
        written["secondary_school_subject"]
    )
    assert num_partitions > 15 and num_partitions % warehouse.buckets == 0
    assert (
        warehouse.read("secondary_school_subject").filter("person_uid = 77").count()
        == 2
    )


def test_grain_metrics_shuffle_by_person_once(spark):
    df = spark.range(40).selectExpr(
        "nullif(id DIV 4, 0) AS person_uid", "1 AS term", "id % 2 x"
    )
    metrics_df = extracts.compute_grain_metrics(df, ["person_uid", "term"])
    assert len(get_person_shuffle_partition_counts(get_physical_plan(metrics_df))) == 1
    assert_same_rows(metrics_df, [(40, 20, 4, 9, 4)])
