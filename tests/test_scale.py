"""Tests for the physical plan properties needed to scale to large, skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from matricula.catalog import get_all_queries
from matricula.operators.joins import skew_join
from matricula.operators.records import number_rows
from matricula.plans import standard
from matricula.plans.labels import first_term_labels
from matricula.plans.school_means import SchoolHistory
from matricula.plans.schools import core_gpa
from matricula.plans.training import with_features
from matricula.streaming.jobs import STREAM_JOBS

LAZY_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if re.match(
        r"matricula\.(plans|reports|steps\.(joining|grouping))", query.__module__
    )
}

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the thresholds so the optimiser treats a few hundred thousand rows like a few hundred billion.
LARGE_SCALE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def get_physical_plan(df):
    """Return the physical plan as text; this is the final adaptive plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_skewed_df(spark, key):
    """Create a DataFrame in which a third of the rows share one key."""
    return spark.range(0, 300_000, 1, 8).selectExpr(
        "id AS n", f"IF(id % 3 = 0, 0, id) AS {key}"
    )


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cartesian_product_forced_broadcast_or_python_udf(
    spark, messy_folder, settings, name
):
    settings(NO_BROADCAST_CONF)
    plan = get_physical_plan(LAZY_QUERIES[name](spark, messy_folder))
    assert not re.findall(
        r"CartesianProduct|Broadcast\w+|\w*Python\w*|\w+InPandas", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(messy, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    labels_plan = get_physical_plan(first_term_labels(messy.profile, messy.term_gpa))
    assert "EqualTo(freeze_event,TERM_END)" in labels_plan
    assert "EqualTo(profile_reporting_campus,PWL)" in labels_plan
    assert (
        "posted_at" not in labels_plan
        and "profile_admissions_population" not in labels_plan
    )
    assert "EqualTo(subject,CORE)" in get_physical_plan(
        core_gpa(messy.education, messy.transcripts)
    )


@pytest.mark.parametrize("per_campus", [False, True])
def test_school_features_scan_each_extract_once(messy, settings, per_campus):
    settings(NO_BROADCAST_CONF)
    features = SchoolHistory.of(messy, per_campus).features()
    features.collect()
    assert get_physical_plan(features).count("FileScan") == 6


def test_skew_join_splits_hot_key_when_plain_join_cannot(spark, settings):
    settings(LARGE_SCALE_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    df = make_skewed_df(spark, "k")
    key_counts = df.groupBy("k").count()
    plain_df, skew_join_df = (
        joined.groupBy("k")
        .agg(F.sum(F.col("n") * F.col("count")).alias("x"))
        .agg(F.sum("x"))
        for joined in (
            df.join(key_counts, "k", "left"),
            skew_join(df, key_counts, ["k"]),
        )
    )
    assert skew_join_df.collect() == plain_df.collect()
    assert "skew=true" in get_physical_plan(
        skew_join_df
    ) and "skew=true" not in get_physical_plan(plain_df)


def test_feature_tables_with_unique_keys_share_one_skew_join(
    spark, warehouse, settings
):
    settings(LARGE_SCALE_CONF)
    warehouse.buckets = 48
    warehouse.replace(
        "labels", make_skewed_df(spark, "person_uid"), bucket_by=["person_uid"]
    )
    persons = spark.range(300_000).toDF("person_uid")
    warehouse.replace(
        "saved", persons.withColumn("a", F.lit(1)), bucket_by=["person_uid"]
    )
    tables = {
        "saved": warehouse.read("saved"),
        "fresh": persons.groupBy("person_uid").count(),
    }

    joined_df = with_features(warehouse.read("labels"), tables, unique=tables)
    total_df = joined_df.agg(F.expr("sum(n * a * count)"))
    assert total_df.collect()[0][0] == sum(range(300_000))
    assert re.findall(
        r"Join(\(skew=true\))? .*LeftOuter", get_physical_plan(total_df)
    ) == ["(skew=true)"]


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("hs_context_features", "person_uid"),
        ("housing", "person_uid"),
        ("person_detail_pu", "person_uid"),
        ("syllabi", "course_identification"),
    ],
)
def test_with_features_splits_hot_key_in_any_feature_table(spark, settings, name, key):
    settings(LARGE_SCALE_CONF)
    base_df = spark.range(3_000).selectExpr(f"nullif(id, 7) AS {key}")
    feature_df = make_skewed_df(spark, key)
    agg_exprs = "count(*)", "count(n)", "sum(n)", f"sum({key})"
    result = with_features(base_df, {name: feature_df}).selectExpr(*agg_exprs)
    plain_df = base_df.join(feature_df, key, "left").selectExpr(*agg_exprs)
    assert result.collect() == plain_df.collect()
    assert "skew=true" in get_physical_plan(
        result
    ) and "skew=true" not in get_physical_plan(plain_df)


def test_with_features_is_lazy(spark):
    unreadable_df = spark.range(1).selectExpr(
        "IF(id < 0, id, raise_error('read')) person_uid", "1 x"
    )
    assert (
        with_features(
            spark.range(1).toDF("person_uid"), {"aid": unreadable_df}
        ).columns[-1]
        == "x"
    )


def test_number_rows_distributes_hot_key_across_partitions(spark, settings):
    settings(LARGE_SCALE_CONF)
    df = make_skewed_df(spark, "person").withColumn("period", F.lit("p"))
    numbered = number_rows(df, ["person"], ["period"], "nr")
    by_task = numbered.withColumn("task", F.spark_partition_id()).groupBy("task")
    task_stats = by_task.agg(
        F.expr("count_if(person = 0) AS n"), F.sum("nr").alias("total")
    ).collect()
    assert max(task.n for task in task_stats) < 20_000
    assert sum(task.total for task in task_stats) == sum(range(100_001)) + 200_000


def test_school_period_grid_is_not_shuffled(messy, settings):
    settings(NO_BROADCAST_CONF)
    plan = get_physical_plan(SchoolHistory.of(messy).carried_forward())
    assert plan.index("Generate explode(academic_period") < plan.index("Exchange")


@pytest.mark.parametrize("name", ["labels", "core_gpa", "school_means"])
def test_micro_batch_does_not_shuffle_static_side(
    spark, messy, warehouse, settings, monkeypatch, name
):
    settings(NO_BROADCAST_CONF)
    job = STREAM_JOBS[name]
    # Use a static extract in place of the streaming source, as a single micro-batch.
    stream = job.define(
        messy.table(*job.feeds), job.static_input(messy, warehouse), warehouse
    )
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    stream.write(stream.changes, 0)
    plan_nodes = re.findall(
        r"Exchange|Join|Bucketed: true|FileScan(?!.*Bucketed: true)", plans[0]
    )
    assert plan_nodes[plan_nodes.index("Bucketed: true") - 1] != "Exchange"


def test_weighted_history_does_not_fan_out_on_duplicate_cluster_rows(messy):
    duplicated_clusters = messy.clusters.withColumn(
        "copy", F.expr("explode(sequence(1, 1000))")
    )
    result = standard.weighted_history(
        messy.with_tables(high_school_clusters=duplicated_clusters)
    )
    assert result.count() == standard.weighted_history(messy).count()


def test_top_feeder_schools_applies_window_group_limit_before_shuffle(
    spark, messy_folder
):
    plan = get_physical_plan(LAZY_QUERIES["top_feeder_schools"](spark, messy_folder))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)
