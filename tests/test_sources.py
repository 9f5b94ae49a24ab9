"""Tests for reading extracts and for warehouse write guarantees."""

from __future__ import annotations

import os
import shutil
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import SparkFiles
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matricula.catalog import get_all_queries
from matricula.sources import Extracts, SchemaMismatch, Warehouse, scratch
from matricula.sources.schemas import SCHEMAS
from matricula.sources.scratch import create_literal_table
from matricula.sources.shipping import ship_package
from tests.building import local_path
from tests.comparing import assert_same_rows


def make_key_value_df(spark, *rows):
    return create_literal_table(spark, rows, "k bigint, v string")


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tmp_path):
    spark.range(1).toDF("institution").write.parquet(
        str(tmp_path / "institution.parquet")
    )
    expected_error = "institution is bigint, not string.*nation is missing"
    with pytest.raises(SchemaMismatch, match=expected_error):
        Extracts(spark, str(tmp_path)).check(["institution"])


@pytest.mark.parametrize("bad_file", ["a", "b"])
@pytest.mark.parametrize(
    ("query", "table", "column"),
    [
        ("first_term_labels", "frz_gpa_by_term", "freeze_event"),
        ("core_gpa", "secondary_school_subject", "subject"),
        ("hierarchical_prior_mean", "high_school_clusters", "cluster"),
        ("demographic_indicators", "person_detail_pu", "gender"),
        ("training_table", "previous_education", "institution_type"),
        ("load_source_tables", "student_profile_pu", "profile_level"),
    ],
)
def test_missing_column_in_any_file_fails_job_before_write(
    spark, messy_folder, tmp_path, monkeypatch, query, table, column, bad_file
):
    for other_table in SCHEMAS.keys() - {table}:
        shutil.copy(f"{messy_folder}/{other_table}.parquet", tmp_path)
    arrow_table = pq.read_table(f"{messy_folder}/{table}.parquet")
    (tmp_path / f"{table}.parquet").mkdir()
    for name in "ab":
        part = arrow_table.drop_columns(column) if name == bad_file else arrow_table
        pq.write_table(part, tmp_path / f"{table}.parquet" / f"{name} 1.parquet")
    monkeypatch.setattr(
        Warehouse, "replace", lambda *args, **kwargs: pytest.fail("it wrote")
    )
    with pytest.raises(
        SchemaMismatch, match=f"/{bad_file} 1.parquet: column {column} is missing"
    ):
        get_all_queries()[query](spark, str(tmp_path))


def test_reads_extract_with_partition_column(spark, messy, tmp_path):
    messy.term_gpa.write.partitionBy("gpa_type").parquet(
        str(tmp_path / "frz_gpa_by_term.parquet")
    )
    assert_same_rows(Extracts(spark, str(tmp_path)).term_gpa, messy.term_gpa.collect())


def test_validates_schema_of_provided_dataframes(spark, messy):
    with pytest.raises(SchemaMismatch, match="gpa is double"):
        Extracts(spark, frz_gpa_by_term=messy.term_gpa.withColumn("gpa", F.lit(3.5)))


def test_extra_columns_are_dropped_from_sources_and_kept_in_feature_tables(
    spark, messy, tmp_path
):
    for table in ("institution", "aid_features"):
        extra_column_df = messy.table(table).withColumn("extra", F.lit(1))
        extra_column_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    extracts = Extracts(spark, str(tmp_path))
    assert extracts.schools.columns == messy.schools.columns
    assert extracts.aid.columns == [*messy.aid.columns, "extra"]


def test_local_timestamps_ignore_session_time_zone(
    spark, messy, messy_folder, settings
):
    expected = messy.build_log.collect()
    settings(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.parquet.inferTimestampNTZ.enabled": "false",
        }
    )
    assert_same_rows(Extracts(spark, messy_folder).build_log, expected)


def test_checkpoint_folder_must_be_configured_except_in_local_mode():
    assert (
        scratch.get_checkpoint_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(
        scratch.get_checkpoint_folder(make_stub_session("local[2]", None))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_stub_session("yarn", None))


def test_staged_copy_cleans_up_only_its_own_files(spark):
    def get_input_paths(df):
        return list(map(local_path, df.inputFiles()))

    retained_files = get_input_paths(scratch.stage(spark.range(3), "test"))
    with scratch.staged(spark.range(3), "test") as staged_df:
        temp_files = get_input_paths(staged_df)
        assert staged_df.count() == 3
    assert all(map(Path.exists, retained_files)) and not any(
        map(Path.exists, temp_files)
    )


def test_shipped_archive_contains_full_package(spark):
    ship_package(spark)
    with zipfile.ZipFile(SparkFiles.get("matricula-tasks.zip")) as archive:
        assert {"matricula/__init__.py", "matricula/sources/footers.py"} < set(
            archive.namelist()
        )


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer("test")
    first_df = checkpointer.store(spark.range(3))
    files = list(map(local_path, first_df.inputFiles()))
    assert checkpointer.store(first_df.filter("id > 0")).count() == 2
    assert files and not any(map(Path.exists, files))


@pytest.mark.parametrize("bucket_by", [[], ["k"]])
def test_replace_overwrites_table_while_reading_from_it(spark, warehouse, bucket_by):
    warehouse.replace(
        "t",
        make_key_value_df(spark, (1, "a"), (None, None), (2, "b")),
        bucket_by=bucket_by,
    )
    original_df = warehouse.read("t")
    warehouse.replace(
        "t", original_df.filter("k <=> NULL OR k = 2"), bucket_by=bucket_by
    )
    assert_same_rows(
        Warehouse(spark, warehouse.location).read("t"), [(None, None), (2, "b")]
    )
    assert original_df.count() == 3
    assert [Path(path).name for path in warehouse.superseded("t")] == ["000001"]


@pytest.mark.parametrize("bucket_by", [[], ["k"]])
def test_failed_write_is_not_visible_to_readers(spark, warehouse, bucket_by):
    warehouse.replace("old", make_key_value_df(spark, (1, "a")))
    failing_df = spark.range(100).selectExpr(
        "id AS k", "IF(id < 99, 'x', raise_error('stop')) AS v"
    )
    for table in ("old", "new"):
        with pytest.raises((PySparkException, Py4JJavaError)):
            warehouse.replace(table, failing_df, bucket_by=bucket_by)
    assert warehouse.tables() == ["old"]
    assert_same_rows(warehouse.read("old"), [(1, "a")])
    with pytest.raises(LookupError):
        warehouse.read("new")
    warehouse.replace("new", make_key_value_df(spark, (2, "b")), bucket_by=bucket_by)
    assert_same_rows(warehouse.read("new"), [(2, "b")])


def test_bucketed_tables_join_without_shuffle(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    location = str(tmp_path / "it's odd, this name")
    for table in ("a", "b"):
        Warehouse(spark, location, buckets=3).replace(
            table, spark.range(100), bucket_by=["id"]
        )
    reopened = Warehouse(spark, location)
    joined_df = reopened.read("a").join(reopened.read("b"), "id")
    assert len(joined_df.collect()) == 100
    assert "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_reading_bucketed_table_does_not_modify_catalog(spark, warehouse, monkeypatch):
    warehouse.replace("t", spark.range(5), bucket_by=["id"])
    monkeypatch.setattr(type(spark), "sql", lambda _, statement: pytest.fail(statement))
    assert warehouse.read("t").count() == 5


def test_plain_and_bucketed_writes_resolve_relative_location_consistently(
    spark, tmp_path
):
    relative = Warehouse(spark, os.path.relpath(tmp_path))
    relative.replace("plain", spark.range(5))
    relative.replace("bucketed", spark.range(5), bucket_by=["id"])
    absolute = Warehouse(spark, str(tmp_path))
    assert relative.location == absolute.location
    assert [absolute.read(table).count() for table in absolute.tables()] == [5, 5]


def test_append_is_idempotent_per_batch_and_step(spark, warehouse):
    applied = [
        warehouse.append(
            "t", make_key_value_df(spark, (1, batch)), batch=batch, step=step
        )
        for batch, step in [("a", 0), ("b", 0), ("a", 0), ("a", 1), ("a", 1), ("a", 0)]
    ]
    assert applied == [True, True, False, True, False, False]
    assert_same_rows(warehouse.read("t"), [(1, "a"), (1, "b"), (1, "a")])


def test_upsert_keeps_latest_rows_without_rewriting_base_until_compaction(
    spark, warehouse
):
    expected = {}
    for step in range(14):
        keys = [step % 3, -step] if step else range(3)
        changes = {key: f"{key} in step {step}" if key >= 0 else None for key in keys}
        expected |= changes
        warehouse.upsert(
            "t",
            make_key_value_df(spark, *changes.items()),
            key=["k"],
            batch="feed",
            step=step,
        )
        assert sorted(warehouse.read("t").collect()) == sorted(expected.items())
    assert len(warehouse.last_commit("t").folders) == 14

    assert [warehouse.compact("t"), warehouse.compact("t")] == [True, False]
    assert not warehouse.upsert(
        "t", make_key_value_df(spark, (0, "old")), key=["k"], batch="feed", step=0
    )
    assert warehouse.upsert(
        "t", make_key_value_df(spark, (0, "new")), key=["k"], batch="feed", step=14
    )
    assert sorted(warehouse.read("t").collect()) == sorted(
        (expected | {0: "new"}).items()
    )


def test_compaction_preserves_appended_duplicates(spark, warehouse):
    for step in range(14):
        warehouse.append(
            "t", make_key_value_df(spark, (1, "a")), batch="feed", step=step
        )
    warehouse.compact("t")
    assert_same_rows(warehouse.read("t"), [(1, "a")] * 14)
    assert len(warehouse.last_commit("t").folders) == 1


def test_tables_exposed_in_catalog_can_be_read_as_extracts(spark, messy, warehouse):
    spark.sql("CREATE DATABASE records")
    for df in (messy.person_detail.filter("false"), messy.person_detail):
        warehouse.replace("person_detail_pu", df, bucket_by=["person_uid"])
        warehouse.expose("person_detail_pu", "records")
        extracts = Extracts.from_catalog(spark, "default", "records")
        assert_same_rows(extracts.person_detail, df.collect())
    with pytest.raises(LookupError, match="institution was not given"):
        extracts.check(["institution"])


def test_append_rejects_mismatched_schema(spark, warehouse):
    warehouse.declare("t", make_key_value_df(spark).schema)
    assert warehouse.read("t").isEmpty()
    with pytest.raises(ValueError, match="holds struct<k:bigint,v:string>"):
        warehouse.append("t", spark.range(1), batch="b")


@pytest.mark.parametrize("name", ["", "../escape", "Upper", "_progress", "a b"])
def test_rejects_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace(name, spark.range(1))
