"""Tests for builds with custom jobs, join rules and feature groups, and for catalog-backed builds."""

from __future__ import annotations

import json
import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from matricula.cli import main
from matricula.definitions import definition
from matricula.functions.periods import academic_year
from matricula.jobs.catalog_build import build_into_schema, describe_tables
from matricula.jobs.model_input import Snapshot, build_model_input
from matricula.jobs.tables import TABLE_JOBS, TableOutput, TableJob
from matricula.operators.assembly import JoinKey
from matricula.sources import Warehouse
from matricula.sources.schemas import SOURCE_KEYS
from tests.building import make_extract
from tests.comparing import assert_matches_sql, assert_same_rows

TODAY = date(2024, 9, 16)


@pytest.fixture
def schema(spark):
    name = f"models_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def get_table_types(spark, schema):
    return {table.name: table.tableType for table in spark.catalog.listTables(schema)}


def test_custom_table_refreshes_when_stale_and_uses_its_join_rule(messy, warehouse):
    def build_years(data, run_date):
        years_df = data.calendar.select(
            academic_year("academic_period").alias("year")
        ).distinct()
        return TableOutput(years_df.withColumn("built_on", F.lit(run_date)))

    def run_and_get_build_day(day, **overrides):
        config = {
            "tracked": {"own.years": "age"},
            "groups": {"OWN": ["years"]},
            "jobs": TABLE_JOBS
            | {"years": TableJob(("academic_calendar",), build_years)},
            "join_rules": {
                "years": [JoinKey("academic_period", "year", academic_year)]
            },
        }
        run_date = TODAY.replace(day=day)
        df = build_model_input(
            messy, ["OWN"], warehouse.location, 2, run_date, **config | overrides
        )
        assert df.filter("year <> left(profile_academic_period, 4)").isEmpty()
        return df.agg(F.max("built_on")).first()[0].day

    with pytest.raises(ValueError, match="cannot track own.other"):
        run_and_get_build_day(1, tracked={"own.other": "age"})
    assert warehouse.tables() == []
    assert [run_and_get_build_day(day) for day in (1, 3, 4)] == [1, 1, 4]


def test_catalog_build_creates_external_tables_bucketed_by_person(spark, messy, schema):
    sources = [f"{schema}.{table}" for table in SOURCE_KEYS]
    for name, table in zip(sources, SOURCE_KEYS):
        messy.table(table).write.saveAsTable(name)
    spark.sql(f"CREATE VIEW {schema}.dep_var AS SELECT 1 AS outdated")
    snapshot = Snapshot(["XYZ"], TODAY)
    for invalid_sources in (sources[1:], [*sources, f"{schema}.absent"]):
        with pytest.raises(LookupError):
            build_into_schema(spark, invalid_sources, schema, snapshot)
    assert Warehouse.of_schema(spark, schema).tables() == []

    built_tables = build_into_schema(spark, sources, schema, snapshot)
    expected = dict.fromkeys(SOURCE_KEYS, "MANAGED") | dict.fromkeys(
        built_tables, "EXTERNAL"
    )
    assert len(built_tables) == 5 and get_table_types(spark, schema) == expected
    keys = describe_tables(spark, schema, built_tables).filter("is_storage_key")
    assert_same_rows(
        keys.select("table_name", "column_name"),
        [(t, "person_uid") for t in built_tables],
    )
    published = spark.table(f"{schema}.{snapshot.name()}")
    assert_matches_sql(published, messy.folder, definition("training_table"))


def test_publish_builds_model_input_from_config_file(spark, schema, tmp_path, capsys):
    courses = [(1, "201810", "C", None, None), (None, None, None, None, None)]
    aid = [(1, "1718", "1"), (1, "2017-18", "2"), (1, "1819", "3")]
    make_extract(spark, "course_base", courses).write.saveAsTable(
        f"{schema}.course_base"
    )
    make_extract(spark, "aid_features", aid).write.saveAsTable(f"{schema}.aid_features")

    def publish(source="AID", column="aid_year", **overrides):
        year_key = {
            "base": "academic_period",
            "base_part": [3, 2],
            "table_part": [-2, 2],
        }
        person_key = {"base": "person_uid", "table": "person_uid"}
        config = {
            "model": "course",
            "tables": [f"{schema}.course_base", f"{schema}.aid_features"],
            "label_table": "course_base",
            "groups": {"AID": ["aid_features"]},
            "join_rules": {"aid_features": [person_key, year_key | {"table": column}]},
            "exclude": ["aid_amount"],
        }
        (tmp_path / "model.json").write_text(json.dumps(config | overrides))
        location_args = ["--config", str(tmp_path / "model.json"), "--schema", schema]
        main(["publish", *location_args, "--sources", source, "--run-date", str(TODAY)])

    error_cases = {
        "unknown feature groups": {"source": "OTHER"},
        "lacks the column season": {"column": "season"},
        "housing was not given": {"groups": {"AID": ["housing"]}},
        "no valid configuration": {"lables": "course_base"},
    }
    for expected_error, invalid_kwargs in error_cases.items():
        with pytest.raises(SystemExit):
            publish(**invalid_kwargs)
        assert expected_error in capsys.readouterr().err
    assert Warehouse.of_schema(spark, schema).tables() == []

    publish(exclude=[])
    publish()
    published = spark.table(f"{schema}.course_input_table_aid_16_sep_2024")
    expected = [(*courses[0], "1718"), (*courses[0], "2017-18"), (*courses[1], None)]
    assert_same_rows(published, expected)
