"""Tests for batch job output in the warehouse, including reruns, failures and rejected input."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matricula.definitions import definition
from matricula.jobs import cleaning, incremental, loading, model_input, refresh
from matricula.jobs.model_input import Snapshot
from matricula.jobs.tables import TABLE_JOBS, build_tables
from matricula.operators.assembly import AssemblyError
from matricula.plans import standard
from matricula.plans.calendar import split_by_posting_date
from matricula.plans.training import build_training_rows
from matricula.sources import Extracts, SchemaMismatch
from matricula.sources.scratch import stage
from tests.building import beginner, make_extract, extracts, final_grade, local_path
from tests.comparing import assert_matches_sql, assert_same_rows

TODAY = date(2024, 9, 16)
SNAPSHOT = Snapshot(["XYZ"], TODAY)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def count_table_versions(warehouse, tables=tuple(TABLE_JOBS)):
    """Return the number of versions written for each table."""
    return {table: int(warehouse.last_commit(table).folders[-1]) for table in tables}


def get_data_file_mtimes(warehouse):
    files = list(local_path(warehouse.location).rglob("*.parquet"))
    assert files
    return {path: path.stat().st_mtime_ns for path in files}


def test_quarantines_only_invalid_rows_used_by_features(spark, messy, warehouse):
    education = [
        (1, "A", "H", "2010-06-01", "3,4"),
        (1, "B", "H", "2009-06-01", "passed over"),
    ]
    education += [(2, "A", "H", None, None), (3, "A", "H", None, "no beginner")]
    transcripts = [
        (1, "A", "CORE", "N/A"),
        (1, "A", "CORE", "N/A"),
        (1, "A", "CORE", "3"),
    ]
    transcripts += [
        (1, "A", "CORE", None),
        (1, "A", "MATH", "B+"),
        (1, "B", "CORE", "B+"),
    ]
    tables = {
        "student_profile_pu": [beginner(1, "201610"), beginner(2, "201610")],
        "previous_education": education,
        "secondary_school_subject": transcripts,
    }
    data = messy.with_tables(**extracts(spark, tables))
    build_tables(data, warehouse, ["hs_inst_gpa", "hs_core_gpa"])
    assert_same_rows(warehouse.read("hs_core_gpa_quarantine"), transcripts[:2])
    assert_same_rows(warehouse.read("hs_core_gpa"), [(1, Decimal(3))])
    quarantined_df = warehouse.read("hs_inst_gpa_quarantine")
    assert_same_rows(
        quarantined_df.select("person_uid", "institution", "school_gpa"),
        [(1, "A", "3,4")],
    )
    assert warehouse.read("hs_inst_gpa").count() == 2


def test_schema_mismatch_fails_build_before_any_write(
    spark, messy, tmp_path, warehouse
):
    invalid_df = messy.transcripts.drop("gpa")
    invalid_df.write.parquet(str(tmp_path / "secondary_school_subject.parquet"))
    other_tables = {t: messy.table(t) for job in TABLE_JOBS.values() for t in job.reads}
    del other_tables["secondary_school_subject"]
    data = Extracts(spark, str(tmp_path), **other_tables)
    with pytest.raises(SchemaMismatch, match="gpa is missing"):
        model_input.build_training_table(data, warehouse, SNAPSHOT)
    assert warehouse.tables() == []


@pytest.mark.parametrize("sources", [[], ["XYZ", "ABC"], ["XYZ", "XYZ"]])
def test_rejects_invalid_sources_before_any_write(messy, warehouse, sources):
    with pytest.raises(ValueError, match="group"):
        model_input.build_model_input(messy, sources, warehouse.location, 0, TODAY)
    assert warehouse.tables() == []


def test_daily_job_refreshes_only_stale_tables_and_overwrites_only_same_day_snapshot(
    messy, warehouse
):
    def run(sources, run_date, wait_days=0):
        return model_input.build_model_input(
            messy, sources, warehouse.location, wait_days, run_date
        )

    build_tables(messy, warehouse, TABLE_JOBS)
    initial_df = run(["XYZ", "ZYX"], TODAY)
    expected_versions = {
        "dep_var": 2,
        "personal_details": 2,
        "hs_inst_gpa": 1,
        "hs_core_gpa": 1,
    }
    assert count_table_versions(warehouse) == expected_versions

    assert_same_rows(run(["XYZ", "ZYX"], TODAY), initial_df.collect())
    reordered_df = run(["ZYX", "XYZ"], TODAY + timedelta(days=1), wait_days=1)
    assert reordered_df.columns != initial_df.columns
    assert_same_rows(reordered_df.select(initial_df.columns), initial_df.collect())
    assert count_table_versions(warehouse) == expected_versions

    published_tables = [
        table for table in warehouse.tables() if table.startswith("demo")
    ]
    assert count_table_versions(warehouse, published_tables) == {
        "demo_input_table_xyz_zyx_16_sep_2024": 2,
        "demo_input_table_zyx_xyz_17_sep_2024": 1,
    }
    assert all(
        warehouse.last_commit(table).bucket_by == ["person_uid"]
        for table in published_tables
    )


def test_feature_groups_accept_warehouse_tables_and_tables_with_join_rules(
    messy, warehouse
):
    def run(source):
        groups = {
            "AID": ["dep_var", "aid_features", "period_sizes"],
            "BAD": ["keyless"],
        }
        return model_input.build_model_input(
            messy,
            [source],
            warehouse.location,
            0,
            TODAY,
            model="aid",
            groups=groups,
            tracked={},
        )

    warehouse.replace("period_sizes", messy.courses.groupBy("academic_period").count())
    warehouse.replace("keyless", messy.schools)
    assert run("AID").columns[14:] == ["aid_year", "aid_amount", "count"]
    with pytest.raises(AssemblyError, match="keyless"):
        run("BAD")
    assert [t for t in warehouse.tables() if "input" in t] == [
        "aid_input_table_aid_16_sep_2024"
    ]


def test_refresh_is_idempotent_after_future_dated_build(spark, messy, warehouse):
    log_rows = [("features", "personal_details", "CREATE", "TABLE", "2024-09-01")]
    data = messy.with_tables(build_log=make_extract(spark, "build_log", log_rows))
    for expected in (["features.personal_details"], []):
        report = refresh.refresh_stale_tables(
            data, warehouse, date(2024, 6, 1)
        ).collect()
        assert [row.qualified_name for row in report if row.rebuilt] == expected
    assert warehouse.tables() == ["personal_details", refresh.REFRESH_LOG]


@pytest.mark.parametrize(
    "tracked", [{"features.unknown": "age"}, {"features.dep_var": "weekly"}]
)
def test_refresh_rejects_unknown_table_or_policy(messy, warehouse, tracked):
    with pytest.raises(ValueError, match="cannot track"):
        refresh.refresh_stale_tables(messy, warehouse, TODAY, tracked=tracked)


def test_build_resumes_from_failed_table(messy, warehouse):
    failing_expr = F.expr("IF(cluster = 3, raise_error('stop'), cluster)")
    failing_data = messy.with_tables(
        high_school_clusters=messy.clusters.withColumn("cluster", failing_expr)
    )
    with pytest.raises(SPARK_ERRORS, match="stop"):
        model_input.resume_training_table(failing_data, warehouse, SNAPSHOT)
    assert not warehouse.exists("hs_inst_gpa") and not warehouse.exists(SNAPSHOT.name())

    runs = model_input.resume_training_table(messy, warehouse, SNAPSHOT)
    assert list(runs.values()) == [1, 1, 2, 2, 2]
    assert set(
        count_table_versions(warehouse, ["dep_var", "personal_details"]).values()
    ) == {1}
    assert_same_rows(
        warehouse.read(SNAPSHOT.name()), build_training_rows(messy).collect()
    )

    mtimes = get_data_file_mtimes(warehouse)
    assert model_input.resume_training_table(messy, warehouse, SNAPSHOT) == runs
    assert get_data_file_mtimes(warehouse) == mtimes


def test_scoring_features_match_training_features(messy, warehouse):
    training_df = model_input.build_training_table(messy, warehouse, SNAPSHOT)
    scoring_df = model_input.build_scoring_table(messy, warehouse, SNAPSHOT, "202410")
    assert scoring_df.dtypes[2:] == training_df.dtypes[14:]
    labelled_df = training_df.filter("profile_academic_period = '202410'").select(
        scoring_df.columns
    )
    assert set() < set(labelled_df.collect()) < set(scoring_df.collect())
    assert warehouse.exists("demo_scoring_table_xyz_16_sep_2024")


def test_loaded_tables_match_extracts_and_can_replace_them(spark, messy, warehouse):
    loading.load_sources(messy, warehouse, ["institution"])
    loaded_tables = loading.load_sources(messy, warehouse)
    for table, df in loaded_tables.items():
        assert df.dtypes == messy.table(table).dtypes
        assert_same_rows(df, messy.table(table).collect())
    assert (
        sum(
            warehouse.last_commit(table).bucket_by == ["person_uid"]
            for table in loaded_tables
        )
        == 5
    )
    assert_same_rows(
        build_training_rows(Extracts(spark, **loaded_tables)),
        build_training_rows(messy).collect(),
    )


def test_strict_conversion_reports_invalid_gpa_and_still_quarantines(spark, warehouse):
    def convert(text):
        tables = {
            "previous_education": [
                (1, "A", "H", None, "3.5"),
                (2, "A", "H", None, None),
            ],
            "secondary_school_subject": [(1, "A", "MATH", text)],
        }
        data = Extracts(spark, **extracts(spark, tables))
        return loading.convert_gpa_text(data, warehouse, strict=True)

    assert convert("4").count() == 2
    with pytest.raises(
        loading.InvalidGpaError, match="'3,45' in secondary_school_subject"
    ):
        convert("3,45")
    quarantined_df = warehouse.read(loading.GPA_TEXT_QUARANTINE)
    assert_same_rows(
        quarantined_df.select("person_uid", "subject", "gpa_text"),
        [(1, "MATH", "3,45")],
    )


@pytest.mark.parametrize("order", ["abc", "cba", "bacb"])
def test_upsert_grades_is_idempotent_and_order_independent(spark, warehouse, order):
    batches = {
        "a": [final_grade(1, "p", "3", "2020-01-01"), final_grade(2, "p", "4")],
        "b": [final_grade(1, "p", None, "2021-01-01"), final_grade(None, "p", "1")],
        "c": [
            final_grade(2, "p", "1", "2019-01-01"),
            final_grade(2, "p", "2", "2019-01-01"),
        ],
    }
    for batch_id in order:
        incremental.upsert_grades(
            warehouse,
            make_extract(spark, "frz_gpa_by_term", batches[batch_id]),
            batch_id,
        )
    current_df = warehouse.read(incremental.CURRENT_TERM_GPA)
    assert_same_rows(
        current_df.select("person_uid", "gpa"), [(1, None), (2, Decimal(2))]
    )
    assert warehouse.read("current_term_gpa_quarantine").count() == 1


def test_label_updates_are_append_only_and_idempotent(spark, warehouse):
    tables = {
        "student_profile_pu": [beginner(1, "p"), beginner(2, "q")],
        "frz_gpa_by_term": [final_grade(1, "p", "3"), final_grade(2, "q", "3")],
    }
    data = Extracts(spark, **extracts(spark, tables))
    correction_df = make_extract(spark, "frz_gpa_by_term", [final_grade(2, "q", "1")])
    with pytest.raises(LookupError, match="build dep_var"):
        incremental.append_labels(warehouse, data.profile, correction_df, "too early")
    build_tables(data, warehouse, ["dep_var"])
    mtimes = get_data_file_mtimes(warehouse)
    for day in [*range(30), 0, 29]:
        incremental.append_labels(warehouse, data.profile, correction_df, f"day {day}")

    labels_df = incremental.read_labels_with_origin(warehouse)
    expected = [(1, 0, False), (2, 0, False), *[(2, 1, True)] * 30]
    assert_same_rows(
        labels_df.select("person_uid", "probation_ind", "from_update"), expected
    )
    assert mtimes.items() < get_data_file_mtimes(warehouse).items()
    assert mtimes.keys() < set(map(local_path, warehouse.read("dep_var").inputFiles()))
    assert warehouse.last_commit("dep_var").bucket_by == ["person_uid"]


def test_publish_after_label_update_matches_full_rebuild(messy, warehouse):
    old_grades_df, new_grades_df = split_by_posting_date(
        messy.term_gpa, date(2022, 1, 1)
    )
    build_tables(
        messy.with_tables(frz_gpa_by_term=old_grades_df), warehouse, ["dep_var"]
    )
    build_tables(messy, warehouse, SNAPSHOT.feature_tables)
    incremental.append_labels(warehouse, messy.profile, new_grades_df, "since 2022")
    published_df = model_input.publish(messy, warehouse, SNAPSHOT)
    assert_same_rows(published_df, build_training_rows(messy).collect())


def test_scoring_does_not_reuse_tables_built_before_cohort_enrolled(messy, warehouse):
    prior_cohorts_df = messy.profile.filter("profile_academic_period < '202510'")
    stale_data = messy.with_tables(student_profile_pu=prior_cohorts_df)
    build_tables(stale_data, warehouse, SNAPSHOT.feature_tables, TODAY)
    scoring_df = model_input.build_scoring_table(messy, warehouse, SNAPSHOT, "202510")
    assert_matches_sql(scoring_df, messy.folder, definition("scoring_table"))


def test_cleaning_reconciles_row_counts_and_is_idempotent(spark, messy, warehouse):
    schools = [
        ("A", "XA"),
        (" a ", "xa"),
        ("A", ""),
        ("é", None),
        ("  ", "xb"),
        (None, "XB"),
    ]
    data = messy.with_tables(institution=make_extract(spark, "institution", schools))
    first_report = {
        row.source_table: row
        for row in cleaning.clean_sources(data, warehouse).collect()
    }
    assert first_report["institution"][1:] == (6, 3, 2, 1, 3, 1)
    assert_same_rows(
        warehouse.read("institution"), [("A", "XA"), ("A", None), ("é", None)]
    )
    assert_same_rows(warehouse.read("institution_quarantine"), schools[4:])

    second_report = cleaning.clean_sources(
        cleaning.load_cleaned_extracts(data, warehouse), warehouse
    )
    assert_same_rows(
        second_report,
        [(t, row.clean_rows, 0, 0, 0, *row[5:]) for t, row in first_report.items()],
    )


def test_append_prior_stats_is_idempotent_and_rejects_out_of_order_batches(
    messy, warehouse
):
    history_df = stage(standard.weighted_history(messy), "test")
    is_recent = F.col("profile_academic_period") >= "201810"
    incremental.append_prior_stats(warehouse, history_df.filter(is_recent), "late")
    saved_stats = incremental.read_prior_stats(warehouse).collect()

    incremental.append_prior_stats(warehouse, history_df.filter(is_recent), "late")
    with pytest.raises(SPARK_ERRORS, match="does not follow stored period"):
        incremental.append_prior_stats(
            warehouse, history_df.filter(~is_recent), "early"
        )
    assert saved_stats
    assert_same_rows(incremental.read_prior_stats(warehouse), saved_stats)
