"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from matricula.catalog import get_all_queries
from matricula.cli import main
from matricula.definitions import definition
from matricula.jobs.tables import build_tables
from tests.comparing import assert_matches_sql


def test_daily_jobs_run_end_to_end(messy_folder, warehouse, capsys):
    path_args = ["--extracts", messy_folder, "--warehouse", warehouse.location]
    run_args = [*path_args, "--run-date", "2024-09-16"]
    main(["load", *path_args])
    main(["refresh", *run_args])
    main(["build", *run_args, "--sources", "XYZ", "ZYX", "--model", "gpa"])
    main(["score", *run_args, "--period", "202510"])
    main(["rebuild", *run_args, "--sources", "ZYX"])

    assert "finished demo_input_table_zyx_16_sep_2024" in capsys.readouterr().out
    published_df = warehouse.read("gpa_input_table_xyz_zyx_16_sep_2024")
    assert_matches_sql(published_df, messy_folder, definition("model_input_build"))
    scoring_df = warehouse.read("demo_scoring_table_xyz_16_sep_2024")
    assert_matches_sql(scoring_df, messy_folder, definition("scoring_table"))


def test_update_appends_labels_and_compact_preserves_row_count(messy, warehouse):
    build_tables(messy, warehouse, ["dep_var"])
    initial_count = warehouse.read("dep_var").count()
    path_args = ["--extracts", messy.folder, "--warehouse", warehouse.location]
    main(["update", *path_args, "--postings", messy.folder, "--batch", "again"])
    main(["compact", "dep_var", "--warehouse", warehouse.location])
    assert warehouse.last_commit("dep_var").folders == ["000003"]
    assert warehouse.read("dep_var").count() == 2 * initial_count


def test_stream_processes_inbox_exactly_once(messy, warehouse, tmp_path):
    messy.education.write.parquet(str(tmp_path / "inbox" / "previous_education"))
    path_args = ["--extracts", messy.folder, "--warehouse", warehouse.location]
    for _ in range(2):
        main(
            ["stream", "latest_school", *path_args, "--inbox", str(tmp_path / "inbox")]
        )
    live_df = warehouse.read("live_latest_school")
    assert_matches_sql(live_df, messy.folder, definition("stream_latest_school"))


def test_query_writes_full_result(spark, messy_folder, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "cohort_school", "--extracts", messy_folder, "--output", output])
    assert_matches_sql(
        spark.read.parquet(output), messy_folder, definition("cohort_school")
    )


def test_lists_queries_and_rejects_unknown_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    with pytest.raises(SystemExit):
        main(["query", "unknown", "--extracts", "anywhere"])


def test_validation_error_prints_message_and_exits_nonzero(capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "build",
                "--extracts",
                "anywhere",
                "--warehouse",
                "anywhere",
                "--sources",
                "NOPE",
            ]
        )
    assert capsys.readouterr().err.startswith(
        "matricula: unknown feature groups ['NOPE']"
    )
