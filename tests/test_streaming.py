"""Tests for exactly-once stream processing across restarts and out-of-order data."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matricula.definitions import definition
from matricula.functions.gpa_text import is_invalid_gpa
from matricula.jobs.tables import build_tables
from matricula.plans import schools
from matricula.sources import Warehouse
from matricula.sources.scratch import create_literal_table
from matricula.streaming import features, labels
from matricula.streaming.feeds import FeedReplayer, read_feed
from matricula.streaming.jobs import STREAM_JOBS
from tests.building import beginner, make_extract, final_grade, local_path
from tests.comparing import assert_matches_sql, assert_same_rows

# One stream of each kind, mapped to the SQL definition of its expected output table.
STREAMS = {
    "labels": "stream_first_term_labels",
    "personal_details": "stream_demographic_indicators",
    "core_gpa": "stream_core_gpa",
    "school_means": "stream_school_prior_mean",
}


class CrashingWarehouse(Warehouse):
    """Simulates a crash just before or after the first commit of a stream's second micro-batch."""

    commits_first = False

    def _commit(self, name, version, commit):
        should_crash = commit.batches.get("stream") == 1
        if self.commits_first or not should_crash:
            super()._commit(name, version, commit)
        if should_crash:
            raise OSError("crash made up for the test")


class FeedWriter:
    """Writes test rows to feed directories as Parquet files."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def feed(self, table, **options):
        (self.folder / table).mkdir(parents=True)
        return read_feed(self.spark, str(self.folder), table, **options)

    def deliver(self, table, *rows):
        batch_df = make_extract(self.spark, table, rows).coalesce(1)
        batch_df.write.mode("append").parquet(str(self.folder / table))


@pytest.fixture
def inbox(spark, tmp_path):
    return FeedWriter(spark, tmp_path / "inbox")


@pytest.mark.parametrize("commits_first", [False, True])
@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_from_mid_batch_crash(
    spark, messy, warehouse, name, commits_first
):
    job = STREAM_JOBS[name]
    replayer = FeedReplayer(messy, job.feeds)
    deliveries = replayer.deliver()
    crashing_warehouse = CrashingWarehouse(spark, warehouse.location)
    crashing_warehouse.commits_first = commits_first

    failing_stream = job.open(replayer.inbox, messy, crashing_warehouse)
    next(deliveries)
    failing_stream.catch_up()
    next(deliveries)
    with pytest.raises(StreamingQueryException, match="crash made up"):
        failing_stream.catch_up()

    next(deliveries)
    restarted_stream = job.open(replayer.inbox, messy, warehouse)
    restarted_stream.catch_up()
    assert_matches_sql(restarted_stream.read(), messy.folder, definition(STREAMS[name]))
    if name == "core_gpa":
        core_df = schools.filter_core_transcripts(
            messy.transcripts, schools.latest_school(messy.education)
        )
        invalid_rows = core_df.filter(is_invalid_gpa("gpa")).collect()
        assert_same_rows(warehouse.read("live_core_gpa_quarantine"), invalid_rows)


@pytest.mark.parametrize("name", ["core_gpa", "school_means"])
def test_stream_matches_sql_with_auto_broadcast_disabled(messy, settings, name):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    result_df = STREAM_JOBS[name].rehearse(messy, deliveries=2)
    assert_matches_sql(result_df, messy.folder, definition(STREAMS[name]))


def test_state_store_keeps_initial_partition_count(inbox, warehouse, settings):
    stream = features.latest_schools(inbox.feed("previous_education"), warehouse)
    for school, num_partitions in [("B", "2"), ("A", "7")]:
        settings({"spark.sql.shuffle.partitions": num_partitions})
        inbox.deliver("previous_education", (1, school, "H", None, None))
        stream.catch_up()
    state_dir = (
        local_path(warehouse.location) / "_progress" / stream.table / "state" / "0"
    )
    assert {partition_dir.name for partition_dir in state_dir.glob("[0-9]")} == {
        "0",
        "1",
    }
    assert_same_rows(stream.read(), [(1, "B", None)])


def test_file_with_missing_column_fails_stream_before_commit(spark, inbox, warehouse):
    stream = features.latest_schools(inbox.feed("previous_education"), warehouse)
    inbox.deliver("previous_education", (1, "A", "H", None, None))
    invalid_df = make_extract(
        spark, "previous_education", [(2, "B", "H", None, None)]
    ).drop("institution_type")
    invalid_df.write.parquet(str(inbox.folder / "previous_education" / "bad"))
    with pytest.raises(
        StreamingQueryException, match="/bad/part.*institution_type is missing"
    ):
        stream.catch_up()
    assert stream.read().isEmpty()


def test_entrants_do_not_get_stale_features_built_before_enrolment(messy, warehouse):
    enrolled_df = messy.profile.filter("profile_academic_period < '202510'")
    build_tables(
        messy.with_tables(student_profile_pu=enrolled_df), warehouse, ["hs_inst_gpa"]
    )
    job = STREAM_JOBS["entrant_features"]
    replayer = FeedReplayer(messy, job.feeds, deliveries=1)
    next(replayer.deliver())
    stream = job.open(replayer.inbox, messy, warehouse)
    stream.catch_up()
    assert_matches_sql(
        stream.read(), messy.folder, definition("stream_entrant_features")
    )


def test_labels_use_latest_posted_grade_when_enrolment_arrives_late(inbox, warehouse):
    stream = labels.current_labels(
        inbox.feed("student_profile_pu"), inbox.feed("frz_gpa_by_term"), warehouse
    )
    inbox.deliver("frz_gpa_by_term", final_grade(1, "p", "1.5", "2024-01-01"))
    stream.catch_up()
    assert stream.read().isEmpty()

    inbox.deliver(
        "student_profile_pu", beginner(1, "p"), beginner(1, "p"), beginner(2, "p")
    )
    inbox.deliver("frz_gpa_by_term", final_grade(1, "p", "4", "2001-01-01"))
    stream.catch_up()
    assert_same_rows(
        stream.read(), [(1, "p", 2, Decimal("1.5"), 1), (2, "p", 0, None, None)]
    )


def test_late_grade_updates_all_later_periods_in_running_stream(
    spark, inbox, warehouse
):
    cohort_df = create_literal_table(
        spark,
        [(1, "A", "p"), (2, "A", "q"), (3, "A", "r")],
        "person_uid bigint, institution string, profile_academic_period string",
    )
    feed = inbox.feed("frz_gpa_by_term", files_per_batch=1)
    stream = features.school_means(feed, cohort_df, warehouse, more_than=0)
    query = stream.start(every="100 milliseconds")
    try:
        inbox.deliver("frz_gpa_by_term", *map(final_grade, [1, 2, 3], "pqr", "444"))
        query.processAllAvailable()
        assert_same_rows(stream.read(), [("A", "q", 1, 4.0), ("A", "r", 2, 4.0)])
        inbox.deliver("frz_gpa_by_term", final_grade(1, "p", "1"))
        query.processAllAvailable()
        assert_same_rows(stream.read(), [("A", "q", 1, 2.5), ("A", "r", 2, 3.0)])
    finally:
        query.stop()
