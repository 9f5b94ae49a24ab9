"""Registry of streaming jobs, mapping each name to its source feeds and static inputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matricula.jobs.tables import build_tables
from matricula.plans import standard
from matricula.sources import Extracts, Warehouse
from matricula.streaming import features, labels, monitoring
from matricula.streaming.feeds import FeedReplayer, read_feed
from matricula.streaming.sinks import TableStream

_GRADES_TABLE = "frz_gpa_by_term"
_PROFILE_TABLE = "student_profile_pu"


@dataclass(frozen=True)
class StreamJob:
    """A job that builds a stream from its feeds, an optional static input and a warehouse."""

    define: Callable[..., TableStream]
    feeds: Sequence[str]
    static_input: Callable[[Extracts, Warehouse], object] | None = None

    def open(self, inbox: str, extracts: Extracts, warehouse: Warehouse) -> TableStream:
        """Build the stream over the files in ``inbox`` without starting it."""
        feeds = [read_feed(extracts.spark, inbox, table) for table in self.feeds]
        static_inputs = (
            [self.static_input(extracts, warehouse)] if self.static_input else []
        )
        return self.define(*feeds, *static_inputs, warehouse)

    def rehearse(self, extracts: Extracts, deliveries: int = 3) -> DataFrame:
        """Replay the extracts through the stream into a new warehouse and return the final table.

        The stream stops after each delivery and resumes from its checkpoint for the next one.
        """
        replayer = FeedReplayer(extracts, self.feeds, deliveries)
        stream = self.open(replayer.inbox, extracts, Warehouse.scratch(extracts.spark))
        for _ in replayer.deliver():
            stream.catch_up()
        return stream.read()


def _rebuild_school_features(
    extracts: Extracts, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Rebuild the school feature tables on every start, since saved ones would miss new students."""
    tables = ["hs_inst_gpa", "hs_core_gpa"]
    build_tables(extracts, warehouse, tables)
    return {table: warehouse.read(table) for table in tables}


STREAM_JOBS = {
    "labels": StreamJob(
        labels.label_rows, [_GRADES_TABLE], lambda extracts, _: extracts.profile
    ),
    "entrant_labels": StreamJob(labels.current_labels, [_PROFILE_TABLE, _GRADES_TABLE]),
    "latest_school": StreamJob(features.latest_schools, ["previous_education"]),
    "core_gpa": StreamJob(
        features.core_gpas,
        ["secondary_school_subject"],
        lambda extracts, _: extracts.education,
    ),
    "personal_details": StreamJob(features.demographics, ["person_detail_pu"]),
    "school_means": StreamJob(
        features.school_means,
        [_GRADES_TABLE],
        lambda extracts, _: standard.cohort(extracts),
    ),
    "entrant_features": StreamJob(
        features.entrant_features, [_PROFILE_TABLE], _rebuild_school_features
    ),
    "table_freshness": StreamJob(monitoring.table_freshness, ["build_log"]),
    "daily_postings": StreamJob(
        monitoring.daily_postings,
        [_GRADES_TABLE],
        lambda extracts, _: extracts.calendar,
    ),
}
