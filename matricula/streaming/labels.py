"""Streams that incrementally update the label tables.

Grades can be corrected years after their term, so these streams set no watermark and never drop
late data. State is one small row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, PERSON, PROBATION, PROBATION_THRESHOLD
from matricula.functions.thresholds import flag_at_most
from matricula.functions.values import all_not_null
from matricula.operators.joins import skew_join, filter_by_batch_keys
from matricula.operators.unions import union_all
from matricula.plans import cohorts
from matricula.plans.labels import select_label_columns, filter_label_grades
from matricula.sources import Warehouse
from matricula.sources.buckets import stage_bucketed
from matricula.streaming.sinks import STREAM_BATCH, TableStream, upsert_into


def label_rows(
    grade_feed: DataFrame, profile: DataFrame, warehouse: Warehouse
) -> TableStream:
    """Append label rows for each incoming grade to ``live_labels``. The stream is stateless.

    Entrants are staged once, bucketed by person and period, so no micro-batch has to shuffle them.
    """
    table = "live_labels"
    join_keys = [PERSON, ENTRY_PERIOD]
    entrants = stage_bucketed(
        cohorts.get_entrants(profile).groupBy(*join_keys).count(), join_keys, "entrants"
    )
    grades = filter_label_grades(grade_feed).select(*join_keys, "id", "gpa")

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        matched = skew_join(
            batch_df,
            filter_by_batch_keys(entrants, batch_df, join_keys),
            join_keys,
            "inner",
        )
        exploded = matched.withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        return warehouse.append(
            table, select_label_columns(exploded), batch=STREAM_BATCH, step=batch_id
        )

    warehouse.declare(table, select_label_columns(grades).schema)
    return TableStream(grades, "append", write_batch, warehouse, table)


def current_labels(
    profile_feed: DataFrame, grade_feed: DataFrame, warehouse: Warehouse
) -> TableStream:
    """Upsert each entrant's latest grade into ``live_entrant_labels``, whichever feed arrives first.

    The feeds are unioned and aggregated because a stream-stream join would have to retain every
    row from both in state indefinitely.
    """
    key_cols = [PERSON, ENTRY_PERIOD]
    enrolments = cohorts.get_entrants(profile_feed).withColumn("entered", F.lit(True))
    grades = cohorts.rename_to_entry_period(grade_feed.filter(cohorts.is_label_grade()))
    postings = grades.filter(all_not_null(*key_cols)).selectExpr(
        *key_cols, "struct(posted_at, gpa) AS posting"
    )
    labels = (
        union_all([enrolments, postings])
        .groupBy(*key_cols)
        .agg(
            F.max("entered").alias("entered"),
            F.count("posting").alias("grade_rows"),
            F.expr("max(posting).gpa AS current_gpa"),
        )
        .filter("entered")
        .drop("entered")
        .withColumn(PROBATION, flag_at_most("current_gpa", PROBATION_THRESHOLD))
    )
    return upsert_into(labels, warehouse, "live_entrant_labels", key_cols)
