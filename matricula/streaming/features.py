"""Streaming queries that incrementally update feature tables.

Batch plans that are plain aggregations are reused directly, so batch and streaming logic cannot
diverge. Late records are never dropped. Static inputs are reduced and bucketed by their join key
once, to avoid shuffling them in every micro-batch.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import CORE_SUBJECT, ENTRY_PERIOD, MIN_SUPPORT, PERSON, SCHOOL
from matricula.functions.gpa_text import is_invalid_gpa
from matricula.operators.joins import filter_by_batch_keys
from matricula.operators.prior import sum_totals
from matricula.operators.unions import union_all
from matricula.plans import cohorts, schools
from matricula.plans.demographics import demographic_indicators
from matricula.plans.school_means import compute_school_prior_means
from matricula.plans.training import with_features
from matricula.sources import Warehouse
from matricula.sources.buckets import stage_bucketed
from matricula.sources.scratch import staged
from matricula.streaming.sinks import STREAM_BATCH, TableStream, append_to, upsert_into

SCHOOL_STUDENTS = "live_school_students"
SCHOOL_INTAKES = "live_school_intakes"
SCHOOL_MEANS = "live_school_means"


def latest_schools(education_feed: DataFrame, warehouse: Warehouse) -> TableStream:
    """Upsert each person's latest high school into ``live_latest_school``."""
    latest = schools.latest_school(education_feed)
    return upsert_into(latest, warehouse, "live_latest_school", [PERSON])


def core_gpas(
    transcript_feed: DataFrame, education: DataFrame, warehouse: Warehouse
) -> TableStream:
    """Upsert each person's maximum core GPA into ``live_core_gpa``, quarantining invalid GPAs.

    Each micro-batch outputs both source rows and aggregates, so the target table holds the state:
    the batch's aggregates are merged with the existing ones for the same people.
    """
    table = "live_core_gpa"
    quarantine_table = "live_core_gpa_quarantine"
    key = [PERSON, SCHOOL]
    latest = stage_bucketed(
        schools.latest_school(education).select(*key), key, "schools"
    )
    core_transcripts = transcript_feed.filter(F.col("subject") == CORE_SUBJECT)

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        matched_rows = schools.filter_to_latest_school(
            batch, filter_by_batch_keys(latest, batch, key)
        )
        with staged(matched_rows, "batch") as rows:
            invalid_rows = rows.filter(is_invalid_gpa("gpa"))
            warehouse.append(
                quarantine_table, invalid_rows, batch=STREAM_BATCH, step=batch_id
            )
            updates = schools.aggregate_max_core_gpa(rows)
            existing = warehouse.read(table).join(updates, PERSON, "left_semi")
            merged = (
                existing.unionByName(updates)
                .groupBy(PERSON)
                .agg(
                    F.max("hs_core_gpa").alias("hs_core_gpa"),
                    F.sum("core_rows").alias("core_rows"),
                )
            )
            return warehouse.upsert(
                table, merged, key=[PERSON], batch=STREAM_BATCH, step=batch_id
            )

    warehouse.declare(table, schools.aggregate_max_core_gpa(core_transcripts).schema)
    warehouse.declare(quarantine_table, core_transcripts.schema)
    return TableStream(core_transcripts, "append", write_batch, warehouse, table)


def demographics(detail_feed: DataFrame, warehouse: Warehouse) -> TableStream:
    """Upsert demographic indicators into ``live_personal_details``, ignoring duplicate records."""
    indicators = demographic_indicators(detail_feed)
    return upsert_into(indicators, warehouse, "live_personal_details", [PERSON])


def school_means(
    grade_feed: DataFrame,
    cohort: DataFrame,
    warehouse: Warehouse,
    more_than: int = MIN_SUPPORT,
) -> TableStream:
    """Upsert each school's prior-period means into ``live_school_means``.

    Two tables hold the state: totals per school and entry period, and the students already counted.
    Each micro-batch is aggregated per student before it is joined to either. Means are then
    recomputed for the affected schools, so a late grade updates all their subsequent periods.
    """
    student_key = [PERSON, ENTRY_PERIOD]
    intake_key = [SCHOOL, ENTRY_PERIOD]
    beginners = stage_bucketed(
        cohort.select(PERSON, *intake_key), student_key, "cohort"
    )
    grades = cohorts.rename_to_entry_period(grade_feed.filter(cohorts.is_final_grade()))

    def write_batch(batch: DataFrame, batch_id: int) -> bool:
        batch_args = {"batch": STREAM_BATCH, "step": batch_id}
        totals = batch.groupBy(*student_key).agg(
            F.sum("gpa").alias("value_sum"), F.count("gpa").alias("value_count")
        )
        with staged(totals.join(beginners, student_key), "batch") as updates:
            seen_students = filter_by_batch_keys(
                warehouse.read(SCHOOL_STUDENTS), updates, [PERSON]
            )
            new_students = updates.join(seen_students, PERSON, "left_anti")
            existing = filter_by_batch_keys(
                warehouse.read(SCHOOL_INTAKES), updates, intake_key
            )
            parts = [
                existing,
                updates,
                new_students.selectExpr(*intake_key, "1L AS new_entities"),
            ]
            # Commit totals before marking students as seen, so a retried batch still counts them.
            warehouse.upsert(
                SCHOOL_INTAKES,
                sum_totals(union_all(parts), intake_key),
                key=intake_key,
                **batch_args,
            )
            warehouse.upsert(
                SCHOOL_STUDENTS, new_students.select(PERSON), key=[PERSON], **batch_args
            )
            affected_intakes = warehouse.read(SCHOOL_INTAKES).join(
                updates.select(SCHOOL).distinct(), SCHOOL, "left_semi"
            )
            means = compute_school_prior_means(affected_intakes, more_than)
            return warehouse.upsert(SCHOOL_MEANS, means, key=intake_key, **batch_args)

    zero_totals = (
        "0L AS new_entities",
        "CAST(0 AS DECIMAL(38, 6)) AS value_sum",
        "0L AS value_count",
    )
    intakes = sum_totals(beginners.selectExpr(*intake_key, *zero_totals), intake_key)
    warehouse.declare(SCHOOL_STUDENTS, beginners.select(PERSON).schema)
    warehouse.declare(SCHOOL_INTAKES, intakes.schema)
    warehouse.declare(SCHOOL_MEANS, compute_school_prior_means(intakes).schema)
    return TableStream(
        grades.select(*student_key, "gpa"),
        "append",
        write_batch,
        warehouse,
        SCHOOL_MEANS,
    )


def entrant_features(
    profile_feed: DataFrame, features: Mapping[str, DataFrame], warehouse: Warehouse
) -> TableStream:
    """Deduplicate entrants, join their stored features and append to ``live_entrant_features``."""
    new_entrants = cohorts.get_entrants(profile_feed).distinct()
    enriched = with_features(new_entrants, features, unique=features, even=True)
    return append_to(enriched, warehouse, "live_entrant_features")
