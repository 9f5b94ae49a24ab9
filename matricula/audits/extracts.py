"""Audit raw extracts for issues that silently duplicate, bias or drop rows downstream."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula import codes
from matricula.codes import ENTRY_PERIOD, PERIOD, PERSON, SCHOOL
from matricula.functions.values import all_not_null
from matricula.operators.pieces import reduce_in_chunks
from matricula.operators.unions import union_all
from matricula.sources import Extracts, Warehouse
from matricula.sources.schemas import SOURCE_KEYS

ORPHAN_KEYS = "orphan_keys"

# Code values used by filters and indicators, keyed by extract and column.
EXPECTED_CODES: Mapping[str, Mapping[str, Sequence[str]]] = {
    "student_profile_pu": {
        "profile_level": [codes.UNDERGRADUATE],
        "profile_firstime_fulltime_ind": [codes.FIRST_TIME_FULL_TIME],
        "profile_reporting_campus": [codes.MAIN_CAMPUS],
        "profile_admissions_population": codes.BEGINNER_POPULATIONS,
    },
    "frz_gpa_by_term": {
        "freeze_event": [codes.FINAL_SNAPSHOT],
        "academic_study_value": [codes.UNDERGRADUATE],
        "gpa_type": [codes.INSTITUTIONAL_GPA],
    },
    "previous_education": {"institution_type": [codes.HIGH_SCHOOL]},
    "secondary_school_subject": {"subject": [codes.CORE_SUBJECT]},
    "person_detail_pu": {
        column: list(indicators)
        for column, indicators in codes.DEMOGRAPHIC_CODES.items()
    },
}


class ForeignKey(NamedTuple):
    """A foreign key relationship: each ``key`` value in ``rows`` should exist in ``target``."""

    rows: DataFrame
    target: DataFrame
    key: Sequence[str]


def compute_grain_metrics(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary of duplicate rows and null or conflicting ``key_cols`` values."""

    def count_by_key(chunk: DataFrame) -> DataFrame:
        row_counts = chunk.groupBy(*chunk.columns).agg(F.count("*").alias("copies"))
        return row_counts.groupBy(*key_cols).agg(
            F.sum("copies").alias("copies"), F.count("*").alias("variants")
        )

    key_counts = reduce_in_chunks(df, key_cols[0], count_by_key)
    return key_counts.withColumn("complete", all_not_null(*key_cols)).selectExpr(
        "coalesce(sum(copies), 0) AS row_count",
        "coalesce(sum(copies - variants), 0) AS repeated_rows",
        "coalesce(sum(copies) FILTER (WHERE NOT complete), 0) AS null_key_rows",
        "count_if(complete AND variants > 1) AS conflicting_keys",
        "coalesce(max(copies) FILTER (WHERE complete), 0) AS max_rows_per_key",
    )


def audit_grain(extracts: Extracts) -> DataFrame:
    """Run :func:`compute_grain_metrics` on each raw source table."""
    extracts.check(SOURCE_KEYS)
    return union_all(
        compute_grain_metrics(extracts.table(table), key_cols).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table, key_cols in SOURCE_KEYS.items()
    )


def get_foreign_keys(extracts: Extracts) -> dict[str, ForeignKey]:
    """Return the foreign keys that labels and features depend on, keyed by check name."""
    validated = extracts.check(SOURCE_KEYS)
    high_schools = validated.education.filter(
        F.col("institution_type") == codes.HIGH_SCHOOL
    )
    profile = validated.profile.withColumnRenamed(ENTRY_PERIOD, PERIOD)
    return {
        "school_listed": ForeignKey(high_schools, validated.schools, [SCHOOL]),
        "school_clustered": ForeignKey(high_schools, validated.clusters, [SCHOOL]),
        "period_listed": ForeignKey(profile, validated.calendar, [PERIOD]),
        "person_detailed": ForeignKey(profile, validated.person_detail, [PERSON]),
        "grade_enrolled": ForeignKey(validated.term_gpa, profile, [PERSON, PERIOD]),
        "subject_attended": ForeignKey(
            validated.transcripts, validated.education, [PERSON, SCHOOL]
        ),
    }


def find_orphan_keys(foreign_key: ForeignKey) -> DataFrame:
    """Return fully non-null keys missing from the target, each with its ``orphan_rows`` count."""

    def count_unmatched(chunk: DataFrame) -> DataFrame:
        key_counts = chunk.groupBy(*foreign_key.key).agg(
            F.count("*").alias("orphan_rows"), F.bool_or("_is_target").alias("_found")
        )
        return key_counts.filter(~F.col("_found")).drop("_found")

    tagged_keys = union_all(
        df.filter(all_not_null(*foreign_key.key)).select(
            *foreign_key.key, F.lit(is_target).alias("_is_target")
        )
        for df, is_target in [(foreign_key.rows, False), (foreign_key.target, True)]
    )
    return reduce_in_chunks(tagged_keys, foreign_key.key[0], count_unmatched)


def audit_orphan_keys(
    foreign_keys: Mapping[str, ForeignKey], warehouse: Warehouse
) -> DataFrame:
    """Save the orphan keys and return row, null key and orphan counts per foreign key."""
    orphans = union_all(
        find_orphan_keys(foreign_key).select(
            F.lit(name).alias("check_name"), "orphan_rows", *foreign_key.key
        )
        for name, foreign_key in foreign_keys.items()
    )
    warehouse.replace(ORPHAN_KEYS, orphans)
    row_counts = union_all(
        foreign_key.rows.agg(
            F.lit(name).alias("check_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(~all_not_null(*foreign_key.key)).alias("null_key_rows"),
        )
        for name, foreign_key in foreign_keys.items()
    )
    by_check = warehouse.read(ORPHAN_KEYS).groupBy("check_name")
    orphan_counts = by_check.agg(
        F.sum("orphan_rows").alias("orphan_rows"), F.count("*").alias("orphan_keys")
    )
    return row_counts.join(orphan_counts, "check_name", "left").fillna(0)


def find_unknown_codes(extracts: Extracts) -> DataFrame:
    """Count unexpected code values, suggesting any match found after trimming and uppercasing."""
    extracts.check(EXPECTED_CODES)
    unexpected = union_all(
        _find_unexpected_values(extracts.table(table), columns)
        for table, columns in EXPECTED_CODES.items()
    )
    value_counts = unexpected.groupBy("column_name", "code_value").agg(
        F.count("*").alias("row_count")
    )

    normalized = F.translate(
        F.trim("code_value"), string.ascii_lowercase, string.ascii_uppercase
    )
    suggested_codes = [
        F.when(
            (F.col("column_name") == column) & normalized.isin(*expected), normalized
        )
        for columns in EXPECTED_CODES.values()
        for column, expected in columns.items()
    ]
    return value_counts.withColumn("near_code", F.coalesce(*suggested_codes))


def _find_unexpected_values(
    df: DataFrame, expected_codes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per non-null cell whose value is not an expected code for its column."""
    unexpected = {
        c: F.when(~F.col(c).isin(*expected), F.col(c))
        for c, expected in expected_codes.items()
    }
    return (
        df.withColumns(unexpected)
        .unpivot([], list(expected_codes), "column_name", "code_value")
        .dropna()
    )
