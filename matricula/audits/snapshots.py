"""Compare two published training table snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, PERSON
from matricula.functions.values import differs, zero_if_null


def compare_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count old and new rows, added persons and changed school means per ``new_df`` entry period."""
    persons = _aggregate_by_person(new_df, "new").join(
        _aggregate_by_person(old_df, "old"), [PERSON, ENTRY_PERIOD], "left"
    )
    is_matched = F.isnotnull("old_rows")
    return persons.groupBy(ENTRY_PERIOD).agg(
        zero_if_null(F.sum("old_rows")).alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        F.count_if(~is_matched).alias("added_persons"),
        F.count_if(is_matched & differs("old_mean", "new_mean")).alias(
            "changed_persons"
        ),
    )


def _aggregate_by_person(snapshot: DataFrame, prefix: str) -> DataFrame:
    return snapshot.groupBy(PERSON, ENTRY_PERIOD).agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.max("hs_inst_gpa").alias(f"{prefix}_mean"),
    )
