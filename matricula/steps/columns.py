"""Steps that derive columns from row-level expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula import codes
from matricula.codes import ENTRY_PERIOD, PERIOD, PERSON
from matricula.functions import names, periods, thresholds
from matricula.functions.gpa_text import parse_gpa
from matricula.plans.freshness import TABLE_KEY
from matricula.plans.school_means import (
    LEVELS,
    SchoolHistory,
    baseline,
    build_level_stats,
)
from matricula.sources import Extracts


def label_at_most(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term GPA with its probation flag, which is null if the GPA is null."""
    flag = thresholds.flag_at_most("gpa", codes.PROBATION_THRESHOLD).alias(
        codes.PROBATION
    )
    return Extracts(spark, folder).term_gpa.select(PERSON, PERIOD, "gpa", flag)


def label_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Return each term GPA with its eight threshold flags, which are 0 if the GPA is null."""
    flags = thresholds.build_threshold_flags("gpa", codes.GPA_LABEL_THRESHOLDS)
    return Extracts(spark, folder).term_gpa.select(PERSON, PERIOD, "gpa", *flags)


def concat_key(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate student ID and period into each term GPA's label key; null if either is null."""
    key = F.concat("id", PERIOD).alias("pk1")
    return Extracts(spark, folder).term_gpa.select("id", PERIOD, key)


def substring_at(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the year, short year (the aid year join key) and term from each enrolment period."""
    return Extracts(spark, folder).profile.select(
        PERSON,
        ENTRY_PERIOD,
        periods.academic_year(ENTRY_PERIOD).alias("academic_year"),
        periods.short_year(ENTRY_PERIOD).alias("short_year"),
        periods.term_code(ENTRY_PERIOD).alias("term"),
    )


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Return each free-text school GPA with its exact numeric value, or null if parsing fails."""
    parsed_gpa = parse_gpa("school_gpa").alias("hs_gpa")
    return Extracts(spark, folder).education.select(PERSON, "school_gpa", parsed_gpa)


def first_non_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return each beginner's school, cluster and nation means, plus the first non-null one."""
    stats = SchoolHistory.of(Extracts(spark, folder)).with_baselines(
        **build_level_stats()
    )
    means = {f"{level}_mean": F.col(f"{level}.mean") for level in LEVELS}
    baseline_gpa = F.coalesce(*means.values()).alias("hs_inst_gpa")
    return stats.select(
        PERSON, *(mean.alias(name) for name, mean in means.items()), baseline_gpa
    )


def difference_from_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each beginner's high-school GPA, its baseline mean and the difference."""
    stats = SchoolHistory.of(Extracts(spark, folder)).with_baselines(
        baseline=baseline()
    )
    return stats.selectExpr(
        PERSON,
        "hs_gpa",
        "baseline.mean AS hs_inst_gpa",
        "hs_gpa - baseline.mean AS difference",
    )


def cast_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each build log timestamp to a date and an ISO date string."""
    date_col = F.to_date("event_time")
    return Extracts(spark, folder).build_log.select(
        *TABLE_KEY,
        date_col.alias("event_date"),
        date_col.cast("string").alias("event_date_text"),
    )


def days_between(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the age of each build log event in calendar days as of the extract date."""
    age = F.datediff(F.lit(codes.EXTRACT_DATE), F.to_date("event_time"))
    return Extracts(spark, folder).build_log.select(
        *TABLE_KEY, "action", age.alias("age_days")
    )


def format_date_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Format the date of each build log event as a table name suffix."""
    date_suffix = names.format_date_suffix("event_time").alias("date_stamp")
    return Extracts(spark, folder).build_log.select(*TABLE_KEY, date_suffix)
