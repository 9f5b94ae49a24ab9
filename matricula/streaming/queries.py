"""Predefined queries that run the streaming jobs over a folder of extracts.

Each query replays its extracts in three deliveries and returns the final table. The stream stops
after each delivery and resumes from its checkpoint for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matricula.sources import Extracts
from matricula.streaming.jobs import STREAM_JOBS


def stream_first_term_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Join incoming final grades to enrolments and append the resulting label rows."""
    return STREAM_JOBS["labels"].rehearse(Extracts(spark, folder))


def stream_labels_two_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Update each entrant's label as enrolments and grades arrive in any order."""
    return STREAM_JOBS["entrant_labels"].rehearse(Extracts(spark, folder))


def stream_latest_school(spark: SparkSession, folder: str) -> DataFrame:
    """Update each person's latest high school as education records arrive."""
    return STREAM_JOBS["latest_school"].rehearse(Extracts(spark, folder))


def stream_core_gpa(spark: SparkSession, folder: str) -> DataFrame:
    """Update the core GPA feature as partial transcripts arrive."""
    return STREAM_JOBS["core_gpa"].rehearse(Extracts(spark, folder))


def stream_demographic_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Update the demographic indicators as person records arrive."""
    return STREAM_JOBS["personal_details"].rehearse(Extracts(spark, folder))


def stream_school_prior_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Update the school prior means; a late grade also updates that school's later periods."""
    return STREAM_JOBS["school_means"].rehearse(Extracts(spark, folder))


def stream_entrant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Save the two high-school feature tables, then join them to entrants as they enrol."""
    return STREAM_JOBS["entrant_features"].rehearse(Extracts(spark, folder))


def stream_table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Update each warehouse table's latest build time from the build log."""
    return STREAM_JOBS["table_freshness"].rehearse(Extracts(spark, folder))


def stream_grade_postings_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count final grades per posting day and period to show when late grades require a rebuild."""
    return STREAM_JOBS["daily_postings"].rehearse(Extracts(spark, folder))
