"""Steps that join two or more tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.codes import COURSE, ENTRY_PERIOD, OVERALL_GPA, PERIOD, PERSON, SCHOOL
from matricula.operators import temporal
from matricula.operators.joins import left_join_hot_keys, skew_join
from matricula.operators.prior import prior_stats
from matricula.operators.records import filter_to_group_max
from matricula.plans import cohorts, schools
from matricula.plans.calendar import build_academic_intervals
from matricula.plans.queries import cluster_prior_mean
from matricula.plans.training import with_features
from matricula.sources import Extracts


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join enrolments to term GPAs on person and period."""
    data = Extracts(spark, folder)
    joined = data.profile.join(
        cohorts.rename_to_entry_period(data.term_gpa), [PERSON, ENTRY_PERIOD]
    )
    return joined.select(
        PERSON, ENTRY_PERIOD, "profile_level", "freeze_event", "gpa_type", "gpa"
    )


def join_implicit(spark: SparkSession, folder: str) -> DataFrame:
    """Return core transcript rows that match the latest school record on person and school."""
    data = Extracts(spark, folder)
    return schools.filter_core_transcripts(
        data.transcripts, schools.latest_school(data.education)
    )


def join_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the school's nation for each education row; duplicate lookup keys fan out the row."""
    data = Extracts(spark, folder)
    return left_join_hot_keys(data.education, data.schools, [SCHOOL]).select(
        PERSON, SCHOOL, "nation"
    )


def join_left_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Left join entrants to their raw person details and school context."""
    data = Extracts(spark, folder)
    tables = {
        "person_detail_pu": data.person_detail,
        "hs_context_features": data.school_context,
    }
    return with_features(cohorts.get_entrants(data.profile), tables)


def join_group_max(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each person's high-school rows with the latest graduation date; all if none is dated."""
    records = Extracts(spark, folder).education.filter(cohorts.is_high_school())
    return filter_to_group_max(records, [PERSON], schools.GRAD_DATE)


def join_prior_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Join each registration to its course's statistics from prior periods.

    Aggregating first avoids a row-level self-join, whose output would grow quadratically.
    """
    courses = Extracts(spark, folder).courses
    course_stats = prior_stats(courses, [COURSE], PERIOD, PERSON, "grade_points")
    return skew_join(
        courses.select(COURSE, PERIOD, PERSON), course_stats, [COURSE, PERIOD]
    )


def join_period_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Cross join the schools in the institution table with all calendar periods."""
    data = Extracts(spark, folder)
    school_ids = data.schools.select(SCHOOL).dropna()
    periods = data.calendar.select(PERIOD).dropna()
    return temporal.build_period_grid(school_ids, periods)


def join_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each registration to the student's latest overall GPA as of its period (inclusive).

    Ties within a period are resolved by taking the highest GPA.
    """
    data = Extracts(spark, folder)
    gpa_history = data.term_gpa.filter(cohorts.is_final_grade(OVERALL_GPA)).selectExpr(
        PERSON, f"{PERIOD} AS gpa_period", "gpa AS overall_gpa"
    )
    registrations = data.courses.select(PERSON, PERIOD, COURSE)
    return temporal.as_of_join(
        registrations, gpa_history, [PERSON], PERIOD, "gpa_period"
    )


def join_group_members(spark: SparkSession, folder: str) -> DataFrame:
    """Join each cluster's prior-period means to its distinct member schools."""
    members = Extracts(spark, folder).clusters.distinct()
    return skew_join(members, cluster_prior_mean(spark, folder), ["cluster"], "inner")


def join_date_to_period(spark: SparkSession, folder: str) -> DataFrame:
    """Map each term GPA's posting date to a calendar period, or null if it is between periods."""
    data = Extracts(spark, folder)
    postings = data.term_gpa.select(
        PERSON, PERIOD, F.to_date("posted_at").alias("posted_day")
    )
    intervals = build_academic_intervals(data.calendar)
    return temporal.with_calendar_period(
        postings, "posted_day", intervals, "posted_period"
    )


def join_inferred_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Join registrations to person- and period-keyed tables, inferring join keys from schemas."""
    data = Extracts(spark, folder)
    tables = {
        "hs_context_features": data.school_context,
        "academic_calendar": data.calendar,
    }
    return with_features(data.courses.select(PERSON, PERIOD, COURSE), tables)


def join_derived_key(spark: SparkSession, folder: str) -> DataFrame:
    """Join registrations to financial aid using a year key derived from the period and aid year."""
    data = Extracts(spark, folder)
    return with_features(
        data.courses.select(PERSON, PERIOD, COURSE), {"aid_features": data.aid}
    )
