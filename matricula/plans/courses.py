"""Course registration features. A student can appear in multiple periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import COURSE, MIN_SUPPORT, PERIOD, PERSON
from matricula.functions.values import all_not_null
from matricula.operators import prior
from matricula.operators.joins import skew_join
from matricula.operators.records import get_max_row_per_key
from matricula.operators.temporal import with_calendar_period
from matricula.plans.calendar import build_academic_intervals

_GROUP_KEYS = ["depth", "group_code"]

# Course hierarchy levels, from least to most specific, mapped to their group code SQL expressions.
_COURSE_LEVELS = {
    "all": "''",
    "faculty": f"substring({COURSE}, 1, 4)",
    "course": COURSE,
}


def assign_registration_periods(courses: DataFrame, calendar: DataFrame) -> DataFrame:
    """Map each registration's date to a calendar period and count the matching periods."""
    registrations = courses.select(PERSON, PERIOD, COURSE, "registered_on")
    intervals = build_academic_intervals(calendar)
    return with_calendar_period(
        registrations,
        "registered_on",
        intervals,
        "registered_period",
        "matching_periods",
    )


def course_prior_stats(courses: DataFrame) -> DataFrame:
    """Compute prior distinct student count, grade count and mean grade per course and period."""
    stats = prior.prior_stats(courses, [COURSE], PERIOD, PERSON, "grade_points")
    return stats.withColumnsRenamed(
        {"prior_entities": "prior_students", "prior_values": "prior_grades"}
    )


def compute_course_fallback_means(
    courses: DataFrame, more_than: int = MIN_SUPPORT
) -> DataFrame:
    """Compute each registration's prior course mean, falling back to faculty, then all courses.

    A level qualifies if prior periods contain a grade and more than ``more_than`` distinct
    students. The level is selected once per course and period, then joined to the registrations.
    """
    valid_df = courses.filter(all_not_null(PERSON, PERIOD, COURSE))
    stats = prior.prior_stats(
        _explode_levels(valid_df), _GROUP_KEYS, PERIOD, PERSON, "grade_points"
    )
    supported_stats = prior.filter_by_support(stats, more_than).filter(
        F.isnotnull("prior_mean")
    )

    offerings = valid_df.select(COURSE, PERIOD).distinct()
    candidates = skew_join(
        _explode_levels(offerings), supported_stats, [*_GROUP_KEYS, PERIOD], "inner"
    )
    selected_stats = get_max_row_per_key(
        candidates, [COURSE, PERIOD], ["depth"]
    ).select(
        COURSE,
        PERIOD,
        F.get(F.lit(list(_COURSE_LEVELS)), "depth").alias("group_level"),
        F.col("prior_entities").alias("prior_students"),
        "prior_mean",
    )
    registrations = valid_df.select(PERSON, PERIOD, COURSE).distinct()
    return skew_join(registrations, selected_stats, [COURSE, PERIOD]).select(
        *registrations.columns, "group_level", "prior_students", "prior_mean"
    )


def _explode_levels(df: DataFrame) -> DataFrame:
    group_codes = F.array(*map(F.expr, _COURSE_LEVELS.values()))
    return df.select("*", F.posexplode(group_codes).alias(*_GROUP_KEYS))
