"""Filter predicates and the two cohort definitions shared by the other plans.

*Entrants* are first-time, full-time undergraduates at one campus. Labels are built for them.
*Beginners* are entrants who enrolled directly from high school and did not start in a summer term.
Their grades are used to compute historical high school statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula import codes
from matricula.codes import ENTRY_PERIOD, PERIOD, PERSON, SCHOOL
from matricula.functions.periods import is_regular_term
from matricula.functions.values import all_not_null

_CAMPUS = "profile_reporting_campus"


def is_undergraduate() -> Column:
    """True for undergraduate profile rows."""
    return F.col("profile_level") == codes.UNDERGRADUATE


def is_first_time() -> Column:
    """True for the entry-period profile row of a first-time, full-time undergraduate."""
    has_first_time_flag = (
        F.col("profile_firstime_fulltime_ind") == codes.FIRST_TIME_FULL_TIME
    )
    return is_undergraduate() & has_first_time_flag


def is_entrant(campus: str | None = codes.MAIN_CAMPUS) -> Column:
    """True for entrant profile rows at ``campus``; ``None`` matches any non-null campus."""
    return is_first_time() & (
        F.isnotnull(_CAMPUS) if campus is None else F.col(_CAMPUS) == campus
    )


def is_beginner(campus: str | None = codes.MAIN_CAMPUS) -> Column:
    """True for beginner profile rows at ``campus``; ``None`` matches any non-null campus."""
    in_beginner_population = F.col("profile_admissions_population").isin(
        *codes.BEGINNER_POPULATIONS
    )
    return is_entrant(campus) & in_beginner_population & is_regular_term(ENTRY_PERIOD)


def is_final_grade(gpa_type: str = codes.INSTITUTIONAL_GPA) -> Column:
    """True for end-of-term GPA rows of the given type, at any study level."""
    return (F.col("freeze_event") == codes.FINAL_SNAPSHOT) & (
        F.col("gpa_type") == gpa_type
    )


def is_label_grade() -> Column:
    """True for the final, institutional, undergraduate GPA rows used to build labels."""
    return is_final_grade() & (F.col("academic_study_value") == codes.UNDERGRADUATE)


def is_high_school() -> Column:
    """True for high school education rows with a non-null person ID."""
    return (F.col("institution_type") == codes.HIGH_SCHOOL) & F.isnotnull(PERSON)


def is_real_school() -> Column:
    """True for a school code that is neither null nor a placeholder."""
    return F.isnotnull(SCHOOL) & ~F.col(SCHOOL).isin(*codes.PLACEHOLDER_SCHOOLS)


def get_entrants(profile: DataFrame) -> DataFrame:
    """Return the person and entry period of each entrant profile row, keeping duplicates."""
    keys_not_null = all_not_null(PERSON, ENTRY_PERIOD)
    return profile.filter(is_entrant() & keys_not_null).select(PERSON, ENTRY_PERIOD)


def get_beginners(profile: DataFrame) -> DataFrame:
    """Return one row per main-campus beginner, with their earliest qualifying entry period."""
    beginners = profile.filter(is_beginner() & F.isnotnull(PERSON))
    return beginners.groupBy(PERSON).agg(F.min(ENTRY_PERIOD).alias(ENTRY_PERIOD))


def get_beginners_per_campus(profile: DataFrame) -> DataFrame:
    """Return one row per ``campus`` and beginner, with the earliest qualifying entry period."""
    beginners = profile.filter(is_beginner(campus=None) & F.isnotnull(PERSON))
    by_campus = beginners.groupBy(F.col(_CAMPUS).alias("campus"), PERSON)
    return by_campus.agg(F.min(ENTRY_PERIOD).alias(ENTRY_PERIOD))


def rename_to_entry_period(term_gpa: DataFrame) -> DataFrame:
    """Rename the GPA period column to match the profile, for use as a cohort join key."""
    return term_gpa.withColumnRenamed(PERIOD, ENTRY_PERIOD)
