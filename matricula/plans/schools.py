"""High school selection and high school GPA features for each person.

The two selection rules can return different schools. :func:`latest_school`, used for
transcripts, prefers dated records and allows placeholder codes. :func:`get_latest_valid_school`,
used for school means, prefers undated records and excludes null and placeholder codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import CORE_SUBJECT, ENTRY_PERIOD, MAIN_SUBJECTS, PERSON, SCHOOL
from matricula.functions.gpa_text import parse_gpa
from matricula.functions.values import all_not_null
from matricula.operators.joins import skew_join
from matricula.operators.records import get_max_row_per_key
from matricula.plans import cohorts

GRAD_DATE = "secondary_school_grad_date"


def latest_school(education: DataFrame) -> DataFrame:
    """Return each person's latest high school by ``grad_date``, breaking ties by highest code.

    Null dates rank last, while null codes rank first among records with the same date.
    ``education`` may be a streaming DataFrame.
    """
    records = education.filter(cohorts.is_high_school()).select(
        PERSON, SCHOOL, F.col(GRAD_DATE).alias("grad_date")
    )
    return get_max_row_per_key(
        records, [PERSON], ["grad_date", SCHOOL], nulls_win=[SCHOOL]
    )


def get_latest_valid_school(education: DataFrame) -> DataFrame:
    """Return each person's latest valid high school record, treating null dates as latest.

    Ties are broken by highest code, then highest ``hs_gpa`` (``school_gpa`` parsed as a number).
    """
    records = education.filter(
        cohorts.is_high_school() & cohorts.is_real_school()
    ).select(
        PERSON, SCHOOL, GRAD_DATE, parse_gpa("school_gpa").alias("hs_gpa"), "school_gpa"
    )
    return get_max_row_per_key(
        records, [PERSON], [GRAD_DATE, SCHOOL, "hs_gpa"], nulls_win=[GRAD_DATE]
    )


def build_history_cohort(
    profile: DataFrame, education: DataFrame, per_campus: bool = False
) -> DataFrame:
    """Return beginners who have a valid high school, with their entry period and school record."""
    beginners = (
        cohorts.get_beginners_per_campus(profile)
        if per_campus
        else cohorts.get_beginners(profile)
    )
    # Neither column can be null, but the explicit filter stops downstream joins from pushing down
    # their own null checks, which would prevent shuffle reuse across consumers of the cohort.
    return beginners.join(get_latest_valid_school(education), PERSON).filter(
        all_not_null(SCHOOL, ENTRY_PERIOD)
    )


def with_nation(cohort: DataFrame, schools: DataFrame) -> DataFrame:
    """Add ``hs_nation``, the lowest nation code listed for the person's school, or null."""
    nations = schools.groupBy(SCHOOL).agg(F.min("nation").alias("hs_nation"))
    return skew_join(cohort, nations, [SCHOOL])


def filter_to_latest_school(df: DataFrame, latest_schools: DataFrame) -> DataFrame:
    """Keep rows matching each person's :func:`latest_school`. ``df`` may be streaming."""
    return skew_join(
        df, latest_schools.select(PERSON, SCHOOL), [PERSON, SCHOOL], "inner"
    )


def filter_core_transcripts(
    transcripts: DataFrame, latest_schools: DataFrame
) -> DataFrame:
    """Return the core-subject summary transcript rows from each person's latest school."""
    return filter_to_latest_school(
        transcripts.filter(F.col("subject") == CORE_SUBJECT), latest_schools
    )


def aggregate_max_core_gpa(core_transcripts: DataFrame) -> DataFrame:
    """Aggregate :func:`filter_core_transcripts` to each person's max parsed GPA and row count."""
    return core_transcripts.groupBy(PERSON).agg(
        F.max(parse_gpa("gpa")).alias("hs_core_gpa"), F.count("*").alias("core_rows")
    )


def core_gpa(education: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Compute each person's maximum core GPA at their latest school; null if none can be parsed."""
    return aggregate_max_core_gpa(
        filter_core_transcripts(transcripts, latest_school(education))
    ).drop("core_rows")


def compute_subject_gpas(
    education: DataFrame,
    transcripts: DataFrame,
    subjects: Sequence[str] = MAIN_SUBJECTS,
) -> DataFrame:
    """Compute the maximum GPA per subject for people with a transcript from their latest school."""
    subject = F.col("subject")
    parsed_df = transcripts.withColumn(
        "gpa", F.when(subject.isin(*subjects), parse_gpa("gpa"))
    )
    max_gpa_aggs = (
        F.max(F.when(subject == s, F.col("gpa"))).alias(f"gpa_{s.lower()}")
        for s in subjects
    )
    school_gpas = parsed_df.groupBy(PERSON, SCHOOL).agg(*max_gpa_aggs)
    return filter_to_latest_school(school_gpas, latest_school(education)).drop(SCHOOL)
