"""Academic calendar lookups and filters on grade posting time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.codes import PERIOD
from matricula.operators.joins import skew_join
from matricula.operators.temporal import build_calendar_intervals


def build_academic_intervals(calendar: DataFrame) -> DataFrame:
    """Return the date intervals between period boundaries, each with its maximum period."""
    return build_calendar_intervals(calendar, PERIOD, "start_date", "end_date")


def with_days_after_end(
    df: DataFrame, date_col: Column, calendar: DataFrame
) -> DataFrame:
    """Add ``days_after_end``, the days from the period's latest end date to ``date_col``."""
    period_ends = calendar.groupBy(PERIOD).agg(F.max("end_date").alias("_end"))
    days_after_end = F.datediff(date_col, "_end").alias("days_after_end")
    return skew_join(df, period_ends, [PERIOD]).select(*df.columns, days_after_end)


def is_posted_before(cutoff_date: date) -> Column:
    """True for GPA rows posted strictly before ``cutoff_date``; null if ``posted_at`` is null."""
    return F.col("posted_at") < F.lit(cutoff_date).cast("timestamp_ntz")


def split_by_posting_date(
    term_gpa: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split GPA rows into those posted before ``cutoff_date`` and those posted on or after it.

    Rows with a null ``posted_at`` are included in the first DataFrame.
    """
    is_before_cutoff = is_posted_before(cutoff_date)
    return term_gpa.filter(is_before_cutoff | F.isnull("posted_at")), term_gpa.filter(
        ~is_before_cutoff
    )
