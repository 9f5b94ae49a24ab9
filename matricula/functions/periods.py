"""Expressions for ``YYYYTT`` period codes, which sort as strings and may be malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matricula.codes import SUMMER_TERM


def academic_year(period: str) -> Column:
    """Extract the academic year, the first four characters of a period code."""
    return F.substring(period, 1, 4)


def short_year(code: str) -> Column:
    """Extract characters 3 and 4, the year shared by period ``201810`` and aid year ``1718``."""
    return F.substring(F.col(code).cast("string"), 3, 2)


def term_code(period: str) -> Column:
    """Extract the term code, which is everything after the four-character year."""
    return F.substr(period, F.lit(5))


def is_regular_term(period: str) -> Column:
    """Return true for any term except summer, or null if the period is null."""
    return term_code(period) != SUMMER_TERM


def is_well_formed(period: str) -> Column:
    """Return true if the period code is exactly six ASCII digits."""
    return F.col(period).rlike(r"\A[0-9]{6}\z")


def period_number(period: str) -> Column:
    """Cast a period code to an integer that increases by 100 per year, or null if malformed."""
    return F.when(is_well_formed(period), F.col(period).try_cast("int"))


def add_years_to_period(period: str, years: Column) -> Column:
    """Return the code of the same term ``years`` later, or null if the code is malformed."""
    shifted_period = period_number(period) + years * 100
    return F.when(
        shifted_period <= 999_999, F.lpad(shifted_period.cast("string"), 6, "0")
    )
