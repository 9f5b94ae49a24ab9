"""Parsing and validation of manually entered GPA strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GPA_TYPE = "decimal(18,6)"

# Possessive quantifiers keep matching linear on the long free-text values found in GPA columns.
_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL_PATTERN = rf"\A\s*+{_DIGITS}\s*+\z"
_SCIENTIFIC_PATTERN = rf"\A\s*+{_DIGITS}[eE][+-]?\d++\s*+\z"


def parse_gpa(column: str) -> Column:
    """Parse a GPA string as a decimal rounded to six places, or return null if it is invalid.

    A valid string is an ASCII decimal number with optional sign, exponent and surrounding
    whitespace, whose value has at most twelve integer digits. Values are not rescaled.
    """
    text = F.col(column)
    parsed = text.try_cast(GPA_TYPE)
    # Check extreme exponents as doubles, because a decimal cast would expand all their digits.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-7, F.lit(0).cast(GPA_TYPE)).when(
        magnitude < 1e13, parsed
    )
    return F.when(text.rlike(_DECIMAL_PATTERN), parsed).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific
    )


def is_invalid_gpa(column: str) -> Column:
    """Return true for a non-null string that cannot be parsed. Nulls are missing, not invalid."""
    return F.isnotnull(column) & F.isnull(parse_gpa(column))
