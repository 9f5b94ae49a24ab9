"""Indicator columns for citizenship, gender and ethnicity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import DEMOGRAPHIC_CODES, PERSON
from matricula.operators.pivot import Categories, pivot_sums


def deduplicate_person_details(person_detail: DataFrame) -> DataFrame:
    """Return distinct demographic records, dropping rows with a null person ID."""
    return (
        person_detail.filter(F.isnotnull(PERSON))
        .select(PERSON, *DEMOGRAPHIC_CODES)
        .distinct()
    )


def demographic_indicators(
    person_detail: DataFrame, categories: Categories = DEMOGRAPHIC_CODES
) -> DataFrame:
    """Pivot to one row per person, counting distinct records for each code in ``categories``.

    A count exceeds 1 when a person's records differ in another attribute. The output schema does
    not depend on which codes occur in the data. ``person_detail`` may be a streaming DataFrame.
    """
    return pivot_sums(deduplicate_person_details(person_detail), [PERSON], categories)
