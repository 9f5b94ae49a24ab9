"""Feature encoding for model inputs.

The encoding is stateless, so test data cannot leak into it. Missing values are filled with 0 and
paired with a missing indicator, which lets a linear model learn the best imputed value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from matricula.codes import DEMOGRAPHIC_CODES, GRADING_SCALES, SCHOOL_SCALE_MAX

# Maps each adviser-facing factor to the SQL terms that encode it. Null terms are filled with 0.
Factors = Mapping[str, Sequence[str]]

FEATURES_COL = "features"
TYPICAL_GPA = 3

_CORE_GPA = "double(hs_core_gpa)"
_OVERALL_GPA = "round(hs_gpa_vs_hs_inst_gpa_diff + hs_inst_gpa, 6)"
_SCHOOL_MEAN = f"hs_inst_gpa - {TYPICAL_GPA}"
_HAS_SCHOOL_MEAN = "num_students_for_inst_gpa IS NOT NULL"


def _centre_gpa(gpa: str) -> str:
    """Build SQL that converts a school GPA to the four-point scale and subtracts ``TYPICAL_GPA``.

    The expression is null if the GPA fits no known grading scale.
    """
    cases = (
        f"WHEN {gpa} <= {max_gpa} THEN {gpa} * 4 / {scale}"
        for scale, max_gpa in GRADING_SCALES.items()
    )
    return f"(CASE WHEN {gpa} < 0 THEN NULL {' '.join(cases)} END - {TYPICAL_GPA})"


def _build_gpa_terms(gpa: str, other_gpa: str) -> list[str]:
    """Build the SQL terms that encode a GPA.

    These are the centred value, its interaction with ``other_gpa`` being missing, a missing
    indicator, and an indicator for values above the standard scale.
    """
    centred_gpa = _centre_gpa(gpa)
    return [
        centred_gpa,
        f"IF({_centre_gpa(other_gpa)} IS NULL, {centred_gpa}, 0)",
        f"{centred_gpa} IS NULL",
        f"{gpa} > {SCHOOL_SCALE_MAX}",
    ]


# The school code is not a feature because the school mean already encodes the school's history.
STUDENT_FACTORS: Factors = {
    "core_gpa": _build_gpa_terms(_CORE_GPA, _OVERALL_GPA),
    "overall_school_gpa": _build_gpa_terms(_OVERALL_GPA, _CORE_GPA),
    "school_history": [
        _SCHOOL_MEAN,
        f"IF({_HAS_SCHOOL_MEAN}, {_SCHOOL_MEAN}, 0)",
        "hs_inst_gpa IS NULL",
        _HAS_SCHOOL_MEAN,
    ],
    **{
        attribute: [f"{indicator} > 0" for indicator in indicators.values()]
        for attribute, indicators in DEMOGRAPHIC_CODES.items()
    },
}

CONTEXT_FACTORS: Factors = {
    "area_income": ["ln(zip_median_income / 60000)", "zip_median_income > 0"],
    "area_degrees": ["zip_degree_share", "zip_degree_share IS NULL"],
    "acceptance_rate": ["hs_acceptance_rate", "hs_acceptance_rate IS NULL"],
}


def get_term_columns(factors: Factors) -> dict[str, str]:
    """Map each term's column name to its factor, in feature vector order."""
    return {
        f"term_{factor}_{position}": factor
        for factor, terms in factors.items()
        for position in range(len(terms))
    }


def build_encoding_stages(factors: Factors) -> list[Transformer]:
    """Build stages that add the :func:`get_term_columns` columns and the ``features`` vector."""
    columns = list(get_term_columns(factors))
    terms = [term for terms in factors.values() for term in terms]
    projection = ", ".join(
        f"coalesce(double({t}), 0D) AS {c}" for t, c in zip(terms, columns)
    )
    return [
        SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
        VectorAssembler(inputCols=columns, outputCol=FEATURES_COL),
    ]
