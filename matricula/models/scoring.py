"""Score students with fitted models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, LABELS, PERSON, PROBATION_THRESHOLD
from matricula.models.inputs import STUDENT_FACTORS, Factors, get_term_columns


def build_advising_list(gpa_model: PipelineModel, entrants: DataFrame) -> DataFrame:
    """Predict each entrant's GPA and flag those at or below the probation threshold."""
    at_risk = F.col("predicted_gpa") <= PROBATION_THRESHOLD
    return gpa_model.transform(entrants).select(
        PERSON, "hs_core_gpa", "predicted_gpa", at_risk.alias("needs_advising")
    )


def predict_threshold_probabilities(
    ordinal_model: PipelineModel, labelled_df: DataFrame
) -> DataFrame:
    """Return label values and predicted probabilities, with one row per input row and label."""
    stack_args = ", ".join(f"'{label}', {label}, p_{label}" for label in LABELS)
    return ordinal_model.transform(labelled_df).selectExpr(
        PERSON,
        ENTRY_PERIOD,
        f"stack({len(LABELS)}, {stack_args}) AS (label_name, label_value, probability)",
    )


def explain_risk(
    probation_model: PipelineModel,
    background: DataFrame,
    entrants: DataFrame,
    factors: Factors = STUDENT_FACTORS,
) -> DataFrame:
    """Compute each factor's contribution to each entrant's log-odds of probation.

    ``contribution`` is relative to the average student in ``background``. The model is linear, so
    the attribution is exact: the contributions and ``baseline_log_odds`` sum to the log-odds of
    ``risk``. ``factor_rank`` 1 is the factor that increases risk the most.
    """
    columns = get_term_columns(factors)
    final_stage = probation_model.stages[-1]
    intercept, weights = 0.0, [0.0] * len(columns)
    if isinstance(final_stage, GeneralizedLinearRegressionModel):
        intercept, weights = final_stage.intercept, list(
            map(float, final_stage.coefficients)
        )
    means = (
        probation_model.transform(background).groupBy().avg(*columns).fillna(0).first()
    )

    terms_by_factor: dict[str, list[str]] = {factor: [] for factor in factors}
    for (column, factor), weight, mean in zip(
        columns.items(), weights, means, strict=True
    ):
        terms_by_factor[factor].append(f"{weight!r}D * ({column} - {mean!r}D)")
    contributions = (
        F.struct(
            F.expr(" + ".join(terms)).alias("contribution"),
            F.lit(factor).alias("factor"),
        )
        for factor, terms in terms_by_factor.items()
    )
    ranked = F.posexplode(F.sort_array(F.array(*contributions), asc=False)).alias(
        "position", "part"
    )
    baseline = intercept + sum(weight * mean for weight, mean in zip(weights, means))
    return (
        probation_model.transform(entrants)
        .select(
            PERSON,
            ENTRY_PERIOD,
            "risk",
            F.lit(baseline).alias("baseline_log_odds"),
            ranked,
        )
        .selectExpr(
            "*", "part.factor", "part.contribution", "position + 1 AS factor_rank"
        )
        .drop("position", "part")
    )
