"""Training functions for first-term outcome models.

Each returns a pipeline that accepts training or scoring rows without preprocessing. The solvers
operate on small aggregate matrices, needing one pass over the data for GPA and a few for risk.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import LABEL_GPA, LABELS, PROBATION
from matricula.models.inputs import (
    FEATURES_COL,
    STUDENT_FACTORS,
    TYPICAL_GPA,
    Factors,
    build_encoding_stages,
)
from matricula.sources.scratch import cached

# A small ridge penalty keeps the solution unique when indicators are collinear or constant.
RIDGE_PENALTY = 1e-3


def build_sql_transformer(**columns: str) -> SQLTransformer:
    """Build a pipeline stage that adds SQL expressions as columns."""
    projection = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")


def build_logistic_regression(
    label_col: str, ridge: float = RIDGE_PENALTY
) -> Estimator:
    """Build a logistic regression that writes its predicted probability to ``risk``."""
    return GeneralizedLinearRegression(
        family="binomial",
        labelCol=label_col,
        predictionCol="risk",
        regParam=ridge,
        tol=1e-4,
    )


def fit_gpa_model(
    train: DataFrame, factors: Factors = STUDENT_FACTORS
) -> PipelineModel:
    """Fit a ridge regression that adds ``predicted_gpa``, clipped to [0, 4].

    If ``train`` is empty, the model predicts ``TYPICAL_GPA`` for every row.
    """
    if train.isEmpty():
        return PipelineModel(
            [build_sql_transformer(predicted_gpa=f"double({TYPICAL_GPA})")]
        )
    regression = GeneralizedLinearRegression(labelCol=LABEL_GPA, regParam=RIDGE_PENALTY)
    clipping = build_sql_transformer(
        predicted_gpa="least(4D, greatest(0D, prediction))"
    )
    return Pipeline(stages=[*build_encoding_stages(factors), regression, clipping]).fit(
        train
    )


def fit_probation_model(
    train: DataFrame, factors: Factors = STUDENT_FACTORS
) -> PipelineModel:
    """Fit a logistic regression that adds ``risk``, the probability of probation.

    The encoded rows are cached across solver iterations. If ``train`` is empty, the model predicts
    a risk of 0.5 for every row.
    """
    encoding = build_encoding_stages(factors)
    if train.isEmpty():
        return PipelineModel([*encoding, build_sql_transformer(risk="0.5D")])
    with cached(
        PipelineModel(encoding).transform(train).select(PROBATION, FEATURES_COL)
    ) as encoded_df:
        return PipelineModel(
            [*encoding, build_logistic_regression(PROBATION).fit(encoded_df)]
        )


def fit_ordinal_model(train: DataFrame) -> PipelineModel:
    """Fit a proportional-odds model that adds ``p_<label>`` for each of the nine labels.

    Each label's log-odds are the predicted GPA times a shared slope, plus a per-label intercept.
    Unlike nine separate classifiers, this guarantees that probabilities are monotonic across the
    GPA thresholds. Fitting all nine takes two passes over the data.
    """
    gpa_model = fit_gpa_model(train)
    slope, intercepts = _fit_cut_points(gpa_model.transform(train))
    probabilities = {
        f"p_{label}": f"1 / (1 + exp(-({intercept!r}D + {slope!r}D * predicted_gpa)))"
        for label, intercept in zip(LABELS, intercepts, strict=True)
    }
    return PipelineModel([*gpa_model.stages, build_sql_transformer(**probabilities)])


def _fit_cut_points(predictions: DataFrame) -> tuple[float, list[float]]:
    """Fit the shared slope and non-decreasing intercepts to label rates in GPA bins of 0.01."""
    rates = (
        predictions.groupBy(F.round("predicted_gpa", 2).alias("gpa"))
        .agg(
            F.count("*").alias("students"),
            *(F.avg(label).alias(label) for label in LABELS),
        )
        .unpivot(["gpa", "students"], list(LABELS), "label_name", "rate")
        .selectExpr("*", *(f"label_name = '{label}' AS {label}" for label in LABELS))
    )
    assembler = VectorAssembler(inputCols=["gpa", *LABELS], outputCol=FEATURES_COL)
    with cached(assembler.transform(rates)) as binned_df:
        if binned_df.isEmpty():
            return 0.0, [0.0] * len(LABELS)
        model = (
            build_logistic_regression("rate", ridge=1e-5)
            .setWeightCol("students")
            .fit(binned_df)
        )
    slope, *offsets = map(float, model.coefficients)
    return slope, list(
        accumulate((model.intercept + offset for offset in offsets), max)
    )
