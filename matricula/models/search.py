"""Model selection and hyperparameter search for the probation model."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matricula.codes import PROBATION
from matricula.models.inputs import FEATURES_COL, STUDENT_FACTORS, build_encoding_stages
from matricula.models.learners import fit_probation_model, build_logistic_regression
from matricula.models.validation import split_by_period
from matricula.parallel import map_concurrently
from matricula.sources.scratch import cached, create_literal_table


class Candidate(NamedTuple):
    """A model family (``logistic`` or ``random_forest``) and its hyperparameters."""

    family: str
    settings: dict

    def estimator(self) -> Estimator:
        """Build an estimator whose model outputs the probability of probation as ``risk``."""
        if self.family == "logistic":
            return build_logistic_regression(PROBATION, **self.settings)
        if self.family == "random_forest":
            # The leaves of a regression forest hold probation rates, which are probabilities.
            return RandomForestRegressor(
                labelCol=PROBATION, predictionCol="risk", seed=1, **self.settings
            )
        raise ValueError(f"unknown model family {self.family}")


CANDIDATES = (
    Candidate("logistic", {"ridge": 0.001}),
    Candidate("logistic", {"ridge": 0.3}),
    Candidate(
        "random_forest", {"numTrees": 16, "maxDepth": 4, "minInstancesPerNode": 20}
    ),
    Candidate(
        "random_forest", {"numTrees": 16, "maxDepth": 7, "minInstancesPerNode": 20}
    ),
)

_REPORT_SCHEMA = (
    "family string, settings string, train_rows bigint, validation_rows bigint, "
    "brier_score double, log_loss double, chosen boolean"
)


class SearchResult(NamedTuple):
    """The best model refitted on all rows, and a report with one row per candidate."""

    model: PipelineModel
    report: DataFrame


def search_probation_model(
    df: DataFrame, validate_from: str, candidates: Sequence[Candidate] = CANDIDATES
) -> SearchResult:
    """Train each candidate on the cohorts before ``validate_from`` and validate it on the rest.

    Selects the lowest Brier score, because advisers need well-calibrated probabilities. If either
    split is empty, no candidate is selected and the default model is fitted instead.
    """
    spark = df.sparkSession
    encoding_stages = build_encoding_stages(STUDENT_FACTORS)
    train_df, val_df = split_by_period(
        PipelineModel(encoding_stages).transform(df), validate_from
    )
    with cached(train_df.select(FEATURES_COL, PROBATION)) as cached_train:
        row_counts = cached_train.count(), val_df.count()
        scores = [(None, None)] * len(candidates)
        if all(row_counts):
            scores = map_concurrently(
                spark,
                lambda c: _evaluate_candidate(c, cached_train, val_df),
                candidates,
            )

    best_index = scores.index(min(scores)) if all(row_counts) else None
    if best_index is None:
        model = fit_probation_model(df)
    else:
        model = Pipeline(
            stages=[*encoding_stages, candidates[best_index].estimator()]
        ).fit(df)
    report_rows = [
        (family, json.dumps(params), *row_counts, *score, index == best_index)
        for index, ((family, params), score) in enumerate(zip(candidates, scores))
    ]
    return SearchResult(model, create_literal_table(spark, report_rows, _REPORT_SCHEMA))


def _evaluate_candidate(
    candidate: Candidate, train_df: DataFrame, val_df: DataFrame
) -> Row:
    scored_df = candidate.estimator().fit(train_df).transform(val_df)
    error = F.abs(F.col("risk") - F.col(PROBATION))
    return scored_df.agg(
        F.avg(error * error), -F.avg(F.ln(F.greatest(1 - error, F.lit(1e-15))))
    ).first()
