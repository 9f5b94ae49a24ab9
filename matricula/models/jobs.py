"""Recurring jobs that train models on the extracts, save them and publish result tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from matricula.codes import SCHOOL
from matricula.jobs.model_input import Snapshot
from matricula.models import learners, scoring
from matricula.models.school_clusters import learn_clusters
from matricula.models.search import search_probation_model
from matricula.models.store import load_model, save_model
from matricula.models.validation import split_by_period
from matricula.plans import standard, training
from matricula.plans.labels import filter_graded
from matricula.sources import Extracts, Warehouse
from matricula.sources.scratch import stage

PROBATION_MODEL = "probation"
GPA_MODEL = "first_term_gpa"


def stage_graded_rows(extracts: Extracts, **extra_features: DataFrame) -> DataFrame:
    """Stage the training rows that have a GPA, so that multi-pass fits do not recompute them.

    Each DataFrame in ``extra_features`` must have one row per person.
    """
    features = training.build_student_features(extracts) | extra_features
    graded_df = training.with_features(
        filter_graded(standard.build_labels(extracts)), features, unique=features
    )
    return stage(graded_df, "training")


def prepare_training_and_scoring_rows(
    extracts: Extracts, period: str
) -> tuple[DataFrame, DataFrame]:
    """Stage and return graded training rows before ``period`` and scoring rows for its entrants."""
    return split_by_period(
        stage(training.build_training_and_scoring_rows(extracts, period), "training"),
        period,
    )


def train_probation_model(
    extracts: Extracts, warehouse: Warehouse, test_start: str
) -> DataFrame:
    """Fit the model on cohorts before ``test_start``, save it, and score the other graded rows."""
    train, test = split_by_period(stage_graded_rows(extracts), test_start)
    model = learners.fit_probation_model(train)
    save_model(warehouse, PROBATION_MODEL, model)
    return model.transform(test)


def tune_probation_model(
    extracts: Extracts, warehouse: Warehouse, validation_start: str
) -> DataFrame:
    """Evaluate candidates from ``validation_start`` onwards, save the best, and report on all."""
    model, report = search_probation_model(
        stage_graded_rows(extracts), validation_start
    )
    save_model(warehouse, PROBATION_MODEL, model)
    return report


def publish_advising_list(
    extracts: Extracts,
    warehouse: Warehouse,
    period: str,
    run_date: date,
    model_name: str = "demo",
) -> DataFrame:
    """Fit and save the GPA model, and publish a dated prediction table for a period's entrants.

    Scoring uses the reloaded model, so predictions match what downstream users of it will get.
    """
    table_name = Snapshot(["XYZ"], run_date, model_name).name("predictions")
    train, entrants = prepare_training_and_scoring_rows(extracts, period)
    save_model(warehouse, GPA_MODEL, learners.fit_gpa_model(train))
    warehouse.replace(
        table_name,
        scoring.build_advising_list(load_model(warehouse, GPA_MODEL), entrants),
    )
    return warehouse.read(table_name)


def publish_school_clusters(extracts: Extracts, warehouse: Warehouse) -> DataFrame:
    """Write learned clusters to a table that can replace the ``high_school_clusters`` extract."""
    schools = learn_clusters(extracts.transcripts)
    warehouse.replace("high_school_clusters", schools.select(SCHOOL, "cluster"))
    return schools
