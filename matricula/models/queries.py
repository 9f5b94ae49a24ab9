"""Entry points for running models on a folder of extracts.

Models and predictions are saved in a new warehouse in the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matricula.codes import (
    ENTRY_PERIOD,
    EXTRACT_DATE,
    INCOMING_PERIOD,
    PERSON,
    PROBATION,
)
from matricula.models import (
    adjusted_means,
    jobs,
    learners,
    school_clusters,
    scoring,
    validation,
)
from matricula.models.inputs import CONTEXT_FACTORS, STUDENT_FACTORS
from matricula.models.least_squares import estimate_high_school_contributions
from matricula.models.validation import Trial, split_by_period
from matricula.plans import standard
from matricula.plans.school_means import SchoolHistory
from matricula.sources import Extracts, Warehouse

FIRST_TEST_PERIOD = "202210"
WALK_FORWARD_YEARS = ("2020", "2021", "2022", "2023", "2024")


def probation_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train the probation model on earlier cohorts, save it, and score the later cohorts."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    predictions = jobs.train_probation_model(extracts, warehouse, FIRST_TEST_PERIOD)
    return predictions.select(PERSON, ENTRY_PERIOD, PROBATION, "risk")


def risk_calibration_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted risk with the observed probation rate per group in the test cohorts."""
    train, test = split_by_period(
        jobs.stage_graded_rows(Extracts(spark, folder)), FIRST_TEST_PERIOD
    )
    return validation.compute_calibration_by_group(
        learners.fit_probation_model(train).transform(test)
    )


def probation_model_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compare probation models on the later cohorts, then refit and save the best."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    return jobs.tune_probation_model(extracts, warehouse, FIRST_TEST_PERIOD)


def probation_risk_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Report each incoming entrant's probation risk and per-factor contributions for advisers."""
    train, entrants = jobs.prepare_training_and_scoring_rows(
        Extracts(spark, folder), INCOMING_PERIOD
    )
    return scoring.explain_risk(learners.fit_probation_model(train), train, entrants)


def gpa_ladder_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Predict monotonic probabilities for all nine GPA thresholds on the test cohorts."""
    train, test = split_by_period(
        jobs.stage_graded_rows(Extracts(spark, folder)), FIRST_TEST_PERIOD
    )
    return scoring.predict_threshold_probabilities(
        learners.fit_ordinal_model(train), test
    )


def score_new_entrants(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all completed cohorts, save the model, and publish the entrants' advising list."""
    extracts = Extracts(spark, folder)
    warehouse = Warehouse.scratch(spark)
    return jobs.publish_advising_list(
        extracts, warehouse, INCOMING_PERIOD, EXTRACT_DATE
    )


def walk_forward_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the GPA model, predicting each year from earlier years only."""
    trials = validation.build_walk_forward_trials(
        jobs.stage_graded_rows(Extracts(spark, folder)), WALK_FORWARD_YEARS
    )
    warehouse = Warehouse.scratch(spark)
    return validation.run_trials(
        trials, "test_year", warehouse, "walk_forward_predictions"
    )


def feature_group_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Run a feature ablation of the GPA model: student features, context features, and both."""
    extracts = Extracts(spark, folder)
    graded_df = jobs.stage_graded_rows(
        extracts, hs_context_features=extracts.school_context
    )
    train, test = split_by_period(graded_df, FIRST_TEST_PERIOD)
    trials = {
        "xyz": Trial(train, test, STUDENT_FACTORS),
        "zyx": Trial(train, test, CONTEXT_FACTORS),
        "xyz_zyx": Trial(train, test, {**STUDENT_FACTORS, **CONTEXT_FACTORS}),
    }
    warehouse = Warehouse.scratch(spark)
    return validation.run_trials(
        trials, "sources", warehouse, "feature_group_predictions"
    )


def first_term_gpa_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress first-term GPA on core GPA, the school mean and the student's deviation from it."""
    extracts = Extracts(spark, folder)
    history = SchoolHistory.of(extracts)
    return estimate_high_school_contributions(
        standard.build_labels(extracts), standard.core_gpa(extracts), history
    )


def school_period_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each high school's effect on first-term GPA, controlling for entry period."""
    history = standard.weighted_history(Extracts(spark, folder))
    return adjusted_means.compute_school_and_period_means(history)


def course_adjusted_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust each student's mean grade for course difficulty, for a fairer outcome than raw GPA."""
    return adjusted_means.compute_course_adjusted_grades(
        Extracts(spark, folder).courses
    )


def learn_school_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster schools by mean core GPA and size, and write a new ``high_school_clusters`` table."""
    return jobs.publish_school_clusters(
        Extracts(spark, folder), Warehouse.scratch(spark)
    )


def assign_unclustered_schools(spark: SparkSession, folder: str) -> DataFrame:
    """Assign unclustered schools to the nearest cluster, so fewer need the national fallback."""
    extracts = Extracts(spark, folder)
    return school_clusters.assign_unclustered(extracts.transcripts, extracts.clusters)
