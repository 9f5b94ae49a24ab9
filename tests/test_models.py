"""Tests that validate models against holdout data and exact reference solutions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matricula.codes import LABEL_GPA, LABELS, NUMERIC_FEATURES
from matricula.definitions import definition
from matricula.models import learners, queries, school_clusters, scoring, validation
from matricula.models.least_squares import fit_ols
from matricula.models.search import search_probation_model
from matricula.models.store import load_model, save_model
from matricula.plans.labels import filter_graded
from matricula.plans.training import build_training_rows
from matricula.sources.scratch import create_literal_table, stage
from tests.building import make_extract
from tests.comparing import assert_matches_sql, assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def rows(sample):
    return stage(filter_graded(build_training_rows(sample)), "test")


@pytest.fixture(scope="module")
def split(rows):
    return validation.split_by_period(rows, queries.FIRST_TEST_PERIOD)


@pytest.fixture(scope="module")
def probation_model(split):
    return learners.fit_probation_model(split[0])


@pytest.fixture(params=["sample_folder", "messy_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(folder, sql):
    with connect_duckdb(folder) as connection:
        return connection.execute(sql).df()


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def test_risk_beats_base_rate_brier_score_and_core_gpa_auc(split, probation_model):
    train_df, test_df = split
    base_rate = train_df.agg(F.avg("probation_ind")).first()[0]
    columns = "risk", "probation_ind AS y", "double(hs_core_gpa) AS core"
    scored = probation_model.transform(test_df).selectExpr(*columns).toPandas()
    assert scored.risk.between(0, 1).all()
    assert ((scored.risk - scored.y) ** 2).mean() < ((base_rate - scored.y) ** 2).mean()
    in_range = scored[scored.core <= 5]
    assert area_under_curve(in_range.risk, in_range.y) > area_under_curve(
        -in_range.core, in_range.y
    )


def test_classifier_query_scores_exactly_the_holdout_cohorts(
    spark, sample_folder, split, probation_model
):
    scored_df = queries.probation_classifier(spark, sample_folder)
    expected = probation_model.transform(split[1]).select(scored_df.columns).collect()
    assert_same_rows(scored_df, expected, tolerance=1e-6)


@pytest.mark.parametrize("value", [None, -5, 999_999_999_999])
def test_null_and_out_of_range_features_produce_valid_risk(
    split, probation_model, value
):
    invalid_df = split[1].withColumns(
        {name: F.lit(value).cast("double") for name in NUMERIC_FEATURES}
    )
    (risk,) = {
        row.risk
        for row in probation_model.transform(invalid_df).select("risk").collect()
    }
    assert 0 <= risk <= 1


def test_risk_is_calibrated_in_large_groups(split, probation_model):
    scored_df = probation_model.transform(split[1])
    groups = {
        row.indicator: row
        for row in validation.compute_calibration_by_group(scored_df).collect()
    }
    women = (
        scored_df.where("gender_f > 0")
        .selectExpr("risk", "probation_ind AS y")
        .toPandas()
    )
    expected = (
        len(women),
        women.y.mean(),
        women.risk.mean(),
        ((women.risk - women.y) ** 2).mean(),
    )
    assert groups["gender_f"][1:] == pytest.approx(expected)
    large_groups = [group for group in groups.values() if group.test_rows >= 500]
    assert large_groups and all(
        abs(group.mean_risk - group.observed_rate) < 0.08 for group in large_groups
    )


def test_contributions_reconstruct_risk_and_low_gpa_increases_it(
    split, probation_model
):
    train_df, test_df = split
    students_df = stage(test_df.dropDuplicates(["person_uid"]), "test")
    explanations = defaultdict(list)
    for row in (
        scoring.explain_risk(probation_model, train_df, students_df)
        .sort("factor_rank")
        .collect()
    ):
        explanations[row.person_uid].append(row)
    assert len(explanations) == students_df.count()
    for factors in explanations.values():
        contributions = [factor.contribution for factor in factors]
        assert contributions == sorted(contributions, reverse=True)
        log_odds = factors[0].baseline_log_odds + sum(contributions)
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(factors[0].risk)
    low_gpa_rows = students_df.where("hs_core_gpa BETWEEN 1 AND 2.6").collect()
    gpa_contribs = [
        f.contribution
        for s in low_gpa_rows
        for f in explanations[s.person_uid]
        if f.factor == "core_gpa"
    ]
    assert gpa_contribs and min(gpa_contribs) > 0


def test_ordinal_probabilities_are_monotonic_and_beat_base_rates(split):
    train_df, test_df = split
    model = learners.fit_ordinal_model(train_df)
    probabilities = (
        model.transform(test_df).select(*(f"p_{label}" for label in LABELS)).collect()
    )
    assert all(
        0 <= row[0] and list(row) == sorted(row) and row[-1] <= 1
        for row in probabilities
    )
    base_rates = train_df.select(*LABELS).toPandas().mean()
    by_label = (
        scoring.predict_threshold_probabilities(model, test_df)
        .toPandas()
        .groupby("label_name")
    )
    assert dict(by_label.size()) == dict.fromkeys(LABELS, len(probabilities))
    for label, scored in by_label:
        brier_score = ((scored.probability - scored.label_value) ** 2).mean()
        assert brier_score < ((base_rates[label] - scored.label_value) ** 2).mean()


@pytest.mark.parametrize(
    "few", ["false", "first_term_term_gpa = 4", "first_term_term_gpa < 1"]
)
def test_models_handle_empty_or_single_class_training_data(split, few):
    train_df, test_df = split[0].where(few), split[1]
    risks_df = learners.fit_probation_model(train_df).transform(test_df)
    assert risks_df.where("risk BETWEEN 0 AND 1").count() == test_df.count()
    probabilities_df = scoring.predict_threshold_probabilities(
        learners.fit_ordinal_model(train_df), test_df
    )
    assert (
        probabilities_df.where("probability BETWEEN 0 AND 1").count()
        == len(LABELS) * test_df.count()
    )


def test_search_refits_best_candidate_and_saved_model_round_trips(rows, warehouse):
    model, report = search_probation_model(rows, queries.FIRST_TEST_PERIOD)
    candidates = report.sort("brier_score").collect()
    assert [row.chosen for row in candidates] == [True, False, False, False]
    assert {row.family for row in candidates} == {"logistic", "random_forest"}
    assert candidates[0].train_rows + candidates[0].validation_rows == rows.count()

    with pytest.raises(LookupError):
        load_model(warehouse, "probation")
    save_model(
        warehouse, "probation", learners.fit_probation_model(rows.where("false"))
    )
    save_model(warehouse, "probation", model)
    scored_df = (
        load_model(warehouse, "probation").transform(rows).select("person_uid", "risk")
    )
    assert_same_rows(
        scored_df, model.transform(rows).select("person_uid", "risk").collect()
    )


def test_walk_forward_beats_baseline_and_stores_predictions(rows, warehouse):
    trials = validation.build_walk_forward_trials(
        rows, ["2009", "2023", "2024", "2030"]
    )
    report = validation.run_trials(trials, "year", warehouse, "predictions").collect()
    metrics = {row.year: row for row in report}
    assert (metrics["2009"].train_rows, *metrics["2009"][3:]) == (0, None, None)
    assert metrics["2030"][1:] == (rows.count(), 0, None, None)
    assert (
        metrics["2024"].train_rows
        == metrics["2023"].train_rows + metrics["2023"].test_rows
    )
    predictions = warehouse.read("predictions").toPandas()
    for year in ("2023", "2024"):
        year_predictions = predictions[predictions.year == year]
        rmse = math.sqrt(
            (
                (
                    year_predictions[LABEL_GPA].astype(float)
                    - year_predictions.predicted_gpa
                )
                ** 2
            ).mean()
        )
        assert metrics[year].model_rmse == pytest.approx(rmse)
        assert rmse < 0.94 * metrics[year].baseline_rmse


def test_student_features_improve_rmse_and_context_features_do_not_degrade_it(
    spark, sample_folder
):
    report = queries.feature_group_comparison(spark, sample_folder).collect()
    rmse_ratios = {row.sources: row.model_rmse / row.baseline_rmse for row in report}
    assert (
        rmse_ratios["xyz"] < 0.94
        and rmse_ratios["xyz_zyx"] < 0.94
        and rmse_ratios["zyx"] < 1.01
    )
    split_sizes = query_to_pandas(
        sample_folder,
        f"""SELECT count(first_term_term_gpa) AS n FROM ({definition("model_input_build")})
            GROUP BY profile_academic_period >= '202210' ORDER BY min(profile_academic_period)""",
    )
    assert {(row.train_rows, row.test_rows) for row in report} == {tuple(split_sizes.n)}


def test_advising_list_covers_incoming_cohort(spark, sample_folder, rows):
    scored = queries.score_new_entrants(spark, sample_folder).toPandas()
    incoming = query_to_pandas(sample_folder, definition("scoring_table"))
    assert sorted(scored.person_uid) == sorted(incoming.person_uid)
    assert scored.predicted_gpa.between(0, 4).all()
    assert (scored.needs_advising == (scored.predicted_gpa <= 2)).all()
    assert (
        abs(scored.predicted_gpa.mean() - float(rows.agg(F.avg(LABEL_GPA)).first()[0]))
        < 0.25
    )
    core_gpa = scored.hs_core_gpa.astype(float)
    assert scored.predicted_gpa[core_gpa <= 5].corr(core_gpa[core_gpa <= 5]) > 0.6


def test_regression_matches_numpy_least_squares(spark, folder):
    terms = ["intercept", "hs_core_gpa", "hs_inst_gpa", "hs_gpa_vs_hs_inst_gpa_diff"]
    data = query_to_pandas(
        folder,
        f"""SELECT 1 AS {", ".join(terms)}, first_term_term_gpa
            FROM ({definition("training_table")}) JOIN ({definition("cohort_school")})
            USING (person_uid) WHERE hs_gpa BETWEEN 0 AND 5 AND hs_core_gpa BETWEEN 0 AND 5""",
    ).dropna()
    design = data[terms].to_numpy(float)
    coefficients, (rss,), *_ = np.linalg.lstsq(design, data[LABEL_GPA].to_numpy(float))
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(data) - 4)
    )
    expected = zip(terms, coefficients.tolist(), std_errors.tolist(), [len(data)] * 4)
    assert_same_rows(queries.first_term_gpa_regression(spark, folder), expected)


@pytest.mark.parametrize(
    "points",
    [
        [(0.1 * n, 0.3 * n + 1, n * n) for n in range(9)],
        [(n, 0.1, n * n) for n in range(9)],
        [(1, 2, 3), (2, 1, 0), (5, 5, 1), (None, 7, 7)],
    ],
    ids=["collinear", "constant", "too few"],
)
def test_ols_returns_null_estimates_for_rank_deficient_or_insufficient_data(
    spark, points
):
    df = create_literal_table(spark, points, "a double, b double, y double")
    estimates_df = fit_ols(df, ["a", "b"], "y")
    assert_same_rows(
        estimates_df.select("coefficient", "std_error"), [(None, None)] * 3
    )


def test_school_and_period_effects_minimize_ridge_loss(spark, folder):
    history = query_to_pandas(folder, definition("first_term_history")).dropna(
        subset="first_term_gpa"
    )
    fit = (
        queries.school_period_effects(spark, folder)
        .toPandas()
        .set_index(["effect_kind", "code"])
    )
    global_mean = history.first_term_gpa.mean()
    effects = fit.adjusted_mean - global_mean
    levels = {"school": history.institution, "period": history.profile_academic_period}
    residuals = (
        history.first_term_gpa
        - global_mean
        - sum(levels[kind].map(effects[kind]) for kind in levels)
    )
    for kind, level in levels.items():
        assert dict(fit.row_count[kind]) == dict(level.value_counts())
        neg_gradient = residuals.groupby(level).sum() - 25 * effects[kind]
        assert (neg_gradient / (fit.row_count[kind] + 25)).abs().max() < 1e-7


def test_adjusted_grades_match_converged_alternating_least_squares(spark, folder):
    sql = "SELECT person_uid, course_identification, grade_points FROM course_base"
    course_grades = query_to_pandas(folder, sql).dropna()
    person_idx, person_uids = course_grades.person_uid.factorize()
    course_idx, _ = course_grades.course_identification.factorize()
    grades = course_grades.grade_points.to_numpy(float)
    centered = grades - grades.mean()
    student_effects = np.zeros(len(person_uids))
    counts = np.bincount(person_idx)
    for _ in range(500):
        course_effects = np.bincount(
            course_idx, centered - student_effects[person_idx]
        ) / (np.bincount(course_idx) + 1)
        student_effects = np.bincount(
            person_idx, centered - course_effects[course_idx]
        ) / (counts + 1)
    columns = (
        person_uids,
        counts,
        np.bincount(person_idx, grades) / counts,
        student_effects + grades.mean(),
    )
    expected = zip(*(column.tolist() for column in columns))
    assert_same_rows(
        queries.course_adjusted_grades(spark, folder), expected, tolerance=1e-7
    )


def test_learned_clusters_have_low_inertia_and_correct_school_stats(
    spark, sample_folder
):
    clusters_df = queries.learn_school_clusters(spark, sample_folder)
    assert_matches_sql(
        clusters_df.drop("cluster"),
        sample_folder,
        f"""SELECT institution, count(DISTINCT person_uid) AS students,
                   avg(gpa_value)::DOUBLE AS mean_core_gpa
            FROM ({definition("transcript_values")})
            WHERE subject = 'CORE' AND person_uid IS NOT NULL AND gpa_value BETWEEN 0 AND 5
              AND institution NOT IN ('UNKHSC', 'UNKHS1', 'UNKHS2', 'UNKHS3')
            GROUP BY ALL""",
    )
    schools = clusters_df.toPandas()
    points = schools[["mean_core_gpa"]].assign(size=np.log(schools.students))
    points = (points - points.mean()) / points.std(ddof=0)
    inertia = (
        ((points - points.groupby(schools.cluster).transform("mean")) ** 2).sum().sum()
    )
    assert set(schools.cluster) == set(range(8))
    assert inertia < 0.3 * (points**2).sum().sum()


@pytest.mark.parametrize("gpas", [["3"], ["3", "3"], ["2", "3", "3"]])
def test_fewer_points_than_k_yields_one_cluster_per_distinct_point(spark, gpas):
    transcripts = [(n, f"H{n}", "CORE", gpa) for n, gpa in enumerate(gpas)]
    clusters_df = school_clusters.learn_clusters(
        make_extract(spark, "secondary_school_subject", transcripts)
    )
    cluster_ids = [row.cluster for row in clusters_df.collect()]
    assert len(cluster_ids) == len(gpas) and set(cluster_ids) == set(
        range(len(set(gpas)))
    )


def test_nearest_cluster_assignment_matches_sql_with_batched_centroids(
    spark, sample, sample_folder
):
    assignments_df = school_clusters.assign_unclustered(
        sample.transcripts, sample.clusters, block_rows=3
    )
    assert_matches_sql(
        assignments_df, sample_folder, definition("assign_unclustered_schools")
    )


def test_nearest_cluster_ties_resolve_to_lowest_cluster_id(spark):
    rng = random.Random(6)
    transcripts = [
        (1, school, "CORE", f"{rng.uniform(1, 4):.3f}") for school in "ABCDEFZ" * 3
    ]
    members = [(school, 10) for school in "ABCDEF"] + [
        (school, 2) for school in "FEDCBAA"
    ]
    assignments_df = school_clusters.assign_unclustered(
        make_extract(spark, "secondary_school_subject", transcripts),
        make_extract(spark, "high_school_clusters", [*members, ("Z", None)]),
        subjects=["CORE"],
    )
    assert_same_rows(assignments_df.select("institution", "cluster"), [("Z", 2)])


def test_fit_probation_model_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 400, 1, 4).selectExpr(
        "id % 10 AS x", "int(id % 10 > id % 7) AS outcome"
    )
    train_df = df.mapInArrow(count_rows, df.schema).withColumnRenamed(
        "outcome", "probation_ind"
    )
    model = learners.fit_probation_model(train_df, {"x": ["x"]})
    assert 400 <= rows_read.value < 800
    assert model.stages[-1].coefficients[0] > 0
