"""Interpretable ordinary least squares (OLS) regression of first-term GPA, with standard errors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import LABEL_GPA, PERSON, SCHOOL_SCALE_MAX
from matricula.functions.values import all_not_null
from matricula.operators.joins import skew_join
from matricula.plans.school_means import SchoolHistory, baseline
from matricula.sources.scratch import create_literal_table

# Features count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_THRESHOLD = 1e-12


def estimate_high_school_contributions(
    labels: DataFrame, core_gpa: DataFrame, history: SchoolHistory
) -> DataFrame:
    """Regress first-term GPA on core GPA, the school mean and the student's deviation from it.

    Students whose school GPA is on a different grading scale are excluded.
    """
    school_features = history.with_baselines(baseline=baseline()).selectExpr(
        PERSON,
        "hs_gpa",
        "baseline.mean AS hs_inst_gpa",
        "hs_gpa - baseline.mean AS hs_gpa_vs_hs_inst_gpa_diff",
    )
    students = school_features.join(core_gpa, PERSON).filter(
        F.col("hs_gpa").between(0, SCHOOL_SCALE_MAX)
        & F.col("hs_core_gpa").between(0, SCHOOL_SCALE_MAX)
    )
    feature_cols = ["hs_core_gpa", "hs_inst_gpa", "hs_gpa_vs_hs_inst_gpa_diff"]
    return fit_ols(
        skew_join(labels, students, [PERSON], "inner"), feature_cols, LABEL_GPA
    )


def fit_ols(df: DataFrame, feature_cols: Sequence[str], target_col: str) -> DataFrame:
    """Return the OLS coefficient and classical standard error for the intercept and each feature.

    The fit uses means and covariances from a single aggregation over rows without nulls. Estimates
    are null if the solution is not unique or there are no residual degrees of freedom.
    """
    columns = [*feature_cols, target_col]
    double_exprs = [f"double({column})" for column in columns]
    covariance_exprs = (
        f"covar_pop({x}, {y})" for x in double_exprs for y in double_exprs
    )
    row_count, means, covariances, all_features_vary = (
        df.filter(all_not_null(*columns))
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({x})' for x in double_exprs)})",
            f"array({', '.join(covariance_exprs)})",
            " AND ".join(f"min({x}) < max({x})" for x in feature_cols),
        )
        .first()
    )
    terms = ["intercept", *feature_cols]
    estimates = None
    if row_count > len(terms) and all_features_vary:
        estimates = _solve_normal_equations(
            row_count, np.array(means), np.reshape(covariances, (len(columns), -1))
        )
    estimates = estimates or [(None, None)] * len(terms)
    return create_literal_table(
        df.sparkSession,
        [
            (term, *estimate, row_count)
            for term, estimate in zip(terms, estimates, strict=True)
        ],
        "term string, coefficient double, std_error double, row_count bigint",
    )


def _solve_normal_equations(
    row_count: int, means: np.ndarray, covariances: np.ndarray
) -> list[tuple[float, float]] | None:
    """Solve the normal equations from means and covariances, with the target ordered last."""
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    mean_x = means[:-1]
    stddevs = np.sqrt(np.diag(cov_xx))
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _COLLINEARITY_THRESHOLD
    ):
        return None
    inverse = np.linalg.inv(cov_xx)
    slopes = inverse @ cov_xy
    variance_scale = max(covariances[-1, -1] - slopes @ cov_xy, 0) / (
        row_count - len(means)
    )
    coefficients = np.append(means[-1] - slopes @ mean_x, slopes)
    variances = variance_scale * np.append(
        1 + mean_x @ inverse @ mean_x, np.diag(inverse)
    )
    return list(zip(coefficients.tolist(), np.sqrt(variances).tolist()))
