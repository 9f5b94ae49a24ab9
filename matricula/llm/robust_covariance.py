"""Per-group minimum covariance determinant (MCD) estimation using DataFrame operations.

A group's estimate is the mean and covariance of the fraction of its vectors whose covariance has
the smallest determinant, so outliers outside that subset do not affect it. It is fitted with the
concentration steps of Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance
determinant estimator" (1999): select the vectors nearest to the current estimate and refit.
Fitting starts from the coordinate-wise median. Since a feature may be constant in clean data, a
fixed diagonal is added to every covariance, as in the regularized estimator of Boudt et al. (2020).

Each step scans the vectors once without sorting them. Tasks aggregate moments by group and narrow
distance bucket (``shell``), and a window over each group's few hundred buckets selects the nearest.
Buckets are never split, so the support fraction varies slightly and a group may oscillate between
a few estimates indefinitely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from matricula.operators.joins import skew_join
from matricula.sources.scratch import IterationCheckpointer

# Coordinates are quantized to integer thousandths so that their sums do not depend on row order.
_RESOLUTION = 1000

_SHELLS_PER_DOUBLING = 16

# An exact step never increases the determinant. A group with more increases than this is as close
# to its minimum as bucketing allows, and further decreases only undo earlier increases.
_MAX_RISES = 3


def fit_robust_covariance(
    vectors: DataFrame,
    noise_stddevs: Sequence[float],
    support_fraction: float = 0.6,
    min_vectors: int = 50,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit an MCD estimate of ``vector`` for each ``group`` with at least ``min_vectors`` rows.

    ``noise_stddevs`` holds one standard deviation per coordinate, whose square is added to the
    covariance diagonal. ``support_fraction`` is the fraction of each group used for its estimate.
    Iteration stops when no group's log-determinant decreases by more than ``tolerance``, ignoring
    oscillating groups. The result has ``group``, ``n_vectors``, ``centre``, ``precision`` (the
    inverse covariance, in row-major order) and ``log_determinant``.
    """
    if not 0.5 <= support_fraction <= 1 or min(noise_stddevs) <= 0 or tolerance <= 0:
        raise ValueError(
            "support must be from 0.5 to 1, and noise and tolerance positive"
        )
    checkpointer = IterationCheckpointer("covariances")
    estimates = checkpointer.store(
        _initialize_estimates(vectors, noise_stddevs, min_vectors)
    )
    is_improving = (F.col("gain") > tolerance) & (F.col("rises") <= _MAX_RISES)
    while True:
        observation = Observation()
        updated = _run_concentration_step(
            vectors, estimates, noise_stddevs, support_fraction
        ).observe(observation, F.count_if(is_improving).alias("moving"))
        estimates = checkpointer.store(updated.drop("gain"))
        if not observation.get["moving"]:
            return estimates.drop("rises")


def with_squared_distance(
    df: DataFrame,
    estimates: DataFrame,
    join_key: str,
    dimensions: int,
    how: str = "left",
) -> DataFrame:
    """Join each row to its estimate and add the Mahalanobis ``squared_distance`` of its ``vector``.

    The distance is null if a coordinate or the estimate is missing. It is computed from
    non-nullable scalar columns: bounds and null checks in every term would push the generated
    method past the JVM's 8,000-byte JIT compilation limit, leaving it interpreted for every row.
    """
    axes = range(dimensions)

    def coalesce_to_nan(terms: dict[str, str]) -> list[str]:
        return [
            f"coalesce({term}, double('NaN')) AS {name}" for name, term in terms.items()
        ]

    def row_dot_product(i: int) -> str:
        return " + ".join(
            f"_precision_{i * dimensions + j} * _offset_{j}" for j in axes
        )

    estimate_cols = {f"_centre_{i}": f"centre[{i}]" for i in axes}
    estimate_cols |= {
        f"_precision_{index}": f"matrix[{index}]" for index in range(dimensions**2)
    }
    offset_cols = {f"_offset_{i}": f"vector[{i}] - _centre_{i}" for i in axes}
    distance_sql = " + ".join(f"_offset_{i} * ({row_dot_product(i)})" for i in axes)
    # The lambda keeps the unpacking, which runs once per estimate, out of the generated method.
    unpack_sql = f"transform(array(precision), matrix -> struct({', '.join(coalesce_to_nan(estimate_cols))}))"
    flat_estimates = estimates.selectExpr("*", f"inline({unpack_sql})").drop(
        "centre", "precision"
    )
    return (
        skew_join(df, flat_estimates, [join_key], how)
        .selectExpr("*", *coalesce_to_nan(offset_cols))
        .withColumn("squared_distance", F.expr(f"nanvl({distance_sql}, NULL)"))
        .drop(*estimate_cols, *offset_cols)
    )


def _quantize_sql(i: int) -> str:
    return f"rint(vector[{i}] * {_RESOLUTION})"


def _initialize_estimates(
    vectors: DataFrame, noise_stddevs: Sequence[float], min_vectors: int
) -> DataFrame:
    """Initialize each group's estimate from its medians and the diagonal noise covariance.

    The median aggregate only needs to buffer counts of the few distinct quantized values.
    """
    axes = range(len(noise_stddevs))
    medians = (F.expr(f"median({_quantize_sql(i)}) / {_RESOLUTION}") for i in axes)
    return (
        vectors.groupBy("group")
        .agg(F.count("*").alias("n_vectors"), F.array(*medians).alias("centre"))
        .filter(F.col("n_vectors") >= min_vectors)
        .withColumn(
            "precision",
            F.lit([(i == j) / noise_stddevs[i] ** 2 for i in axes for j in axes]),
        )
        .withColumn("log_determinant", F.lit(float("inf")))
        .withColumn("rises", F.lit(0))
    )


def _run_concentration_step(
    vectors: DataFrame,
    estimates: DataFrame,
    noise_stddevs: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    axes = range(len(noise_stddevs))
    moments = {"n": "1"} | {f"sum_{i}": _quantize_sql(i) for i in axes}
    moments |= {
        f"sum_{i}_{j}": f"{_quantize_sql(i)} * {_quantize_sql(j)}"
        for i in axes
        for j in axes[i:]
    }

    def covariance(i: int, j: int) -> Column:
        empirical_cov = (
            f"sum_{min(i, j)}_{max(i, j)} / n - (sum_{i} / n) * (sum_{j} / n)"
        )
        return F.expr(
            f"({empirical_cov}) / {_RESOLUTION**2} + {(i == j) * noise_stddevs[i] ** 2}D"
        )

    distance_bucket = F.floor(
        F.log2(F.col("squared_distance") + 0.01) * _SHELLS_PER_DOUBLING
    )
    group_cols = ["group", "n_vectors", "log_determinant", "rises"]
    preceding_count = F.sum("n").over(
        Window.partitionBy("group").orderBy("shell")
    ) - F.col("n")
    support_moments = (
        with_squared_distance(vectors, estimates, "group", len(noise_stddevs), "inner")
        .groupBy(*group_cols, distance_bucket.alias("shell"))
        .agg(*(F.expr(f"sum({term})").alias(name) for name, term in moments.items()))
        .withColumn("nearer", preceding_count)
        .filter(F.col("nearer") < F.col("n_vectors") * support_fraction)
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in moments))
    )
    inverted = _invert_matrix(
        F.array(*(covariance(i, j) for i in axes for j in axes)), len(noise_stddevs)
    )
    gain = F.col("log_determinant") - F.col("inverted.log_determinant")
    return support_moments.withColumn("inverted", inverted).select(
        "group",
        "n_vectors",
        F.array(*(F.expr(f"sum_{i} / n / {_RESOLUTION}") for i in axes)).alias(
            "centre"
        ),
        F.col("inverted.matrix").alias("precision"),
        "inverted.log_determinant",
        gain.alias("gain"),
        (F.col("rises") + (gain < 0).cast("int")).alias("rises"),
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """Invert a positive definite matrix by Gauss-Jordan elimination.

    Return a struct of the inverse ``matrix`` and the ``log_determinant`` of the input.
    """

    def eliminate(acc: Column, k: Column) -> Column:
        cells = acc["matrix"]
        pivot = cells[k * size + k]

        def update_cell(cell: Column, index: Column) -> Column:
            i = F.floor(index / size).cast("int")
            j = index % size
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, cell / pivot)
                .when(j == k, -cell / pivot)
                .otherwise(cell - cells[i * size + k] * cells[k * size + j] / pivot)
            )

        return F.struct(
            F.transform(cells, update_cell).alias("matrix"),
            (acc["log_determinant"] + F.log(pivot)).alias("log_determinant"),
        )

    initial_state = F.struct(
        matrix.alias("matrix"), F.lit(0.0).alias("log_determinant")
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(size - 1)), initial_state, eliminate)
