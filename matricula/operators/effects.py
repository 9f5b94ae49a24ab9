"""Additive effects of two crossed factors, with a ridge penalty.

The model is ``value = mean + effect(first) + effect(second)``. Given the second factor's effects,
the first factor's have a closed form. Substituting it leaves a positive definite system in the
second factor alone, which the conjugate gradient method solves in a few iterations. The matrix is
never materialised, as that would require a self-join of the levels. Instead, each iteration runs
two joins over the cells of the two-way table. All vectors are DataFrames, so either factor may
have arbitrarily high cardinality.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matricula.functions.values import all_not_null, safe_divide
from matricula.operators.joins import skew_join
from matricula.sources.scratch import IterationCheckpointer, create_scratch_folder
from matricula.sources.warehouse import Warehouse


class Effects(NamedTuple):
    """The ``row_count``, ``raw_mean`` and ``adjusted_mean`` for each level of each factor."""

    first: DataFrame
    second: DataFrame


def fit_two_way_effects(
    df: DataFrame,
    first_col: str,
    second_col: str,
    value_col: str,
    penalty: float,
    *,
    copies: str | None = None,
    tolerance: float = 1e-7,
    max_passes: int = 500,
) -> Effects:
    """Fit effects that minimise squared error plus ``penalty`` times the sum of squared effects.

    A level's adjusted mean is the overall mean plus its effect, accurate to ``tolerance``. Pass the
    higher-cardinality factor as ``first_col``: the cells are bucketed by it, so iterations do not
    shuffle them as long as the other factor is small enough to broadcast. ``copies`` optionally
    names a frequency weight column; by default each row has weight 1.
    """
    if penalty <= 0:
        raise ValueError("the effects are unique only with a positive penalty")
    valid_df = df.filter(all_not_null(first_col, second_col, value_col))
    weight = F.col(copies) if copies else F.lit(1)
    cells_df = _stage_cell_totals(
        valid_df.select(first_col, second_col, value_col, weight).toDF(
            "a", "b", "value", "n"
        )
    )
    mean = cells_df.agg(safe_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    cells_df = cells_df.withColumn("excess", F.col("total") - F.col("n") * mean)

    state_df = _solve_conjugate_gradient(
        cells_df,
        _build_initial_state(cells_df, penalty),
        penalty,
        tolerance,
        max_passes,
    )
    first_levels_df = (
        skew_join(cells_df, state_df.select("b", "effect"), ["b"], "inner")
        .groupBy("a")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            (F.expr("sum(excess - n * effect)") / (F.sum("n") + penalty)).alias(
                "effect"
            ),
        )
    )
    return Effects(
        _summarise_levels(first_levels_df, "a", first_col, mean),
        _summarise_levels(state_df, "b", second_col, mean),
    )


def _stage_cell_totals(df: DataFrame) -> DataFrame:
    """Stage the weighted count ``n`` and sum ``total`` per ``(a, b)`` pair, bucketed by ``a``."""
    cells_df = df.groupBy("a", "b").agg(
        F.expr("sum(n) AS n"), F.expr("sum(n * value) AS total")
    )
    spark = df.sparkSession
    scratch = Warehouse(spark, create_scratch_folder(spark, "cells").location)
    scratch.replace("cells", cells_df, bucket_by=["a"])
    return scratch.read("cells")


def _build_initial_state(cells_df: DataFrame, penalty: float) -> DataFrame:
    """Initialise each second-factor level with a zero effect, its residual and matrix row sum."""
    diagonal = F.sum("n") + penalty
    first_levels_df = cells_df.groupBy("a").agg(
        (F.sum("excess") / diagonal).alias("first_effect"),
        (penalty / diagonal).alias("slack"),
    )
    second_levels_df = (
        cells_df.join(first_levels_df, "a")
        .groupBy("b")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            diagonal.cast("double").alias("diagonal"),
            (F.expr("sum(n * slack)") + penalty).alias("row_sum"),
            F.expr("sum(excess - n * first_effect) AS residual"),
        )
    )
    return second_levels_df.selectExpr(
        "*", "0D AS effect", "residual / diagonal AS direction"
    )


def _solve_conjugate_gradient(
    cells_df: DataFrame,
    state_df: DataFrame,
    penalty: float,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    """Solve the reduced system by the diagonally preconditioned conjugate gradient method.

    All inner products are collected as observed metrics of a single write per iteration.
    """
    checkpointer = IterationCheckpointer("fit")
    state_df = checkpointer.store(state_df)
    for _ in range(max_passes):
        observation = Observation()
        state_df = _with_matrix_vector_product(cells_df, state_df, penalty).observe(
            observation,
            # The matrix has no positive off-diagonal entries, so this bounds every effect's error.
            F.expr("coalesce(max(abs(residual) / row_sum), 0D) AS error_bound"),
            F.expr("sum(direction * image) AS curvature"),
            F.expr("sum(residual * residual / diagonal) AS rr"),
            F.expr("sum(residual * image / diagonal) AS ri"),
            F.expr("sum(image * image / diagonal) AS ii"),
        )
        state_df = checkpointer.store(state_df)
        metrics = observation.get
        if metrics["error_bound"] <= tolerance:
            return state_df
        alpha = metrics["rr"] / metrics["curvature"]
        beta = max(
            0.0, 1 + alpha * (alpha * metrics["ii"] - 2 * metrics["ri"]) / metrics["rr"]
        )
        residual = F.col("residual") - alpha * F.col("image")
        state_df = state_df.withColumns(
            {
                "effect": F.col("effect") + alpha * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("diagonal") + beta * F.col("direction"),
            }
        ).drop("image")
    raise ArithmeticError(f"the effects did not converge in {max_passes} passes")


def _with_matrix_vector_product(
    cells_df: DataFrame, state_df: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the reduced system's matrix and ``direction``."""
    first_levels_df = (
        skew_join(cells_df, state_df.select("b", "direction"), ["b"], "inner")
        .groupBy("a")
        .agg((F.expr("sum(n * direction)") / (F.sum("n") + penalty)).alias("pull"))
    )
    correction_df = (
        cells_df.join(first_levels_df, "a")
        .groupBy("b")
        .agg(F.expr("sum(n * pull) AS absorbed"))
    )
    product = F.expr("diagonal * direction - absorbed")
    return (
        state_df.join(correction_df, "b").withColumn("image", product).drop("absorbed")
    )


def _summarise_levels(
    levels_df: DataFrame, level_col: str, output_col: str, mean: float
) -> DataFrame:
    return levels_df.select(
        F.col(level_col).alias(output_col),
        F.col("n").alias("row_count"),
        safe_divide("total", "n").alias("raw_mean"),
        (F.col("effect") + mean).alias("adjusted_mean"),
    )
