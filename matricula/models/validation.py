"""Model evaluation on held-out students. All splits are chronological."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, INDICATORS, LABEL_GPA, PERSON, PROBATION
from matricula.functions.periods import academic_year
from matricula.functions.values import exact_mean
from matricula.models.inputs import STUDENT_FACTORS, Factors
from matricula.models.learners import fit_gpa_model
from matricula.operators.unions import union_all
from matricula.parallel import map_concurrently
from matricula.sources import Warehouse
from matricula.sources.scratch import create_literal_table


class Trial(NamedTuple):
    """The training set, test set and input factors for one GPA model evaluation."""

    train: DataFrame
    test: DataFrame
    factors: Factors = STUDENT_FACTORS


def split_by_period(df: DataFrame, period: str) -> tuple[DataFrame, DataFrame]:
    """Split into students who entered before ``period`` and those who entered in or after it."""
    is_earlier = F.col(ENTRY_PERIOD) < period
    return df.filter(is_earlier), df.filter(~is_earlier)


def build_walk_forward_trials(df: DataFrame, years: Iterable[str]) -> dict[str, Trial]:
    """Build one trial per year that trains only on earlier years and tests on that year."""
    entry_year = academic_year(ENTRY_PERIOD)
    return {
        year: Trial(df.filter(entry_year < year), df.filter(entry_year == year))
        for year in years
    }


def run_trials(
    trials: Mapping[str, Trial], name_col: str, warehouse: Warehouse, table: str
) -> DataFrame:
    """Fit the trials concurrently, write their test predictions to ``table`` and return metrics.

    Each trial's RMSE is reported with that of a baseline that always predicts the training mean.
    Both are null if the training or test set is empty.
    """

    def fit_and_predict(name: str) -> tuple[int, DataFrame]:
        train_df, test_df, factors = trials[name]
        train_count, train_mean = train_df.agg(
            F.count("*"), exact_mean(LABEL_GPA)
        ).first()
        return train_count, fit_gpa_model(train_df, factors).transform(test_df).select(
            F.lit(name).alias(name_col),
            PERSON,
            ENTRY_PERIOD,
            LABEL_GPA,
            F.lit(train_mean).cast("double").alias("training_mean"),
            "predicted_gpa",
        )

    train_counts, prediction_dfs = zip(
        *map_concurrently(warehouse.spark, fit_and_predict, trials)
    )
    warehouse.replace(table, union_all(prediction_dfs))
    metrics_df = (
        warehouse.read(table)
        .groupBy(name_col)
        .agg(
            F.count("*").alias("test_rows"),
            F.expr(f"sqrt(avg(pow({LABEL_GPA} - training_mean, 2))) AS baseline_rmse"),
            F.expr(f"sqrt(avg(pow({LABEL_GPA} - predicted_gpa, 2))) AS model_rmse"),
        )
    )
    schema = f"{name_col} string, train_rows bigint"
    return (
        create_literal_table(warehouse.spark, zip(trials, train_counts), schema)
        .join(metrics_df, name_col, "left")
        .fillna({"test_rows": 0})
        .withColumn("model_rmse", F.expr("IF(train_rows > 0, model_rmse, NULL)"))
    )


def compute_calibration_by_group(
    scored_df: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Compare predicted ``risk`` with the observed probation rate for each demographic group."""
    unpivoted_df = scored_df.unpivot(
        [PROBATION, "risk"], list(indicators), "indicator", "value"
    )
    return (
        unpivoted_df.filter("value > 0")
        .groupBy("indicator")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(PROBATION).alias("observed_rate"),
            F.avg("risk").alias("mean_risk"),
            F.expr(f"avg(pow(risk - {PROBATION}, 2)) AS brier_score"),
        )
    )
