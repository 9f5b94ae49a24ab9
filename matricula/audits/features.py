"""Audit feature-to-label joins and profile the assembled features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.codes import ENTRY_PERIOD, LABEL_GPA, NUMERIC_FEATURES, PROBATION
from matricula.functions.values import safe_divide
from matricula.operators.assembly import FeatureTable
from matricula.operators.unions import union_all
from matricula.plans.labels import filter_graded
from matricula.plans.training import CONVENTIONS, JOIN_RULES
from matricula.sources.scratch import create_literal_table


def audit_joins(labels: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the label rows that would be unmatched or fan out when joined to each feature table.

    Both sides are pre-aggregated by join key, so the audit is cheap even if the join would explode.
    """
    return union_all(
        _compute_join_metrics(labels, FeatureTable(name, df, JOIN_RULES.get(name, ())))
        for name, df in tables.items()
    )


def _compute_join_metrics(labels: DataFrame, table: FeatureTable) -> DataFrame:
    join_keys = {
        f"key_{i}": key for i, key in enumerate(CONVENTIONS.join_keys(labels, table))
    }
    labels_by_key = labels.groupBy(
        *(key.of_base(key.base).alias(name) for name, key in join_keys.items())
    )
    features_by_key = table.rows.groupBy(
        *(key.of_table(key.table).alias(name) for name, key in join_keys.items())
    )
    key_counts = labels_by_key.agg(F.count("*").alias("n")).join(
        features_by_key.agg(F.count("*").alias("matches")), list(join_keys), "left"
    )
    return key_counts.agg(
        F.lit(table.name).alias("feature_table"),
        F.expr("sum(n) AS label_rows"),
        F.expr("sum(n) FILTER (WHERE matches IS NULL) AS unmatched_rows"),
        F.expr("sum(n) FILTER (WHERE matches > 1) AS multiplied_rows"),
        F.expr("sum(n * coalesce(matches, 1)) AS joined_rows"),
    ).fillna(0)


def compute_coverage_by_period(
    training_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute null count, range and mean per entry period and feature to detect gaps and drift."""
    feature_values = _unpivot_features(training_df, [ENTRY_PERIOD], features)
    return feature_values.groupBy(ENTRY_PERIOD, "feature").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )


def compute_label_correlations(
    training_df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute each feature's Pearson correlation with first-term GPA and with probation.

    The correlation is null if either variable is constant or there are fewer than two pairs.
    """
    targets = [LABEL_GPA, PROBATION]
    pairs = _unpivot_features(filter_graded(training_df), targets, features).filter(
        F.isnotnull("value")
    )
    # Add a placeholder row per feature so that all-null features still appear in the result.
    placeholders = create_literal_table(
        training_df.sparkSession, zip(features), "feature string"
    )
    correlations = (_pearson("value", target).alias(target) for target in targets)
    metrics = (
        union_all([pairs, placeholders])
        .groupBy("feature")
        .agg(F.count("value").alias("pair_count"), *correlations)
    )
    by_target = metrics.unpivot(
        ["feature", "pair_count"], targets, "target", "correlation"
    )
    return by_target.select("feature", "target", "pair_count", "correlation")


def compute_feature_drift(
    df: DataFrame, period: str, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Measure each feature's distribution drift between ``period`` and all other periods.

    ``shifted_share`` is the total variation distance between the two binned distributions. Bins are
    0.25 wide for absolute values up to 5 and log2-scaled beyond that. Nulls have their own bin.
    """
    value = F.round("value", 6)
    is_incoming = F.col(ENTRY_PERIOD) == period
    log_bin = F.signum(value) * (20 + F.floor(F.log2(F.abs(value))))
    bin_counts = (
        _unpivot_features(df, [ENTRY_PERIOD], features)
        .groupBy(
            "feature",
            F.when(F.abs(value) <= 5, F.floor(value * 4))
            .otherwise(log_bin)
            .alias("bin"),
        )
        .agg(
            F.count_if(~is_incoming).alias("training"),
            F.count_if(is_incoming).alias("incoming"),
        )
    )
    feature_window = Window.partitionBy("feature")
    shares = {
        f"{c}_share": safe_divide(c, F.sum(c).over(feature_window))
        for c in ("training", "incoming")
    }
    return (
        bin_counts.withColumns(shares)
        .groupBy("feature")
        .agg(
            F.sum("training").alias("training_rows"),
            F.sum("incoming").alias("incoming_rows"),
            F.expr("sum(training_share * int(bin IS NULL)) AS training_missing_rate"),
            F.expr("sum(incoming_share * int(bin IS NULL)) AS incoming_missing_rate"),
            F.expr("sum(abs(training_share - incoming_share)) / 2 AS shifted_share"),
        )
    )


def _pearson(x: str, y: str) -> Column:
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def _unpivot_features(
    df: DataFrame, id_cols: list[str], features: Sequence[str]
) -> DataFrame:
    numeric_df = df.selectExpr(
        *id_cols, *(f"CAST({name} AS DOUBLE) AS {name}" for name in features)
    )
    return numeric_df.unpivot(id_cols, list(features), "feature", "value")
