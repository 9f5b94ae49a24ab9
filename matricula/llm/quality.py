"""Filter out documents whose text statistics are outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.robust_covariance import fit_robust_covariance, with_squared_distance
from matricula.llm.text import row_key, text_or_empty, drop_rows_by_key
from matricula.llm.text_statistics import text_statistics
from matricula.operators.joins import skew_join
from matricula.sources.scratch import stage

# Feature expressions, each mapped to the standard deviation tolerated in any source. The log and
# square root transforms roughly stabilize the variance of lengths and ratios.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_punctuation / word_chars)": 0.04,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_stutters / n_words)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.18,
    "sqrt(n_repeat_words / n_words)": 0.18,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for two base rules, and outlier detection settings for documents that pass them.

    A document is an outlier if its Mahalanobis distance exceeds ``max_distance``. Statistics of
    short texts are noisier, so the covariance is scaled by 1 + ``short_words`` / word count.

    Each estimate is fitted on the central ``support`` fraction of at least ``min_texts`` distinct
    texts. A source with fewer texts falls back to the estimate for its language, then to the one
    for the whole corpus, and finally to the base rules alone.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_distance: float = 5.5
    short_words: float = 20.0
    support: float = 0.6
    min_texts: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance``.

    ``base_failed`` flags rows that fail the base rules. ``distance`` is null for those rows and for
    rows with no estimate. Estimates are fitted on all texts that pass the base rules, after
    deduplication, and do not depend on row order or partitioning.

    Null or empty texts have no words and fail; long texts are not truncated. A null language or
    source is treated as a regular value. Null ids and duplicate rows are preserved, and identical
    rows get identical results. Other columns are ignored, and empty input gives an empty result.
    """
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return _with_quality_results(docs, rules).select(
        "row.doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""

    def join_key(row: Column, origin: Column) -> Column:
        return F.struct(
            row.alias("row"), F.xxhash64(F.to_json(origin)).alias("origin_hash")
        )

    rejected = (
        _with_quality_results(docs, rules)
        .filter(~F.col("kept"))
        .select(join_key(F.col("row"), F.col("origin")))
    )
    return drop_rows_by_key(docs, join_key(row_key(), _origin_key()), rejected)


def _origin_key() -> Column:
    return F.struct(
        *(F.col(n).cast("string").alias(n) for n in ("lang", "source"))
    ).alias("origin")


def _origin_groups() -> Column:
    """Explode an origin into its corpus, language and source groups (``level`` 0, 1 and 2)."""
    lang = F.col("origin.lang")
    source = F.col("origin.source")
    wildcard = F.lit(None).cast("string")
    levels = enumerate([(wildcard, wildcard), (lang, wildcard), (lang, source)])
    groups = (
        F.struct(
            F.lit(level).alias("level"),
            group_lang.alias("lang"),
            group_source.alias("source"),
        )
        for level, (group_lang, group_source) in levels
    )
    return F.explode(F.array(*groups)).alias("group")


def _with_quality_results(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    passes_base_rules = ~F.col("base_failed")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    stats = stage(
        text_statistics(docs, text_or_empty(), row_key().alias("row"), _origin_key())
        .withColumn("base_failed", (n_words < max(rules.min_words, 1)) | too_repetitive)
        .withColumn(
            "vector", F.when(passes_base_rules, F.array(*map(F.expr, FEATURES)))
        ),
        "text-statistics",
    )
    estimates = _fit_estimates_by_origin(stats.filter(passes_base_rules), rules)
    distance = F.sqrt(F.col("squared_distance") / (1 + rules.short_words / n_words))
    return (
        with_squared_distance(stats, estimates, "origin", len(FEATURES))
        .withColumn("distance", F.when(passes_base_rules, distance))
        .withColumn(
            "kept",
            passes_base_rules
            & (F.coalesce("distance", F.lit(0.0)) <= rules.max_distance),
        )
    )


def _fit_estimates_by_origin(stats: DataFrame, rules: QualityRules) -> DataFrame:
    deduplicated = (
        stats.select("row.text_hash", "origin", "vector").distinct().drop("text_hash")
    )
    vectors = stage(deduplicated, "distinct-texts")
    estimates = fit_robust_covariance(
        vectors.select(_origin_groups(), "vector"),
        list(FEATURES.values()),
        rules.support,
        rules.min_texts,
    )
    candidate_groups = (
        vectors.select("origin").distinct().select("origin", _origin_groups())
    )
    most_specific = (
        skew_join(candidate_groups, estimates, ["group"], "inner")
        .groupBy("origin")
        .agg(F.max_by(F.struct("centre", "precision"), "group.level").alias("estimate"))
    )
    return stage(most_specific.select("origin", "estimate.*"), "estimates")
