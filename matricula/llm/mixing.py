"""Mix sources to target weights using Pareto order sampling.

A source whose target is r times its size contributes floor(r) guaranteed copies of every document.
The remainder is sampled without replacement. Each document has an inclusion probability p and a
uniform random number u, and the sample takes the lowest ranks (u / (1 - u)) / (p / (1 - p)); see
Rosén, "On sampling with probability proportional to size" (1997). Both targets and sample sizes
are measured in words.

To avoid sorting documents, each source's cutoff rank is found by radix selection over histograms
that tasks pre-aggregate. Each document's rank is then compared with that cutoff.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.llm.text import WORD_PATTERN, doc_id, text_or_empty
from matricula.operators.joins import skew_join
from matricula.sources.scratch import IterationCheckpointer, stage, staged

# Ranks are integers of three 16-bit digits, so a source's histogram has at most 65,536 rows.
_DIGIT_BITS = 16
_RANK_BITS = 48


@dataclass(frozen=True)
class MixConfig:
    """Configuration for weighted source mixing.

    ``weights`` maps sources to weights; unlisted sources have weight 0. If it is a sequence, the
    weights are assigned cyclically to sources in code-point order, with the null source last.

    The total budget, ``volume`` times the corpus word count, is allocated by weight. Each source is
    capped at ``max_copies`` times its own word count, and any excess is redistributed by weight.

    Within a source, inclusion probabilities are proportional to a document's word count raised to
    ``length_power``: 0 samples uniformly, and 1 samples in proportion to size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_copies: int = 2
    length_power: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights and a volume of at least 0, and at least 1 copy"
            )


def allocate_copies(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns one row per input row: ``doc_id``, its ``size`` in words, its source's ``source_size``
    and ``target``, the words ``taken`` from it, its ``source`` and its number of ``copies``. Each
    source's sampled word count is off target by at most half the words at the cutoff rank, which
    usually holds one document. Results depend on the rows and seed, not on order or partitioning.

    Null sources and IDs are treated as ordinary values. Null or empty text has size 0 and gets only
    the guaranteed copies; long texts are not truncated. Rows with equal rank, such as duplicates,
    are sampled together. Other columns are ignored, and empty input produces an empty result.
    """
    units_df = stage(
        docs_df.select(doc_id(), *_sampling_unit_columns(config)), "mix-units"
    )
    return _with_copy_counts(units_df, _build_sampling_plan(units_df, config)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "stratum.source",
        "copies",
    )


def mix_sources(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row by its :func:`allocate_copies` count, preserving all input columns."""
    with staged(
        docs_df.select(*_sampling_unit_columns(config)), "mix-units"
    ) as units_df:
        plan_df = _build_sampling_plan(units_df, config)
    allocated_df = _with_copy_counts(
        docs_df.select(F.struct("*").alias("whole"), *_sampling_unit_columns(config)),
        plan_df,
    )
    return allocated_df.select(
        "whole", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("whole.*")


def _sampling_unit_columns(config: MixConfig) -> list[Column]:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), doc_id(), text_or_empty()), 12
    )
    return [
        # Wrap the source in a struct to make the join key null-safe.
        F.struct(F.col("source").cast("string").alias("source")).alias("stratum"),
        word_count.alias("size"),
        ((hash_bits + 0.5) / 2.0**52).alias("random"),
    ]


def _build_sampling_plan(units_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, guaranteed copies, probability scale and ``cutoff`` rank."""
    word_count = F.col("size")
    source_stats_df = units_df.groupBy("stratum").agg(
        F.sum(word_count).alias("source_size"),
        # Sum as decimals so the result does not depend on row order.
        F.sum(F.pow(word_count, 1 + config.length_power).cast("decimal(28,4)")).alias(
            "mass"
        ),
    )
    guaranteed_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    )
    remainder = F.col("target") - guaranteed_copies * F.col("source_size")
    plan_df = _with_targets(source_stats_df, config).select(
        "stratum",
        "source_size",
        "target",
        guaranteed_copies.cast("int").alias("certain"),
        F.lit(float(config.length_power)).alias("power"),
        F.coalesce(F.try_divide(remainder, "mass"), F.lit(0.0)).alias("scale"),
        remainder.alias("missing"),
        F.lit(0).cast("long").alias("cutoff"),
    )
    checkpointer = IterationCheckpointer("mix-plan")
    for shift in range(_RANK_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        plan_df = _refine_cutoffs(units_df, checkpointer.store(plan_df), shift)
    return checkpointer.store(plan_df)


def _with_targets(source_stats_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weighted water-filling, using windows over one row per source.

    Sources saturate in order of capacity per unit weight. For each source, assuming all preceding
    sources are saturated gives a level (words per unit weight). The highest level is the solution.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(config.max_copies)
    saturation_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "stratum"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(value: Column) -> Column:
        preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0.0))

    remaining_words = F.sum("source_size").over(full_window) * float(
        config.volume
    ) - sum_preceding(capacity)
    remaining_weight = F.sum(weight).over(full_window) - sum_preceding(weight)
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return (
        source_stats_df.withColumn(
            "weight", _source_weight(F.col("stratum.source"), config)
        )
        .withColumn(
            "level", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
        )
        .withColumn("target", F.least(capacity, level * weight))
    )


def _source_weight(source: Column, config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(s), float(w)) for s, w in config.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in config.weights])[
        source_index % len(config.weights)
    ]


def _pareto_rank() -> Column:
    """Map the odds ratio q to q / (1 + q), scaled to an integer. Probability 1 gives rank 0."""
    probability = F.least(F.col("scale") * F.pow("size", "power"), F.lit(1.0))
    q_numerator = F.col("random") * (1 - probability)
    q_denominator = (1 - F.col("random")) * probability
    rank = F.floor(
        q_numerator / (q_numerator + q_denominator) * float(2**_RANK_BITS - 1)
    )
    return F.when((F.col("size") > 0) & (probability > 0), rank)


def _refine_cutoffs(units_df: DataFrame, plan_df: DataFrame, shift: int) -> DataFrame:
    """Extend each cutoff by the radix digit that exhausts the remaining budget (``missing``)."""
    rank = F.col("rank")
    unresolved_bits = shift + _DIGIT_BITS
    histogram_df = (
        skew_join(units_df, plan_df, ["stratum"], "inner")
        .withColumn("rank", _pareto_rank())
        .filter(
            F.shiftright(rank, unresolved_bits)
            == F.shiftright("cutoff", unresolved_bits)
        )
        .groupBy(
            "stratum",
            "missing",
            F.shiftleft(F.shiftright(rank, shift), shift).alias("floor"),
        )
        .agg(F.sum("size").alias("words"))
    )
    bin_words = F.col("words")
    remaining_words = F.col("left")
    preceding_words = (
        F.sum(bin_words).over(Window.partitionBy("stratum").orderBy("floor"))
        - bin_words
    )
    # Include the units at the boundary rank if that brings the sample closer to its target size.
    rounding = (
        (2 * remaining_words >= bin_words).cast("int") if shift == 0 else F.lit(0)
    )
    next_cutoffs_df = (
        histogram_df.withColumn("left", F.col("missing") - preceding_words)
        .filter(remaining_words >= 0)
        .groupBy("stratum")
        .agg(
            F.max(F.col("floor") + rounding).alias("next_cutoff"),
            F.min(remaining_words).alias("left"),
        )
    )
    return (
        plan_df.join(next_cutoffs_df, "stratum", "left")
        .withColumn("cutoff", F.coalesce("next_cutoff", "cutoff"))
        .withColumn("missing", F.coalesce(remaining_words, "missing"))
        .select(plan_df.columns)
    )


def _with_copy_counts(units_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    sampled_copies = F.when(_pareto_rank() < F.col("cutoff"), 1).otherwise(0)
    return skew_join(units_df, plan_df, ["stratum"]).withColumn(
        "copies", F.col("certain") + sampled_copies
    )
