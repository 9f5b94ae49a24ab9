"""Single-pass profiling of the transcripts, the largest extract."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import MIN_SUPPORT, SCHOOL
from matricula.functions.gpa_text import GPA_TYPE, parse_gpa
from matricula.functions.values import all_not_null
from matricula.sketches.merging import merge_group_key

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The KLL sketch is exact up to this many values, with a rank error of about 0.3% beyond that.
QUANTILE_SKETCH_SIZE = 1_000

# At this capacity, the frequent-items sketch has a count error below 0.03% of the total rows.
MAX_TRACKED_SCHOOLS = 10_000


def estimate_gpa_quantiles(
    transcripts_df: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Estimate quantiles for each school and subject with more than ``min_support`` parseable GPAs.

    GPAs are sketched as integer millionths, so every quantile is exactly one of the group's values.
    """
    df = transcripts_df.filter(all_not_null(SCHOOL, "subject"))
    df = df.withColumn("millionths", (parse_gpa("gpa") * 1_000_000).cast("bigint"))
    sketches_df = df.groupBy(SCHOOL, "subject").agg(
        F.count("millionths").alias("value_count"),
        F.kll_sketch_agg_bigint("millionths", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit(list(QUANTILES.values()))
    )
    exprs = (
        f"CAST(q[{i}] * 0.000001 AS {GPA_TYPE}) AS {name}"
        for i, name in enumerate(QUANTILES)
    )
    return (
        sketches_df.filter(F.col("value_count") > min_support)
        .withColumn("q", quantiles)
        .selectExpr(SCHOOL, "subject", "value_count", *exprs)
    )


def find_heavy_hitter_schools(
    transcripts_df: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return school codes whose estimated share of rows exceeds ``min_share``, with row counts.

    The default threshold reports every code above 0.5% and none below 0.4%.
    """
    top_k = math.ceil(1 / min_share)
    partial_df = (
        transcripts_df.filter(F.isnotnull(SCHOOL))
        .groupBy(merge_group_key())
        .agg(
            F.expr(
                f"approx_top_k_accumulate({SCHOOL}, {MAX_TRACKED_SCHOOLS}) AS sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_SCHOOLS}) AS sketch"),
        F.sum("n").alias("total_rows"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .toDF(SCHOOL, "approx_rows", "total_rows")
        .filter(F.col("approx_rows") > F.col("total_rows") * min_share)
    )
