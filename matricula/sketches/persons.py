"""Approximate distinct counts of persons."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.codes import COURSE, PERIOD, PERSON
from matricula.functions.values import all_not_null, zero_if_null
from matricula.operators.temporal import before_now
from matricula.operators.unions import union_all
from matricula.sketches.merging import merge_group_key

# Sketches keep about 2 ** 14 entries, for a relative standard error below 1%.
LOG_SKETCH_SIZE = 14


def build_course_sketches(courses_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``students`` per course and period, at most 16 kB each."""
    offerings = courses_df.filter(all_not_null(COURSE, PERIOD)).groupBy(COURSE, PERIOD)
    return offerings.agg(F.hll_sketch_agg(PERSON, LOG_SKETCH_SIZE).alias("students"))


def estimate_prior_students(sketches_df: DataFrame) -> DataFrame:
    """Estimate the distinct student count over all prior periods, for each course and period."""
    prior_sketch = F.hll_union_agg("students", True).over(before_now([COURSE], PERIOD))
    estimate = zero_if_null(F.hll_sketch_estimate(prior_sketch))
    return sketches_df.select(COURSE, PERIOD, estimate.alias("approx_prior_students"))


def estimate_person_overlap(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct person counts and intersection size for each pair of tables.

    Each table is scanned once into a theta sketch, and only the sketches are intersected.
    """
    persons_df = union_all(
        df.select(F.lit(name).alias("name"), PERSON) for name, df in tables.items()
    )
    sketches_df = (
        persons_df.groupBy("name", merge_group_key())
        .agg(F.theta_sketch_agg(PERSON, LOG_SKETCH_SIZE).alias("sketch"))
        .groupBy("name")
        .agg(F.theta_union_agg("sketch", LOG_SKETCH_SIZE).alias("sketch"))
        .agg(F.expr("map_from_entries(collect_list(struct(name, sketch))) AS sketch"))
    )
    table_pairs = F.lit([list(pair) for pair in combinations(sorted(tables), 2)])
    pairs_df = sketches_df.select(
        "sketch", F.explode(table_pairs).alias("pair")
    ).selectExpr(
        "pair[0] AS table_a",
        "pair[1] AS table_b",
        "theta_sketch_estimate(sketch[pair[0]]) AS persons_a",
        "theta_sketch_estimate(sketch[pair[1]]) AS persons_b",
        "theta_sketch_estimate(theta_intersection(sketch[pair[0]], sketch[pair[1]])) AS shared",
    )
    capped_overlap = F.least("shared", "persons_a", "persons_b")
    return (
        pairs_df.fillna(0).withColumn("shared_persons", capped_overlap).drop("shared")
    )
