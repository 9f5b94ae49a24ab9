"""Connected components of a graph, using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and even long chains converge in few iterations. Each step is an aggregation and a
skew join, so the neighbours of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matricula.operators.joins import skew_join
from matricula.sources.scratch import IterationCheckpointer


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    edges_df = df.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    checkpointer = IterationCheckpointer("links")
    edges_df = checkpointer.store(edges_df)
    while True:
        observation = Observation()
        updated_df = _small_star(_large_star(edges_df))
        observed_df = updated_df.observe(
            observation, F.count_if("moved").alias("moved")
        )
        edges_df = checkpointer.store(observed_df.drop("moved"))
        if not observation.get["moved"]:
            return edges_df.selectExpr("high AS node", "low AS root")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    joined_df = skew_join(
        edges_df, min_neighbour_df.withColumnRenamed("high", "low"), ["low"]
    )
    return joined_df.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("high").agg(F.min("low").alias("lowest"))
    updated_df = skew_join(edges_df, min_neighbour_df, ["high"]).selectExpr(
        "IF(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low <> lowest AS moved",
    )
    return updated_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
