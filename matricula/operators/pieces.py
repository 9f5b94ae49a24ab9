"""High-cardinality aggregations (about one group per row) with bounded task sizes.

By default, Spark builds one hash table per input split and one per coalesced shuffle partition.
Both are sized in compressed bytes, so narrow rows can mean many millions of groups per task.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.values import zero_if_null

# Target number of rows per task in `reduce_in_chunks`.
PIECE_ROWS = 500_000

# Rows sampled per `PIECE_ROWS` input rows, and the sample count at which a key is considered hot.
_SAMPLED_ROWS, _HOT_ROWS = 200, 50


def reduce_in_chunks(
    df: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    buckets: int = 1,
) -> DataFrame:
    """Compute ``reduce_fn(df)``, where ``reduce_fn`` never combines rows across ``key`` values.

    The data is shuffled once into partitions of about ``PIECE_ROWS`` rows, so aggregations and
    windows that include the key need no further shuffle. Hot keys, possibly including null, skip
    the repartition and use Spark's usual map-side partial aggregation. Each partition maps to
    exactly one bucket when the output is bucketed by the key into ``buckets`` buckets.

    The input is sampled eagerly to estimate its size and detect hot keys. The sample does not
    affect the result.
    """
    key_hash, count = F.xxhash64(key), F.col("count")
    sample_df = df.select(key).sample(_SAMPLED_ROWS / PIECE_ROWS, seed=0)
    sample_size, hot_key_hashes = (
        sample_df.groupBy(key_hash.alias("key"))
        .count()
        .agg(
            zero_if_null(F.sum(count)),
            F.collect_list(F.when(count >= _HOT_ROWS, F.col("key"))),
        )
        .first()
    )
    min_partitions = max(
        sample_size / _SAMPLED_ROWS, df.sparkSession.sparkContext.defaultParallelism
    )
    num_partitions = ceil(min_partitions / buckets) * buckets
    if not hot_key_hashes:
        return reduce_fn(df.repartition(num_partitions, key))
    is_hot = key_hash.isin(hot_key_hashes)
    non_hot_df = reduce_fn(df.filter(~is_hot).repartition(num_partitions, key))
    return non_hot_df.unionByName(reduce_fn(df.filter(is_hot)))
