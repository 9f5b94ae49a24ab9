"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.values import all_not_null
from matricula.operators.unions import union_all
from matricula.session import get_shuffle_partitions

# Target number of rows per array in `cross_join_blocks`.
BLOCK_ROWS = 2_000

# Maximum rows per key for a table to pass `is_light`.
MAX_LIGHT_ROWS = 500


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    even: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup ``table`` with few rows per key.

    ``how`` is ``left`` or ``inner``, and null keys never match. Spark broadcasts a side if it is
    small enough. Otherwise adaptive query execution (AQE) splits a hot key across tasks, but only
    if both sides come directly from a shuffle: a table that is bucketed or was just aggregated by
    the key would silently disable this. A dummy join key that is always 0 therefore forces a
    shuffle on both sides, without changing the matches or replicating rows.

    Set ``even`` if the keys are known not to be skewed, to reuse existing buckets and partitions.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    predicates = [f"`{key}` = `{alias}`" for key, alias in key_aliases.items()]
    if not even:
        predicates.append(f"hash(`{keys[0]}`) & 0 = hash(`{key_aliases[keys[0]]}`) & 0")
    on = F.expr(" AND ".join(predicates))
    return rows.join(table.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )


def left_join_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join like :func:`skew_join`, but also handle hot keys in ``table``.

    Spark can split a skewed right side only in an inner join. Each left row is therefore guaranteed
    a match first: its key if the table has it, or else one of a few salted, all-null padding rows.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    table = table.filter(all_not_null(*keys)).withColumn("_key", F.struct(*keys))
    padded_df = union_all(
        [table.drop(*keys), rows.sparkSession.range(num_salts).toDF("_padding")]
    )
    salt = F.when(F.isnull("_key"), F.pmod(F.xxhash64(*keys), num_salts))
    keyed_df = skew_join(rows, table.select(*keys, "_key").distinct(), keys)
    join_inputs = (
        df.withColumn("_partner", F.struct("_key", "_padding")).drop("_key", "_padding")
        for df in (keyed_df.withColumn("_padding", salt), padded_df)
    )
    return skew_join(*join_inputs, ["_partner"], "inner").drop("_partner")


def is_light(table: DataFrame, key: str) -> bool:
    """Return whether each value of ``key``, including null, has at most ``MAX_LIGHT_ROWS`` rows."""
    counts_df = table.groupBy(key).count()
    return not counts_df.filter(F.col("count") > MAX_LIGHT_ROWS).count()


def left_join_light(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Left-join like :func:`skew_join` when neither side is skewed on ``by`` (see :func:`is_light`).

    Only ``by`` determines partitioning, so sides bucketed by it are not shuffled. The other keys
    use range predicates, because Spark would shuffle on every equi-join key.
    """
    key_aliases = {key: f"_table_{key}" for key in keys}
    predicates = (
        (
            f"`{key}` = `{alias}`"
            if key == by
            else f"`{key}` >= `{alias}` AND `{key}` <= `{alias}`"
        )
        for key, alias in key_aliases.items()
    )
    on = F.expr(" AND ".join(predicates))
    return rows.join(table.withColumnsRenamed(key_aliases), on, "left").drop(
        *key_aliases.values()
    )


def filter_by_batch_keys(
    bucketed_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a table bucketed by ``keys`` to the distinct keys of a batch.

    The table is not shuffled. The result is as small as the batch, so a :func:`skew_join` against
    it is cheap and can split the batch's hot keys.
    """
    return bucketed_df.join(batch_df.select(*keys).distinct(), list(keys), "left_semi")


def cross_join_blocks(
    rows: DataFrame, items_df: DataFrame, output_col: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cross-join ``rows`` with blocks of ``items_df``, as arrays of structs in ``output_col``.

    Each block holds about ``block_rows`` items and each row is repeated once per block, so callers
    must aggregate their results across blocks. The result is empty if ``items_df`` is empty.
    """
    num_blocks = items_df.agg(
        F.greatest(F.ceil(F.count("*") / block_rows), F.lit(1))
    ).scalar()
    blocks_df = (
        items_df.withColumn("_block", F.pmod(F.xxhash64(*items_df.columns), num_blocks))
        .groupBy("_block")
        .agg(F.collect_list(F.struct(*items_df.columns)).alias(output_col))
    )
    replicated_df = rows.withColumn("_last", num_blocks - 1)
    replicated_df = replicated_df.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), "_last"))
    )
    return skew_join(replicated_df, blocks_df, ["_block"], "inner").drop(
        "_block", "_last"
    )
