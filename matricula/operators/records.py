"""Per-key deduplication and row numbering that never send all of a key's rows to one task."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.operators.joins import skew_join
from matricula.session import get_shuffle_partitions

# Maximum number of duplicates of one row that a single task numbers.
CHUNK_ROWS = 100_000


def get_max_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    nulls_win: Collection[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``order_cols``, compared left to right.

    Nulls rank lowest, except in the ``nulls_win`` columns, where they rank highest. The remaining
    columns break ties, so the result is independent of row order. As a plain aggregation, this
    combines rows map-side before the shuffle and also works on streaming DataFrames.
    """
    sort_cols = [
        *order_cols,
        *(c for c in df.columns if c not in keys and c not in order_cols),
    ]
    sort_fields = []
    for column in sort_cols:
        if column in nulls_win:
            sort_fields.append(F.isnull(column).alias(f"_no_{column}"))
        sort_fields.append(column)
    max_df = df.groupBy(*keys).agg(F.max(F.struct(*sort_fields)).alias("_best"))
    return max_df.select(*(c if c in keys else f"_best.{c}" for c in df.columns))


def filter_to_group_max(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep each key's rows with the maximum ``order_col``, or all its rows if every value is null.

    Rows with a null key belong to no group and are dropped.
    """
    max_df = df.groupBy(*keys).agg(F.max(order_col).alias("_top"))
    joined_df = skew_join(df, max_df, keys, "inner")
    return joined_df.filter(F.equal_null(order_col, "_top")).select(df.columns)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    max_run_length: int = CHUNK_ROWS,
    split: Column | None = None,
) -> DataFrame:
    """Assign 1-based row numbers per key, ordered by ``order_cols`` ascending with nulls last.

    No window partition holds all of a key's rows. Rows tied on ``order_cols`` are salted into
    chunks by ``split``, a low-cardinality expression (a hash by default) that breaks ties before
    the other columns do. Each chunk gets an offset from the sizes of the preceding chunks and is
    numbered independently. Duplicate rows are first collapsed to a count, then exploded again in
    runs of at most ``max_run_length``.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    split = F.pmod(F.xxhash64(*df.columns), num_partitions) if split is None else split
    counts_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_size"))
        .withColumn("_piece", F.struct(*keys, *order_cols, split.alias("_split")))
        .repartition("_piece")
    )

    def count_preceding_rows(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(F.asc_nulls_last, sort_cols)
        )
        return F.sum("_size").over(window) - F.col("_size")

    def get_chunk_fields(*names: str) -> list[str]:
        return [f"_piece.{name}" for name in names]

    offset = count_preceding_rows(
        get_chunk_fields(*keys), get_chunk_fields(*order_cols, "_split")
    ).alias("_offset")
    offsets_df = (
        counts_df.groupBy("_piece")
        .agg(F.sum("_size").alias("_size"))
        .select("_piece", offset)
    )
    # Repartition explicitly: runs are tiny until exploded, so AQE would coalesce their partitions.
    runs_df = (
        counts_df.join(offsets_df, "_piece")
        .withColumn(
            "_before", F.col("_offset") + count_preceding_rows(["_piece"], df.columns)
        )
        .withColumn("_last", F.expr("_before + _size"))
        .withColumn(
            "_first",
            F.expr(f"explode(sequence(_before + 1, _last, {max_run_length:d}))"),
        )
        .repartition(num_partitions, *keys, "_first")
    )
    row_number = F.expr(
        f"explode(sequence(_first, least(_last, _first + {max_run_length - 1:d})))"
    )
    return runs_df.select(*df.columns, row_number.alias(output_col))
