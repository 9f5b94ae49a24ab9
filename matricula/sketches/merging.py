"""Two-stage aggregation of sketches across a whole table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TASKS_PER_MERGE = 1_000


def merge_group_key() -> Column:
    """Return a key that groups adjacent input partitions for a partial merge.

    Scanning a large table takes hundreds of thousands of tasks, each producing its own sketch.
    Merging by this key first avoids shuffling all of them to a single final task.
    """
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE).alias("merge_group")
