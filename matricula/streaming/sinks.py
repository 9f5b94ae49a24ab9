"""Exactly-once streaming sinks for warehouse tables.

Each stream's checkpoint is stored alongside its table. On restart, Spark replays the unfinished
micro-batch with the same batch ID, and the warehouse skips any ID it has already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matricula.sources import Warehouse

STREAM_BATCH = "stream"


@dataclass(frozen=True)
class TableStream:
    """A restartable stream that incrementally updates one warehouse table.

    ``write`` takes a micro-batch and its ID, and returns whether it wrote the batch.
    """

    changes: DataFrame
    output_mode: str
    write: Callable[[DataFrame, int], bool]
    warehouse: Warehouse
    table: str

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering at interval ``every`` or once for available data.

        The first start fixes the number of state partitions to ``spark.sql.shuffle.partitions``.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.changes.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store)
            .option(
                "checkpointLocation",
                f"{self.warehouse.location}/_progress/{self.table}",
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()

    def read(self) -> DataFrame:
        """Read the current contents of the target table."""
        return self.warehouse.read(self.table)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.write(batch_df, batch_id):
            # Force evaluation: Spark only commits a batch's state when its rows are consumed.
            batch_df.write.format("noop").mode("append").save()


def append_to(stream_df: DataFrame, warehouse: Warehouse, table: str) -> TableStream:
    """Build a stream that appends its rows to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return warehouse.append(table, batch_df, batch=STREAM_BATCH, step=batch_id)

    warehouse.declare(table, stream_df.schema)
    return TableStream(stream_df, "append", write_batch, warehouse, table)


def upsert_into(
    stream_df: DataFrame, warehouse: Warehouse, table: str, key_cols: Sequence[str]
) -> TableStream:
    """Build a stream that upserts an aggregation's updated rows into ``table`` by ``key_cols``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return warehouse.upsert(
            table, batch_df, key=key_cols, batch=STREAM_BATCH, step=batch_id
        )

    warehouse.declare(table, stream_df.schema)
    return TableStream(stream_df, "update", write_batch, warehouse, table)
