"""Streaming sources for extracts that arrive as Parquet files in an inbox folder."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.parallel import map_concurrently
from matricula.sources import Extracts
from matricula.sources.footers import with_file_schema_check
from matricula.sources.schemas import get_schema_ddl
from matricula.sources.scratch import create_scratch_folder


def read_feed(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files recursively from ``<inbox>/<table>`` using the declared schema.

    A backlog is processed in micro-batches of up to ``files_per_batch`` files. A file with a
    missing or mistyped column fails the stream.
    """
    reader = spark.readStream.schema(get_schema_ddl(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return with_file_schema_check(
        reader.parquet(f"{inbox}/{table}", recursiveFileLookup=True), table
    )


class FeedReplayer:
    """Replays existing extracts into a dedicated inbox to test a stream against known data.

    Rows are split round-robin across several deliveries, so rows that share a key, including
    duplicates, arrive separately and out of order.
    """

    def __init__(self, extracts: Extracts, tables: Sequence[str], deliveries: int = 3):
        spark = extracts.spark
        self._tables = tables
        self._deliveries = deliveries
        self._folder = create_scratch_folder(spark, "replay")
        self.inbox = self._folder.path("inbox")
        map_concurrently(
            spark, lambda table: self._deal(table, extracts.table(table)), tables
        )

    def deliver(self) -> Iterator[int]:
        """Move the deliveries into the inbox one at a time, yielding the ID of each."""
        for delivery_id in range(self._deliveries):
            for table in self._tables:
                if self._folder.exists(
                    staging_path := f"held/{table}/delivery={delivery_id}"
                ):
                    self._folder.rename(staging_path, f"inbox/{table}/{delivery_id}")
            yield delivery_id

    def _deal(self, table: str, rows: DataFrame) -> None:
        tagged_rows = rows.withColumn(
            "delivery", F.monotonically_increasing_id() % self._deliveries
        )
        tagged_rows.write.partitionBy("delivery").parquet(
            self._folder.path(f"held/{table}")
        )
        self._folder.create(f"inbox/{table}")
