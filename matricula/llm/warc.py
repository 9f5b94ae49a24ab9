"""Archive web pages as sharded WARC files that are byte-for-byte reproducible across runs."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matricula.llm import shards
from matricula.llm.tasks import CHUNK_BYTES, map_batches
from matricula.llm.text import text_or_empty
from matricula.llm.warc_records import (
    Capture,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from matricula.operators.joins import skew_join
from matricula.sources.folders import Folder
from matricula.sources.scratch import staged

_MANIFEST_SCHEMA = "file string, bytes long, sha256 string, n_records long"
_RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, record_id string, refers_to_record string, file string"
)

# Approximate in-memory size of a record's fields, excluding the payload.
_HEADER_BYTES = 1_000


def write_warc(
    pages: DataFrame,
    location: str,
    captured_at: datetime,
    max_file_bytes: int = 256 << 20,
    min_revisit_bytes: int = 0,
    range_bytes: int = shards.RANGE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Records are range-partitioned and sorted by id. Within a range, files roll over before exceeding
    ``max_file_bytes`` of compressed data, and file names sort in record order. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the largest id gets the response record and
    the rest get revisit records. Headers and digests are regenerated, with ``captured_at`` as the
    date (UTC if naive). Fails if the folder already contains committed output.

    Null html becomes an empty payload, and a missing URL becomes ``about:blank``. An oversized
    record is written to its own file. Null ids sort last, ties are broken by a hash of URL and
    html, and duplicate rows become revisits with distinct record ids. Other columns are ignored,
    and empty input produces an empty manifest.
    """
    folder = shards.prepare_output(pages.sparkSession, location)
    output_path = folder.location
    captured_at_utc = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_or_empty("html").alias("html"),
    ).withColumn("key", shards.sort_key(F.col("page_id"), F.col("url"), F.col("html")))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_pages = chain.from_iterable(batch.to_pylist() for batch in batches)
        for range_id, range_pages in groupby(sorted_pages, itemgetter("range")):
            entries = _write_rolling_files(
                _serialize_pages(range_pages, date),
                output_path,
                f"pages-{range_id:05d}",
                date,
                max_file_bytes,
            )
            yield pa.RecordBatch.from_pylist(list(entries))

    # Compare payloads by SHA-256, since the format's SHA-1 is vulnerable to collision attacks.
    summaries = keyed_pages.select(
        F.struct(*Capture._fields).alias("capture"),
        F.octet_length("html").alias("bytes"),
        F.unhex(F.sha2("html", 256)).alias("digest"),
    )
    with staged(summaries, "payloads") as payloads:
        boundaries = shards.compute_range_boundaries(
            payloads.select("capture.key", "bytes"), range_bytes
        )
        # Union the original captures into each page's range so the html is shuffled only once.
        originals = _find_original_captures(
            payloads.where(F.col("bytes") >= min_revisit_bytes)
        )
        sorted_df = (
            shards.partition_by_range(
                keyed_pages.unionByName(originals, allowMissingColumns=True), boundaries
            )
            .withColumn(
                "original", F.max("original").over(Window.partitionBy("range", "key"))
            )
            .where(F.col("html").isNotNull())
            .withColumn("html", F.col("html").cast("binary"))
            .sortWithinPartitions("range", "key")
        )
        return shards.commit_output(
            folder, map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA)
        )


def read_warc(
    spark: SparkSession, location: str, with_payload: bool = True
) -> DataFrame:
    """Read committed WARC files into a DataFrame with one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) of the full
    payload, ``record_type``, ``refers_to`` (a revisit's original page id), ``url``, ``record_id``,
    ``refers_to_record``, ``file`` and, if ``with_payload`` is true, a response's ``payload``.
    A corrupt file fails the job.
    """
    folder = Folder(spark, location)
    schema = f"{_RECORD_SCHEMA}, payload binary" if with_payload else _RECORD_SCHEMA
    input_path = folder.location
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file_name in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            with shards.open_shard(input_path, file_name) as stream:
                for page in read_pages(stream):
                    buffer.append(page | {"file": file_name})
                    buffered_bytes += _HEADER_BYTES + page["payload_bytes"]
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files = shards.read_manifest(spark, folder).select("file")
    return map_batches(shards.repartition_by_file(files), read_partition, schema)


def _find_original_captures(payloads: DataFrame) -> DataFrame:
    """Map each ``key`` with a duplicated payload to the ``original`` capture that stores it."""
    duplicates = (
        payloads.groupBy("digest")
        .agg(F.max("capture").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
    )
    return skew_join(payloads, duplicates, ["digest"], "inner").select(
        "capture.key", "original"
    )


def _serialize_pages(pages: Iterator[dict], date: str) -> Iterator[bytes]:
    for key, group in groupby(pages, itemgetter("key")):
        for index, page in enumerate(group):
            capture = Capture(
                f"{key}/{index}" if index else key, page["page_id"], page["url"]
            )
            original = page["original"] and Capture(**page["original"])
            yield build_page_record(
                capture, page["html"], date, None if original == capture else original
            )


def _write_rolling_files(
    records: Iterator[bytes], location: str, prefix: str, date: str, max_file_bytes: int
) -> Iterator[dict]:
    """Write records, rolling over at ``max_file_bytes``, and yield each file's manifest entry."""
    record, file_index = next(records, None), 0
    while record:
        stem, n_records = f"{prefix}-{file_index:05d}", 0
        with shards.PendingFile(location) as pending_file:
            pending_file.write(build_warcinfo_record(stem, date))
            while record and (
                not n_records or pending_file.size + len(record) <= max_file_bytes
            ):
                pending_file.write(record)
                record, n_records = next(records, None), n_records + 1
            yield pending_file.commit(stem, ".warc.gz") | {"n_records": n_records}
        file_index += 1
