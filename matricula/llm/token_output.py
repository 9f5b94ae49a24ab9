"""Write a corpus as sharded token files and read them back."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matricula.llm import shards
from matricula.llm.planes import BYTE
from matricula.llm.tasks import map_batches, lengths_to_offsets
from matricula.llm.text import doc_id, text_or_empty
from matricula.llm.token_files import TokenFileLayout, TokenFile, TokenFileWriter
from matricula.llm.tokenizing import Encoding
from matricula.sources.folders import Folder
from matricula.sources.scratch import staged

_MANIFEST_SCHEMA = (
    "file string, bytes long, sha256 string, n_documents long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long, file string"

# Tokenize text in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 512 << 10

# Token ids that a task decodes per read. Each read extends to the end of its last document.
_IDS_PER_READ = 1 << 20


def write_tokens(
    docs: DataFrame,
    location: str,
    encoding: Encoding,
    plane_bits: int = BYTE,
    block_ids: int = 1 << 16,
    range_bytes: int = shards.RANGE_BYTES,
) -> DataFrame:
    """Tokenize and write all documents in ascending ``doc_id`` order, and return the manifest.

    Each range of about ``range_bytes`` of text becomes one file in the ``token_files`` format, and
    file names sort in document order. Fails if the folder already contains committed output.

    A null or empty text produces only the end-of-document token, and long texts are not truncated.
    Every row is written: null ids sort last, and duplicate ids are ordered by text hash. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    folder = shards.prepare_output(docs.sparkSession, location)
    layout = TokenFileLayout(encoding.id_bytes, plane_bits, block_ids)
    output_path = folder.location
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    texts = texts.withColumn("key", shards.sort_key(F.col("doc_id"), F.col("text")))
    with staged(
        texts.select("key", F.octet_length("text").alias("bytes")), "sizes"
    ) as sizes:
        boundaries = shards.compute_range_boundaries(sizes, range_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id, range_batches in groupby(
            batches, lambda batch: batch["range"][0].as_py()
        ):
            with shards.PendingFile(output_path) as pending_file:
                writer = TokenFileWriter(pending_file, layout)
                for batch in range_batches:
                    writer.add(batch["doc_id"], *encoding.encode(batch["text"]))
                writer.finish()
                entry = pending_file.commit(f"tokens-{range_id:05d}", ".planes")
            counts = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist([entry | counts])

    sorted_df = (
        shards.partition_by_range(texts, boundaries)
        .sortWithinPartitions("key")
        .drop("key")
    )
    return shards.commit_output(
        folder, map_batches(sorted_df, write_partition, _MANIFEST_SCHEMA, _CHUNK_BYTES)
    )


def read_tokens(spark: SparkSession, location: str, with_ids: bool = True) -> DataFrame:
    """Read committed token files into a DataFrame with one row per document.

    The columns are ``doc_id``, ``start`` (the document's token offset across all files),
    ``n_tokens``, ``ids_crc32`` (computed over the ids as little-endian 32-bit integers), ``file``
    and, if ``with_ids`` is true, ``ids``. A corrupt file fails the job.
    """
    folder = Folder(spark, location)
    input_path = folder.location
    # An unpartitioned window is safe here: there is one row per file, at most `shards.MAX_RANGES`.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files = shards.read_manifest(spark, folder).select(
        "file", start_offset.alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with shards.open_shard(input_path, entry["file"]) as stream:
                for doc_batch in _documents(
                    TokenFile(stream), entry["file"], entry["start"]
                ):
                    yield doc_batch if with_ids else doc_batch.drop_columns("ids")

    schema = f"{_DOCUMENT_SCHEMA}, ids array<int>" if with_ids else _DOCUMENT_SCHEMA
    return map_batches(shards.repartition_by_file(files), read_partition, schema)


def _documents(
    token_file: TokenFile, file_name: str, file_start: int
) -> Iterator[pa.RecordBatch]:
    offsets = lengths_to_offsets(token_file.lengths)
    batch_starts = np.unique(offsets[:-1] // _IDS_PER_READ, return_index=True)[1]
    for start, end in pairwise([*batch_starts, len(token_file.lengths)]):
        token_ids = token_file.read(offsets[start], offsets[end]).astype("<i4")
        relative_offsets = offsets[start : end + 1] - offsets[start]
        yield pa.record_batch(
            {
                "doc_id": token_file.doc_ids[start:end],
                "start": offsets[start:end] + file_start,
                "n_tokens": token_file.lengths[start:end],
                "ids_crc32": [
                    zlib.crc32(token_ids[a:b]) for a, b in pairwise(relative_offsets)
                ],
                "file": [file_name] * (end - start),
                "ids": pa.ListArray.from_arrays(
                    relative_offsets.astype(np.int32), token_ids
                ),
            }
        )
