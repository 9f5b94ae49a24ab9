"""Write sorted rows to deterministic shard files and commit them atomically.

Range boundaries depend only on the data, so the same rows produce the same files on any cluster.
A task writes each file under a temporary name and renames it to one that includes its digest, which
makes retries and speculative attempts idempotent. The output is committed once the manifest, a
Parquet table with one row per file, is renamed into place. Tasks access the folder through Arrow
file systems.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.sources.folders import (
    Folder,
    resolve_arrow_location,
    generate_unique_name,
)

MANIFEST = "manifest"

# Target input size per write task. Ranges grow larger only if their count would exceed MAX_RANGES.
RANGE_BYTES = 32 << 20
MAX_RANGES = 50_000

# Keys sampled per range to compute boundaries, so at most about three million in total.
_KEYS_PER_RANGE = 64

# Per-row overhead added to the content size, so that empty rows are also spread across ranges.
_ROW_BYTES = 64


def sort_key(row_id: Column, *content: Column) -> Column:
    """Build a string key that sorts by the long ``row_id``, nulls last, then by ``content`` hash."""
    unsigned_hex = F.lpad(F.hex(row_id.bitwiseXOR(-(2**63))), 16, "0")
    return F.concat(F.coalesce(unsigned_hex, F.lit("~")), F.hex(F.xxhash64(*content)))


def compute_range_boundaries(sizes: DataFrame, range_bytes: int) -> list[str]:
    """Return keys that split a table of ``key`` and ``bytes`` into ranges of about ``range_bytes``.

    Sampling by key hash is deterministic, whereas Spark's range partitioning resamples on each run.
    """
    weight = F.col("bytes").cast("long") + _ROW_BYTES
    total_bytes = sizes.agg(F.sum(weight)).first()[0] or 1
    n_ranges = min(math.ceil(total_bytes / range_bytes), MAX_RANGES)
    uniform = F.shiftrightunsigned(F.xxhash64("key"), 11) / 2.0**53
    sample = sizes.filter(
        uniform < weight * (n_ranges * _KEYS_PER_RANGE / total_bytes)
    ).select("key")
    keys = sample.distinct().toArrow()["key"].sort()
    boundary_indexes = {len(keys) * n // n_ranges for n in range(n_ranges)} - {0}
    return [keys[index].as_py() for index in sorted(boundary_indexes)]


def partition_by_range(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add each row's ``range`` index and repartition into one partition per range."""
    lower_bounds = F.split(F.lit(",".join(["", *boundaries])), ",")
    steps = F.lit([1 << n for n in range(len(boundaries).bit_length(), -1, -1)])

    def bisect(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step) <= F.col("key"), index + step
        ).otherwise(index)

    with_range = df.withColumn("range", F.aggregate(steps, F.lit(0), bisect))
    return with_range.repartitionById(len(boundaries) + 1, "range")


class PendingFile:
    """A task's temporary output file. As a context manager, it is deleted unless committed."""

    def __init__(self, location: str):
        self._files, self._folder = resolve_arrow_location(location)
        self._path = f"{self._folder}/_{uuid.uuid4().hex}.draft"
        self._stream = self._files.open_output_stream(self._path, buffer_size=1 << 20)
        self._digest = hashlib.sha256()
        self.size = 0

    def __enter__(self) -> PendingFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._stream.close()
        if self._exists(self._path):
            self._files.delete_file(self._path)

    def write(self, content: bytes) -> None:
        """Append to the file."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)

    def commit(self, stem: str, suffix: str) -> dict:
        """Rename the file into place, unless another attempt did, and return its manifest entry."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{stem}-{digest[:16]}{suffix}"
        if not self._exists(f"{self._folder}/{name}"):
            self._files.move(self._path, f"{self._folder}/{name}")
        return {"file": name, "bytes": self.size, "sha256": digest}

    def _exists(self, path: str) -> bool:
        return self._files.get_file_info(path).is_file


def open_shard(location: str, name: str) -> pa.NativeFile:
    """Open a committed shard for random-access reads."""
    filesystem, folder = resolve_arrow_location(location)
    return filesystem.open_input_file(f"{folder}/{name}")


def prepare_output(spark: SparkSession, location: str) -> Folder:
    """Create the folder for a new output. Leftover files from a failed run are harmless."""
    folder = Folder(spark, location)
    if folder.exists(MANIFEST):
        raise FileExistsError(f"{folder.location} already holds a finished output")
    folder.create("")
    return folder


def commit_output(folder: Folder, entries: DataFrame) -> DataFrame:
    """Run the write tasks and commit their ``entries`` as the folder's manifest."""
    temp_name = generate_unique_name(MANIFEST)
    entries.write.parquet(folder.path(temp_name))
    folder.rename(temp_name, MANIFEST)
    return read_manifest(entries.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the manifest of a committed output, with one row per file."""
    if not folder.exists(MANIFEST):
        raise FileNotFoundError(f"{folder.location} holds no finished output")
    return spark.read.parquet(folder.path(MANIFEST))


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition the manifest so that its files can be read in parallel."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")
