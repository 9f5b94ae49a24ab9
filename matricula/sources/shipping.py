"""Distribute the library's Python code to Spark executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import matricula
from matricula.sources.scratch import create_scratch_folder

_ARCHIVE_NAME = "matricula-tasks.zip"

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        root = Path(matricula.__file__).parent
        buffer = io.BytesIO()
        # If the library was imported from an archive, --py-files has already distributed it.
        if root.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in sorted(root.rglob("*.py")):
                    archive.writestr(
                        str(source.relative_to(root.parent)), source.read_bytes()
                    )
            folder = create_scratch_folder(spark, "code")
            folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
            sc.addPyFile(folder.path(_ARCHIVE_NAME))
        _shipped_app_ids.add(sc.applicationId)
