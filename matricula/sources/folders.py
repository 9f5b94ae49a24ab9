"""List folders and read or write small files on any file system that Spark supports."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def generate_unique_name(purpose: str) -> str:
    """Generate a unique folder name."""
    return f"matricula-{purpose}-{uuid.uuid4().hex}"


def resolve_arrow_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, for use in Python workers."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        quote(f"s3:{path}" if scheme == "s3a" else location, safe="/:@")
    )


class Folder:
    """A folder on the local disk, HDFS or an object store.

    Its ``location`` is a fully qualified URI, because Spark components resolve relative paths
    inconsistently.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString().rstrip("/")

    def path(self, rel_path: str) -> str:
        """Return the full path of an entry in this folder."""
        return f"{self.location}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._files.exists(self._path(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._path(rel_path))
            if self.exists(rel_path)
            else []
        )
        if not statuses:
            return []
        # Fetch one string, "{parent/a,parent/b}", because thousands of Py4J calls take seconds.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        text = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        parent = paths[0].toString().removesuffix(paths[0].getName())
        return sorted(text[1:-1].removeprefix(parent).split(f",{parent}"))

    def create(self, rel_path: str) -> None:
        """Create a subfolder if it does not exist."""
        self._files.mkdirs(self._path(rel_path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or subfolder. Raises ``OSError`` on failure or if ``target`` exists."""
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(
                f"could not rename {self.path(source)} to {self.path(target)}"
            )

    def read_text(self, rel_path: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._path(rel_path))
        try:
            return self._java_class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, rel_path: str, text: str) -> None:
        """Create a small text file atomically."""
        self.write_bytes(rel_path, text.encode())

    def write_bytes(self, rel_path: str, content: bytes) -> None:
        """Create a small binary file atomically."""
        temp_path = f"{rel_path}.draft"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, rel_path)

    def _path(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)


class TemporaryFolder(Folder):
    """A uniquely named subfolder that is deleted when the application exits.

    This is the only kind of folder that the library deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, f"{parent}/{generate_unique_name(purpose)}")
        self.create("")
        self._files.deleteOnExit(self._path(""))

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path(""), True)
        self._files.cancelDeleteOnExit(self._path(""))
