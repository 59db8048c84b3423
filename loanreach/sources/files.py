"""Basic file operations on any file system that Spark can read from."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        if not self._fs.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a subfolder."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def unused_name(self, prefix: str, start: int) -> str:
        """Return the first ``<prefix><n>`` name that does not exist in the folder, counting from ``start``."""
        return next(
            name for index in count(start) if not self.has(name := f"{prefix}{index}")
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` instead of overwriting."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self._child(name)} was written by someone else")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create an empty subfolder, yield its path, and delete it on exit."""
        temp_path = self._child(f"temporary-{uuid4().hex}")
        self._fs.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
