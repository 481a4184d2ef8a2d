"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same way on every node."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def _at(self, relative_path: str):
        return self._hadoop_path(self / relative_path)

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []

    @staticmethod
    def _relative(status, pattern: str) -> str:
        return "/".join(
            status.getPath().toString().split("/")[-len(pattern.split("/")) :]
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match ``pattern``, in ascending order."""
        return [self._relative(status, pattern) for status in self._matches(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches ``pattern``."""
        return {
            self._relative(status, pattern): status.getLen()
            for status in self._matches(pattern)
        }

    def last(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches ``pattern``, or ``None`` if there is no match."""
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1], pattern) if matches else None

    def read_text(self, relative_path: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, relative_path)

    def make(self, relative_path: str) -> str:
        """Create a subdirectory if it doesn't exist, and return its full path."""
        self._fs.mkdirs(self._at(relative_path))
        return self / relative_path

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if ``target`` already exists."""
        if self._fs.exists(self._at(target)):
            raise FileExistsError(self / target)
        self._fs.mkdirs(self._at(target).getParent())
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"could not rename {self / source} to {self / target}")

    def remove(self, relative_path: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass directories that they created in this run."""
        self._fs.delete(self._at(relative_path), True)

    def remove_on_exit(self, relative_path: str) -> None:
        """Like :meth:`remove`, but deferred until the application exits."""
        self._fs.deleteOnExit(self._at(relative_path))
