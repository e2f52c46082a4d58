"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def holds(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists."""
        return self._fs.exists(self._child(name))

    def holds_folder(self, name: str) -> bool:
        """Return whether a subfolder with the given name exists."""
        return (
            self.holds(name) and self._fs.getFileStatus(self._child(name)).isDirectory()
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder is missing."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, or None, without fetching the others from the JVM."""
        statuses = self._fs.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def changed_at(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/deskmart-scratch-{uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def new_part(self) -> tuple[str, Callable[[], bool]]:
        """Return a unique path inside the folder and a cleanup callback that deletes it."""
        name = uuid4().hex
        return f"{self.path}/{name}", lambda: self._fs.delete(self._child(name), True)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
