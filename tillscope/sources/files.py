"""Path operations for any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import copy
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        hadoop_path = self._new_path(str(path))
        self._path = hadoop_path.getFileSystem(self._configuration).makeQualified(
            hadoop_path
        )

    @property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self._configuration)

    def __truediv__(self, child: str) -> Location:
        """Resolve ``child`` against this directory; an absolute ``child`` is used as is, on any file system."""
        resolved = copy.copy(self)
        resolved._path = self._new_path(self._path, child)
        return resolved

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if this directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, text: str) -> bool:
        """Atomically create this file with ``text`` as its content; return False if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        return not self.exists() and self._fs.rename(temp_path, self._path)

    def rename(self, target: Location) -> None:
        """Move fully written temporary output to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def discard(self) -> None:
        """Recursively delete this path now. Use only for directories that the application just created."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Delete this path on application exit. Use only for directories that the application just created."""
        self._fs.deleteOnExit(self._path)
