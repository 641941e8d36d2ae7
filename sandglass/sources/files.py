"""Small-file I/O through Spark's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SharedFiles:
    """Access files by path relative to a root directory, using the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def children(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's immediate children."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(name))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file; see :meth:`create_bytes`."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"Another writer has created {self._root}/{name}.")

    def _path(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self._root}/{name}")
