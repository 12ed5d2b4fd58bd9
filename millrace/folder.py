"""Minimal file system operations for publishing output on any file system that Spark writes to."""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system that supports atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def qualified_path(self) -> str:
        """The fully qualified path, which resolves to the same location in any session."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def is_local(self) -> bool:
        """Whether the path is on the local file system, including mounts."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path(self.path))

    def make(self) -> Folder:
        """Create the folder if it is missing, and return it."""
        self._fs.mkdirs(self._hadoop_path(self.path))
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        # Fetch the listing as one string so the number of JVM calls stays constant, even with thousands of batches.
        paths = self._paths_of(self._fs.listStatus(self._hadoop_path(self.path)))
        names = (
            path.rpartition("/")[2]
            for path in self._as_sequence(paths).mkString("\0").split("\0")
        )
        return sorted(name for name in names if name and not name.startswith("."))

    def numbers(self, column: str) -> list[int]:
        """Return the partition values of the ``<column>=<integer>`` subfolders in ascending order."""
        prefix = f"{column}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def size_in_bytes(self) -> int:
        """Return the total size of all files under the path."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique staging path in this folder. Anything left unpublished is deleted on exit."""
        staging_path = self / f".staging-{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            staging_path.discard()

    def discard(self) -> None:
        """Delete this path recursively. Use only for data that the caller wrote in the current run."""
        self._fs.delete(self._hadoop_path(self.path), True)

    def publish_as(self, destination: Folder) -> None:
        """Rename this path to ``destination``. Raises ``FileExistsError`` if another writer already created it."""
        target = self._hadoop_path(destination.path)
        if self._fs.exists(target):
            raise FileExistsError(destination.path)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._hadoop_path(self.path), target):
            raise OSError(f"could not rename {self.path} to {destination.path}")
        # If the destination was created concurrently, Hadoop nests the folder in it, where its name keeps it hidden.
        if (destination / self.name).exists():
            raise FileExistsError(destination.path)

    def read_json(self, name: str) -> Any:
        """Read a small JSON file written by ``write_json``."""
        stream = self._fs.open(self._hadoop_path((self / name).path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically. Does nothing if the file already exists."""
        if (self / name).exists():
            return
        with self.staging() as staging_path:
            stream = self._fs.create(self._hadoop_path(staging_path.path), False)
            try:
                stream.write(json.dumps(content, default=str).encode())
            finally:
                stream.close()
            staging_path.publish_as(self / name)
