"""File operations that Spark's readers and writers don't provide.

They use the Hadoop FileSystem API, so they accept the same paths as Spark.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class FileStore:
    """A wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way in any process."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a Hadoop glob."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def below(self, path: str) -> Iterator[str]:
        """Recursively yield the full path of every file at or under `path`."""
        for status in self._system.listStatus(self._path(path)):
            entry = status.getPath().toString()
            yield from self.below(entry) if status.isDirectory() else [entry]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def set_aside(self, path: str, archive_dir: str) -> None:
        """Move `path`, if it exists, to a unique location under `archive_dir`."""
        if self.exists(path):
            self.move(path, f"{archive_dir}/{unique_name()}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. The path must not already exist."""
        temp_path = f"{posixpath.dirname(path)}/.draft-{unique_name()}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder and delete it on exit.

        This is the only place where the library deletes anything.
        """
        folder = prefix + unique_name()
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)
