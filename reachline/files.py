"""File utilities for any file system that Spark can read: local, HDFS or an object store."""

import re
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the input size of a plain file scan. Uses Spark's cached file listing, so it makes no file system calls."""
    return scan_df._jdf.queryExecution().analyzed().relation().location().sizeInBytes()


def count_scan_files(scan_df: DataFrame) -> int:
    """Count the input files of a plain file scan, including empty ones, without fetching their paths from the JVM."""
    return len(scan_df._jdf.inputFiles())


class OwnedDirectory(NamedTuple):
    """Handle to a directory this application has just created. Deletion is only possible through such a handle."""

    path: str
    remove: Callable[[], None]


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with the scheme, host and working directory that Spark would use."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List a directory's entry names non-recursively, or return an empty list if there is no such directory."""
        if not self.is_folder(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def first_visible_name(self, directory: str) -> str | None:
        """Return the first entry name not hidden from Spark, or None. Avoids a full listing of large directories."""
        entries = self._fs.listStatusIterator(self._path(directory))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def first_match(self, pattern: str) -> str | None:
        """Return the first path matching a glob pattern, or None."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[0].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Write a new file; fails if it exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_atomically(self, path: str, text: str) -> None:
        """Write a new file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid4().hex}.pending"
        self.create(temp_path, text)
        if not self._fs.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not put {path} in place")

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def fingerprint(self, path: str) -> tuple[int, int] | None:
        """Return the size and modification time of a file or directory, or None if it does not exist."""
        if not self.exists(path):
            return None
        return (
            self.size(path),
            self._fs.getFileStatus(self._path(path)).getModificationTime(),
        )

    def claim_folder(self, path: str, marker: str) -> OwnedDirectory:
        """Create a directory by writing a marker file; fails if it exists or a concurrent writer claims it first."""
        if self.exists(path):
            raise FileExistsError(path)
        self.create(f"{path}/{marker}")
        hadoop_path = self._path(path)
        return OwnedDirectory(path, lambda: self._fs.delete(hadoop_path, True))

    def temporary_folder(self, parent: str) -> OwnedDirectory:
        """Create a unique temporary directory under ``parent``. It is deleted on application exit at the latest."""
        path = f"{parent.rstrip('/')}/reachline-{uuid4().hex}"
        hadoop_path = self._path(path)
        self._fs.mkdirs(hadoop_path)
        self._fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            self._fs.delete(hadoop_path, True)
            self._fs.cancelDeleteOnExit(hadoop_path)

        return OwnedDirectory(path, remove)
