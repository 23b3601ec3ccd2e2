"""Directory listing and small text file I/O for any storage that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from typing import NamedTuple

from py4j.java_gateway import JavaClass
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._hadoop("fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        path = self._path(directory)
        if not self._files.exists(path):
            return []
        entry_names = (
            status.getPath().getName() for status in self._files.listStatus(path)
        )
        return sorted(name for name in entry_names if not name.startswith("."))

    def count(self, directory: str, pattern: str) -> int:
        """Count directory entries matching a glob, without fetching each from the JVM."""
        path = self._path(directory)
        if not self._files.exists(path):
            return 0
        return len(self._files.listStatus(path, self._hadoop("fs.GlobFilter")(pattern)))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI. A path without a scheme is not necessarily local."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def usage(self, path: str) -> StorageUsage:
        """Return the file count and total size of a file or directory tree."""
        summary = self._files.getContentSummary(self._path(path))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        tmp = self._path(f"{directory}/.{uuid.uuid4().hex}")
        target = self._path(f"{directory}/{name}")
        stream = self._files.create(tmp, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(tmp, target):
            raise FileExistsError(f"{directory}/{name}")

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{name}")


class ManagedDirectory(FileSystem):
    """A directory with a unique random name. This library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, parent)
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._own = self._path(self.path)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._own)

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._own)
        self._files.delete(self._own, True)

    def keep_only(self, subdirs: Collection[str]) -> None:
        """Delete every subdirectory not listed in ``subdirs``."""
        for status in self._files.listStatus(self._own):
            if status.isDirectory() and status.getPath().getName() not in subdirs:
                self._files.delete(status.getPath(), True)


def unescape_uri(uri: Column | str) -> Column:
    """Percent-decode a file path reported by Spark."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def write_from_task(directory_uri: str, name: str, text: str) -> None:
    """Write a file from Python code in a task, to a directory URI from :meth:`FileSystem.uri`."""
    filesystem, path = fs.FileSystem.from_uri(directory_uri)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}") as stream:
        stream.write(text.encode())
