"""Lightweight metadata operations on any file system accessible through the session's Hadoop configuration."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory whose entries are addressed by relative path. Existing entries are never overwritten."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.location = self._files.makeQualified(self._path_class(location)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._path_class(self / name)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self.has(""):
            self._files.mkdirs(self._path(""))

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._path(name))

    def is_plain_file(self) -> bool:
        """Return whether this location is a regular file rather than a directory."""
        return self._files.isFile(self._path(""))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._path(pattern)) or ()
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a fully written file or directory to `name`."""
        if self.has(name) or not self._files.rename(
            self._path(staging_name), self._path(name)
        ):
            raise (FileExistsError if self.has(name) else OSError)(
                f"Could not rename {self / staging_name} to {self / name}"
            )

    def date_in_order(self, names: Sequence[str]) -> None:
        """Set file modification times in 1 ms increments, ending at the current time."""
        for mtime_ms, name in enumerate(
            names, start=time.time_ns() // 10**6 - len(names)
        ):
            self._files.setTimes(self._path(name), mtime_ms, -1)

    def delete(self, name: str) -> None:
        """Recursively delete an entry. Use only for entries the caller created in the current run."""
        self._files.delete(self._path(name), True)

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        staging_name = new_staging_name()
        stream = self._files.create(self._path(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)


def new_staging_name() -> str:
    """Return a unique name for an in-progress write, prefixed so that Spark's readers ignore it."""
    return f"_draft-{uuid.uuid4().hex}"
