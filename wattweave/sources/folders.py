"""Folder operations and atomic writes on Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. `folder / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers that do not share Spark's default file system."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def labels(self, prefix: str) -> list[str]:
        """Return the sorted child names that start with `prefix`, with the prefix removed."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._location) or ()
        return [
            "/".join([self.path, *status.getPath().toString().split("/")[-depth:]])
            for status in matches
        ]

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subfolder and delete it on exit. The library deletes no other paths."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.create()
        try:
            yield child
        finally:
            self._files.delete(child._location, True)

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging path and rename it to the child `name` if the block succeeds.

        Like Spark's streaming checkpoints, this requires a file system with atomic directory renames.
        """
        with self.temporary_child("_pending") as temp_folder:
            staging = temp_folder / name
            destination = self / name
            yield staging
            if destination.exists() or not self._files.rename(
                staging._location, destination._location
            ):
                raise FileExistsError(
                    f"could not publish {destination.path}; is another job writing to this table?"
                )


class VersionedFolder:
    """A folder of numbered versions that are immutable once published. Assumes a single writer."""

    PREFIX = "version="

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def numbers(self) -> list[int]:
        return sorted(int(label) for label in self.folder.labels(self.PREFIX))

    def at(self, version: int) -> Folder:
        return self.folder / f"{self.PREFIX}{version}"

    def latest_number(self) -> int:
        versions = self.numbers()
        if not versions:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return versions[-1]

    def latest(self) -> Folder:
        return self.at(self.latest_number())

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a staging path and publish it as the next version if the block succeeds."""
        with self.folder.publishing(f"{self.PREFIX}{self.next_number()}") as staging:
            yield staging
