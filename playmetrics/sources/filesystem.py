"""Hadoop FileSystem wrapper for metadata operations that DataFrame readers do not support."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._location = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this directory now. Raise unless this application created it with ``make_temporary_folder``."""
        if not self._files.cancelDeleteOnExit(self._path):
            raise ValueError(f"{self} is not a temporary folder of this application")
        self._files.delete(self._path, True)

    def replace_folder(self, write_fn: Callable[[str], None]) -> None:
        """Write a staging directory with ``write_fn``, then rename it into place, for readers that use a fixed path.

        A failed write leaves the existing directory intact. On success, the old directory is moved under a
        sibling ``_replaced`` directory, which Spark and Arrow ignore.
        """
        parent = SharedPath(self._spark, self._path.getParent().toString())
        name = self._path.getName()
        run_id = uuid.uuid4().hex[:8]
        staging_dir = parent / f"_draft-{run_id}-{name}"
        write_fn(str(staging_dir))
        if self.exists():
            (parent / "_replaced").make_folder()
            self._move_to(parent / f"_replaced/{name}-{run_id}")
        staging_dir._move_to(self)

    def _move_to(self, target: SharedPath) -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with ``text``. It must not already exist."""
        staging_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(staging_path, self._path):
            raise FileExistsError(str(self))
