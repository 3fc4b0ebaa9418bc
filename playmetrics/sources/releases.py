"""Versioned outputs with atomic replacement.

Spark's overwrite mode deletes existing data before writing, so a failed job destroys the previous
result. Instead, each write goes to a new data directory and then commits a small release manifest
listing the active directories. Readers use the latest manifest::

    fct_streams/data_version=000001-5f1c9e2a/...
    fct_streams/data_version=000002-b07d44c3/...
    fct_streams/_releases/000002.json

Nothing is overwritten or deleted. Old directories remain available to in-flight readers until the
storage retention policy expires them.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from playmetrics.sources.filesystem import SharedPath

# Partition-style naming lets Spark read multiple data directories in a single scan.
DATA_PREFIX = "data_version="


@dataclass(frozen=True)
class Release:
    """A published version of an output: its directories under ``root`` and the writer's metadata."""

    root: str
    number: int
    folders: Sequence[str]
    details: dict[str, Any]

    @property
    def paths(self) -> list[str]:
        return [f"{self.root}/{folder}" for folder in self.folders]

    @property
    def newest(self) -> str:
        """The name of the latest data directory in this release."""
        return self.folders[-1].partition("/")[0]


class Output:
    """A snapshot of a versioned output, taken when this object is created.

    Uses optimistic concurrency control: ``publish`` fails if another writer has published in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedPath(spark, folder)
        self.root = str(self._folder)
        self._number = self._newest_number()
        self.current: Release | None = None
        if self._number:
            manifest = json.loads(self._note(self._number).read_text())
            self.current = Release(
                self.root, self._number, manifest["folders"], manifest["details"]
            )

    def _note(self, number: int) -> SharedPath:
        return self._folder / f"_releases/{number:06d}.json"

    def _newest_number(self) -> int:
        """Return the latest release number, or 0 if there is none.

        Manifests are numbered consecutively, so exponential search avoids listing the thousands a stream produces.
        """
        upper_bound = 1
        while self._note(upper_bound).exists():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda number: not self._note(number).exists()
        )

    def write(self, write_fn: Callable[[str], None]) -> str:
        """Write a new data directory with ``write_fn`` and return its name. It is not visible until published."""
        folder = f"{DATA_PREFIX}{self._number + 1:06d}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.root}/{folder}")
        return folder

    def publish(self, folders: Sequence[str], **details: Any) -> None:
        """Commit a release that exposes the given data or partition directories to readers."""
        self._note(self._number + 1).create_text(
            json.dumps({"folders": folders, "details": details})
        )
        self._number += 1
        self.current = Release(self.root, self._number, folders, details)

    def superseded(self) -> list[str]:
        """List data directories from earlier releases or interrupted runs that are entirely unreferenced."""
        in_use = {folder.partition("/")[0] for folder in self.current.folders}
        unused = [
            name
            for name in self._folder.children()
            if name.startswith(DATA_PREFIX) and name not in in_use
        ]
        release_numbers = {
            name: int(name.removeprefix(DATA_PREFIX).partition("-")[0])
            for name in unused
        }
        return [
            f"{self.root}/{name}"
            for name in unused
            if release_numbers[name] <= self._number
        ]
