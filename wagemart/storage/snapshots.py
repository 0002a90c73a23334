"""Atomically replace a set of Parquet tables.

A writer writes to a new folder under `data/` and then commits a versioned JSON manifest under
`commits/`. Readers use the latest version, so they never see a partial write, and a failed
writer leaves only an unreferenced folder. Files are never overwritten or deleted.
Assumes a single writer at a time.
"""

import json
import uuid
from bisect import bisect
from typing import Any

from pyspark.sql import SparkSession

from wagemart.storage.files import Location

Manifest = dict[str, Any]


class Snapshots:
    """Manage the versioned snapshots at a storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self._root = Location(spark, location)
        self._commits = self._root / "commits"

    def latest(self) -> Manifest | None:
        """Return the latest manifest, or None if there are no commits."""
        version = self._last_version()
        return json.loads(self._manifest(version).read_text()) if version else None

    def _last_version(self) -> int:
        """Find the latest version by exponential search, avoiding a directory listing.

        Relies on versions being consecutive and starting at 1.
        """
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        versions = range(1, upper_bound)
        return bisect(
            versions,
            False,
            upper_bound // 2,
            key=lambda n: not self._manifest(n).exists(),
        )

    def _manifest(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"

    @staticmethod
    def new_folder() -> str:
        """Generate a unique data folder name for a write attempt."""
        return uuid.uuid4().hex

    def path(self, folder: str) -> str:
        return f"{self._root.path}/data/{folder}"

    def commit(self, folders: list[str], **details: Any) -> None:
        """Commit `folders` as the current snapshot and store `details` in its manifest."""
        version = self._last_version() + 1
        temp_manifest = self._commits / f"{uuid.uuid4().hex}.draft"
        temp_manifest.write_new_text(
            json.dumps({"version": version, "folders": folders, **details})
        )
        temp_manifest.rename_to(self._manifest(version))

    def current_paths(self) -> list[str]:
        return [
            self.path(folder) for folder in (self.latest() or {}).get("folders", [])
        ]

    def unused_paths(self) -> list[str]:
        """Return data paths not in the current snapshot: superseded, orphaned or in progress."""
        existing_paths = {self.path(folder) for folder in (self._root / "data").names()}
        return sorted(existing_paths - set(self.current_paths()))
