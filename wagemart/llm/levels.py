"""An LSM-style index of immutable sorted runs that are compacted into larger ones.

All runs are Parquet tables bucketed and sorted by the same key, so Spark joins them bucket by
bucket without a shuffle. New runs start at level 0, and two runs of a level merge into one of the
next. After n batches there are O(log n) runs, and each row has been rewritten O(log n) times.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wagemart.llm.staging import frugally
from wagemart.storage.buckets import get_bucket_count, read_bucketed, write_bucketed
from wagemart.storage.files import Location
from wagemart.storage.snapshots import Snapshots


class Levels:
    """Manages the sorted runs at `location`. Supports only one writer at a time.

    The bucket count and `settings` are fixed by the first run. A run becomes visible only once it
    is committed, so a failed writer leaves the index unchanged. Compacted runs are deleted if this
    instance wrote them; those from earlier sessions remain and are listed by `unused_paths`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: str,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._key = key
        self._snapshots = Snapshots(spark, location)
        self._written: dict[str, Location] = {}
        manifest = self._snapshots.latest() or {}
        self._runs = dict(zip(manifest.get("folders", []), manifest.get("levels", [])))
        self._batches: list[str] = manifest.get("batches", [])
        self.buckets: int = manifest.get("buckets", get_bucket_count(spark, buckets))
        self.settings: dict[str, Any] = manifest.get("settings", {})

    def levels(self) -> list[int]:
        return list(self._runs.values())

    def has_batch(self, batch_name: str) -> bool:
        return batch_name in self._batches

    def runs(self) -> list[DataFrame]:
        return [self._read(folder) for folder in self._runs]

    def unused_paths(self) -> list[str]:
        return self._snapshots.unused_paths()

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the bucketing of the runs."""
        return df.repartition(self.buckets, self._key)

    @contextmanager
    def adding(self, batch_name: str, df: DataFrame) -> Iterator[DataFrame]:
        """Write `df`, already partitioned by `in_buckets`, as the batch's run and yield that run.

        The run is committed only if the `with` block exits without an exception.
        """
        folder = self._write(df)
        yield self._read(folder)
        self._commit({**self._runs, folder: 0}, [*self._batches, batch_name])

    def add(self, batch_name: str, df: DataFrame) -> None:
        self._commit({**self._runs, self._write(df): 0}, [*self._batches, batch_name])

    def compact(self, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Merge runs until each level has at most one. `merge` must join its inputs on the key."""
        while mergeable_levels := [
            level for level, n_runs in Counter(self.levels()).items() if n_runs > 1
        ]:
            input_folders = [
                folder
                for folder, level in self._runs.items()
                if level == min(mergeable_levels)
            ][:2]
            merged_folder = self._write(merge(*map(self._read, input_folders)))
            other_runs = {
                folder: level
                for folder, level in self._runs.items()
                if folder not in input_folders
            }
            self._commit(
                {**other_runs, merged_folder: min(mergeable_levels) + 1}, self._batches
            )

    def clear(self) -> None:
        """Empty the index."""
        self._commit({}, [])

    def _commit(self, runs: dict[str, int], batches: list[str]) -> None:
        layout = {"buckets": self.buckets, "settings": self.settings}
        self._snapshots.commit(
            list(runs), levels=list(runs.values()), batches=batches, **layout
        )
        self._runs, self._batches = runs, batches
        for folder in self._written.keys() - runs.keys():
            self._written.pop(folder).discard()

    def _write(self, df: DataFrame) -> str:
        folder = self._snapshots.new_folder()
        target = Location(self._spark, self._snapshots.path(folder))
        target.make_folder()
        self._written[folder] = target
        with frugally(self._spark):
            write_bucketed(df, target.path, self._key, self.buckets)
        return folder

    def _read(self, folder: str) -> DataFrame:
        path = self._snapshots.path(folder)
        return read_bucketed(
            self._spark, path, self._schema, self._key, self.buckets
        ).hint("merge")
