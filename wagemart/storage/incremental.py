"""A keyed Parquet table that supports batch upserts without a full rewrite per batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagemart.storage.snapshots import Manifest, Snapshots

MAX_PARTS = 64

_EMPTY_MANIFEST: Manifest = {"folders": [], "rows": [], "batch_id": -1}


class IncrementalTable:
    """A merge-on-read table that uses `merge_fn` to reduce rows with the same key to one.

    `merge_fn` must be commutative and associative, such as latest-wins or a sum. Small batches are
    stored as deltas and merged on read. Once the deltas reach a quarter of the base table's row
    count, everything is compacted into a new base. The amortized cost of an upsert is therefore
    proportional to the batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._snapshots = Snapshots(spark, location)
        self._schema = schema
        self._combine = merge_fn

    def read(self) -> DataFrame:
        """Return the current snapshot with one row per key. Later upserts do not affect it."""
        folders = self._manifest()["folders"]
        df = self._scan(folders)
        return self._combine(df) if len(folders) > 1 else df

    def read_uncombined(self) -> DataFrame:
        """Return unmerged rows, possibly with duplicate keys, for callers that aggregate anyway."""
        return self._scan(self._manifest()["folders"])

    def stored_rows(self) -> int:
        return sum(self._manifest()["rows"])

    def upsert(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `changes_df`, skipping any streaming `batch_id` that was already applied."""
        manifest = self._manifest()
        if batch_id is not None and batch_id <= manifest["batch_id"]:
            # A stateful stream commits its state only if the replayed batch is fully consumed.
            changes_df.write.format("noop").mode("append").save()
            return

        folders = manifest["folders"]
        row_counts = manifest["rows"]
        if len(folders) > 1 and (
            4 * sum(row_counts[1:]) >= row_counts[0] or len(folders) >= MAX_PARTS
        ):
            changes_df = changes_df.unionByName(self._scan(folders))
            folders, row_counts = [], []

        folder = self._snapshots.new_folder()
        observation = Observation()
        merged_df = self._combine(changes_df).observe(
            observation, F.count("*").alias("rows")
        )
        merged_df.write.parquet(self._snapshots.path(folder))
        self._snapshots.commit(
            [*folders, folder],
            rows=[*row_counts, observation.get["rows"]],
            batch_id=manifest["batch_id"] if batch_id is None else batch_id,
        )

    def _manifest(self) -> Manifest:
        return self._snapshots.latest() or _EMPTY_MANIFEST

    def _scan(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._snapshots.path, folders)
        )
