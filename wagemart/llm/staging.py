"""Stage intermediate results in shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wagemart.storage.scratch import spill

_LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files as soon as a write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit batch size: several copies of each Python worker batch are held outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Apply settings that reduce local disk and memory usage, restoring the originals on exit."""
    original_settings = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for setting in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(*setting)
        yield
    finally:
        for setting in original_settings.items():
            spark.conf.set(*setting)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a table under `spark.checkpoint.dir`, truncating its lineage."""
    with frugally(df.sparkSession):
        return spill(df, label)
