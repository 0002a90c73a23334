"""Size shuffles by row count, so larger inputs produce more tasks rather than larger tasks."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wagemart.settings import get_task_row_limit

# When set, `initialPartitionNum` overrides `shuffle.partitions` under adaptive execution.
_PARTITION_COUNT_CONFIGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that meets the task row limit: 1 or a multiple of the core count."""
    required_partitions = math.ceil(row_count / get_task_row_limit(spark))
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(required_partitions / cores) if required_partitions > 1 else 1
    )


@contextmanager
def shuffles_sized_for(spark: SparkSession, max_rows: int) -> Iterator[None]:
    """Temporarily raise shuffle partitions to at least `get_partition_count(spark, max_rows)`.

    Unlike a `repartition` before an aggregation, this preserves map-side partial aggregation, so
    the rows of a hot key are not all shuffled to one task.
    """
    required_partitions = get_partition_count(spark, max_rows)
    original_configs = {name: spark.conf.get(name) for name in _PARTITION_COUNT_CONFIGS}
    configs_to_raise = {
        name: count
        for name, count in original_configs.items()
        if count and int(count) < required_partitions
    }
    try:
        for name in configs_to_raise:
            spark.conf.set(name, required_partitions)
        yield
    finally:
        for name, count in configs_to_raise.items():
            spark.conf.set(name, count)
