"""Parquet tables bucketed and sorted by a join key to avoid shuffling them in joins.

Use these tables in joins, never in a union: Spark 4.1 treats a union of plain bucketed scans as
bucketed without aligning the buckets, so a downstream aggregation returns incorrect results.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wagemart.storage.files import Location

# Spark's default for spark.sql.sources.bucketing.maxBuckets.
_MAX_BUCKETS = 100_000


def get_bucket_count(spark: SparkSession, requested: int | None = None) -> int:
    """Return the capped bucket count, by default one per shuffle partition to avoid a reshuffle."""
    return min(
        requested or int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
    )


def write_bucketed(
    rows: DataFrame, path: str, key: str, buckets: int, codec: str | None = None
) -> DataFrame:
    """Write a new bucketed table and read it back as plain Parquet, without bucket metadata.

    If the input partitioning matches the bucketing, one file is written per bucket.
    """
    writer = rows.write.format("parquet").bucketBy(buckets, key).sortBy(key)
    if codec:
        writer = writer.option("compression", codec)
    with _temporary_table(rows.sparkSession) as table:
        writer.saveAsTable(table, path=Location(rows.sparkSession, path).uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    with _temporary_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION {{uri}}",
            uri=Location(spark, path).uri,
        )
        return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing through the catalog. Dropping an external table keeps its files.
    """
    table = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
