"""Dense, deterministic surrogate keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemart.operators.measuring import Measured, prepare_lookup_table
from wagemart.settings import get_task_row_limit
from wagemart.storage.scratch import COMPACT_CODEC, spill

# Maximum range partition size as a multiple of the task row limit, chosen for a good file size.
_LIMITS_PER_RANGE = 16


def range_sort(df: DataFrame, sort_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Sort globally. Unlike `orderBy`, this may split tied rows across partitions.

    Tied rows must be interchangeable. Ties are broken by position after a local sort, so a retried
    task sends the same number of rows to each partition regardless of input order.

    The partition count is derived from `max_rows`. Adaptive execution would size partitions by
    bytes and coalesce duplicate rows again, because they compress to almost nothing.
    """
    spark = df.sparkSession
    required_partitions = math.ceil(
        max_rows / (_LIMITS_PER_RANGE * get_task_row_limit(spark))
    )
    num_partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
    return (
        df.sortWithinPartitions(*sort_cols)
        .withColumn("_copy", F.monotonically_increasing_id())
        .repartitionByRange(num_partitions, *sort_cols, "_copy")
        .drop("_copy")
        .sortWithinPartitions(*sort_cols)
    )


def add_row_number(df: DataFrame, key: str) -> DataFrame:
    """Add a 1-based bigint row number column named `key`, following the existing row order.

    Rows are written to scratch storage once with their position in the partition, so task retries
    cannot change it. A row's key is that position plus the row count of all preceding partitions.
    """
    position_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _place",
    )
    indexed_df = spill(df.selectExpr("*", *position_exprs), "numbering", COMPACT_CODEC)
    offsets_df = (
        indexed_df.groupBy("_range")
        .agg(F.expr("count(*) AS size"), F.expr("max(_place) AS last_place"))
        .coalesce(1)
        .selectExpr("_range", "sum(size) OVER (ORDER BY _range) - last_place AS _shift")
    )
    joined_df = indexed_df.join(prepare_lookup_table(offsets_df), "_range")
    return joined_df.selectExpr(
        "* EXCEPT (_range, _place, _shift)", f"_place + _shift AS `{key}`"
    )


def add_row_number_by_group(
    measured: Measured, group_col: str, sort_cols: Sequence[str], key: str
) -> DataFrame:
    """Add a 1-based bigint row number `key` within each `group_col`, ordered by `sort_cols`.

    Uses a window function if the measured row count fits in one task. Otherwise, numbers the rows
    globally and subtracts each group's starting offset.
    """
    if measured.rows <= get_task_row_limit(measured.frame.sparkSession):
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy(*sort_cols)
        )
        return measured.frame.coalesce(1).withColumn(key, row_number.cast("bigint"))

    numbered_df = add_row_number(
        range_sort(measured.frame, [group_col, *sort_cols], measured.rows), key
    )
    offsets_df = prepare_lookup_table(
        numbered_df.groupBy(group_col).agg(F.min(key).alias("_first"))
    )
    group_row_number = F.col(key) - F.col("_first") + 1
    return (
        numbered_df.join(offsets_df, group_col)
        .withColumn(key, group_row_number)
        .drop("_first")
    )
