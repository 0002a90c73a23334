"""Size thresholds for choosing between single-task and distributed plans.

Both are regular Spark configs. They affect the execution strategy, never the result.
"""

from pyspark.sql import SparkSession

MAX_TASK_ROWS_KEY = "spark.wagemart.maxRowsPerTask"
MAX_BROADCAST_BYTES_KEY = "spark.wagemart.maxBroadcastBytes"


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or hold."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, "250000"))


def get_broadcast_byte_limit(spark: SparkSession) -> int:
    """Return the maximum measured table size to broadcast. Larger tables use a shuffle join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))
