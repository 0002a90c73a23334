"""Shared scratch space under `spark.checkpoint.dir` that survives executor loss."""

import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wagemart.storage.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Parquet codec for response-level tables, which are much larger with Spark's default codec.
COMPACT_CODEC = "zstd"


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def ensure_shared_root(spark: SparkSession) -> str:
    """Return the shared scratch root, setting it as the checkpoint directory if none is set.

    The root must be configured except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="wagemart-")
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder in shared storage that is deleted when the Spark application exits."""
    folder = Location(
        spark, f"{ensure_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_temporary_folder()
    return folder.path


def new_quarantine_path(target: str) -> str:
    """Return a unique path under `target` for this run's quarantined rows."""
    now = datetime.now(timezone.utc)
    return f"{target}/quarantine/{now:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def write_and_reread(rows: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back."""
    rows.write.parquet(path, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spill(rows: DataFrame, purpose: str, codec: str | None = None) -> DataFrame:
    """Materialize a large, reused result as Parquet to truncate lineage and allow column pruning."""
    return write_and_reread(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows", codec
    )
