"""Shared file source, checkpoint and trigger setup for streaming jobs."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wagemart.cleaning.responses import CleanSurvey
from wagemart.cleaning.rules import DEFAULT_RULES, CleaningRules
from wagemart.sources.tables import SCHEMAS, Sources, table_path

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from one raw table in a source directory."""

    source_table = "survey_responses"
    priced = True

    def __init__(
        self, spark: SparkSession, target: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.target = target
        self.rules = rules

    @abstractmethod
    def writer(self, stream_df: DataFrame, source_dir: str) -> DataStreamWriter:
        """Build the stream writer for `stream_df`, reading static tables from `source_dir`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed micro-batch."""

    def start(
        self,
        source_dir: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Polls for new files every `interval`, such as '1 minute'. Without an interval, processes
        the available files and stops. A backlog is split into micro-batches of `files_per_batch`
        files, or sized to the cluster by default, so a failure reprocesses at most one batch.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table])
        # By default, Spark ignores files more than a week older than the newest file.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
        # The streaming file source only accepts a single-file table through a glob pattern.
        stream_df = reader.parquet(table_path(source_dir, f"{{{self.source_table}}}"))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_df, source_dir).trigger(**trigger)
        return self._start_on_rocksdb(
            writer.option("checkpointLocation", self.path("checkpoint"))
        )

    def catch_up(
        self, source_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that have arrived since the last run, and return the output."""
        self.start(source_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def path(self, name: str) -> str:
        return f"{self.target}/{name}"

    def survey(self, responses_df: DataFrame, source_dir: str) -> CleanSurvey:
        """Build the cleaning pipeline for a stream. Only stages before trimming are supported."""
        sources = Sources.read(self.spark, source_dir, responses_df, priced=self.priced)
        return CleanSurvey(sources, self.rules)

    def _start_on_rocksdb(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the RocksDB state store unless a provider is already configured.

        Spark's default provider keeps all state on the heap. The query copies the setting at
        startup, so it is safe to unset afterwards.
        """
        with _start_lock:
            if self.spark.conf.get(_STATE_STORE, None):
                return writer.start()
            self.spark.conf.set(_STATE_STORE, _ROCKSDB)
            try:
                return writer.start()
            finally:
                self.spark.conf.unset(_STATE_STORE)
