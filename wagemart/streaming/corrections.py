"""Maintain the latest version of each corrected or withdrawn response."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wagemart.cleaning.deliveries import ResponseTable
from wagemart.streaming.job import StreamJob


class LateUpsert(StreamJob):
    """Upsert a stream of possibly out-of-order response updates into a `ResponseTable`."""

    source_table = "late_responses"

    def writer(self, stream_df: DataFrame, source_dir: str) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._upsert)

    def read(self) -> DataFrame:
        return self._responses().versions()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self._responses().merge(batch_df, batch_id=batch_id)

    def _responses(self) -> ResponseTable:
        return ResponseTable(self.spark, self.path("responses"))
