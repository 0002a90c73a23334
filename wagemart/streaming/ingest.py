"""Clean and enrich responses as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wagemart.cleaning.responses import select_cleaned_columns
from wagemart.streaming.job import StreamJob

_COLUMNS = {
    "response_id": "bigint",
    "country_name": "string",
    "region": "string",
    "experience_band": "string",
    "pay": "double",
    "pay_adjusted": "double",
}


class ResponseIngest(StreamJob):
    """Write cleaned responses to a staging table.

    Applies every cleaning rule except outlier trimming, which needs the full dataset. The job is
    stateless and does not shuffle. The file sink's commit log provides exactly-once semantics.
    """

    def writer(self, stream_df: DataFrame, source_dir: str) -> DataStreamWriter:
        staged_df = select_cleaned_columns(
            self.survey(stream_df, source_dir).untrimmed, *_COLUMNS
        )
        return staged_df.writeStream.format("parquet").option(
            "path", self.path("staged_responses")
        )

    def read(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _COLUMNS.items()
        )
        return self.spark.read.schema(schema).parquet(self.path("staged_responses"))
