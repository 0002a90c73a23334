"""Monitor an ongoing survey by counting respondents per day and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wagemart.cleaning.responses import HAS_PAY
from wagemart.storage.incremental import IncrementalTable
from wagemart.streaming.job import StreamJob

UNMATCHED_REGION = "Unmatched"

_SCHEMA = "submitted_day date, region string, respondents bigint, with_pay bigint"


def _sum_daily_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("respondents", "with_pay")]
    return counts.groupBy("submitted_day", "region").agg(*sum_exprs)


class DailyIntake(StreamJob):
    """Count each respondent once, by submission date, regardless of late-arriving duplicates.

    The state stores the first and last batch timestamp for each respondent. A respondent is new
    when the two are equal; a replayed batch keeps its timestamp. Unlike `dropDuplicates`, an
    aggregation deduplicates before the shuffle, so a heavily duplicated response causes no skew.
    """

    priced = False

    def writer(self, stream_df: DataFrame, source_dir: str) -> DataStreamWriter:
        dated_df = self.survey(stream_df, source_dir).located.where(
            "submitted_at IS NOT NULL"
        )
        responses_df = dated_df.selectExpr(
            "response_id",
            "date(submitted_at) AS submitted_day",
            f"nvl(if(excluded, NULL, region), '{UNMATCHED_REGION}') AS region",
            f"bigint({HAS_PAY}) AS with_pay",
        )
        deduplicated_df = (
            responses_df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*responses_df.columns)
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        )
        return deduplicated_df.writeStream.outputMode("update").foreachBatch(
            self._count_new
        )

    def read(self) -> DataFrame:
        return self._counts().read()

    def _count_new(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.where("is_new")
        counts_df = new_df.selectExpr(
            "submitted_day", "region", "1L AS respondents", "with_pay"
        )
        self._counts().upsert(counts_df, batch_id)

    def _counts(self) -> IncrementalTable:
        return IncrementalTable(
            self.spark, self.path("daily_intake"), _SCHEMA, _sum_daily_counts
        )
