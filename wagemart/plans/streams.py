"""Streaming jobs that run until all available input has been processed.

Rerunning a job with the same `target` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from wagemart.cleaning.responses import select_cleaned_columns
from wagemart.storage.scratch import create_scratch_folder
from wagemart.streaming.corrections import LateUpsert
from wagemart.streaming.ingest import ResponseIngest
from wagemart.streaming.intake import DailyIntake
from wagemart.streaming.scorecard import LiveScorecard


def stream_response_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Clean all responses, append them to the staging table and return the table."""
    return ResponseIngest(
        spark, target or create_scratch_folder(spark, "ingest")
    ).catch_up(folder)


def stream_daily_intake(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count respondents per day and region, unaffected by duplicate and late-arriving rows."""
    return DailyIntake(
        spark, target or create_scratch_folder(spark, "intake")
    ).catch_up(folder)


def stream_late_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert corrected and withdrawn responses and return the current version of each."""
    versions_df = LateUpsert(
        spark, target or create_scratch_folder(spark, "upsert")
    ).catch_up(folder)
    return select_cleaned_columns(
        versions_df, "response_id", "delivery_id", "withdrawn", "country", "pay"
    )


def stream_country_scorecard(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return the country ranking published after the last micro-batch of responses."""
    return LiveScorecard(
        spark, target or create_scratch_folder(spark, "scorecard")
    ).catch_up(folder)
