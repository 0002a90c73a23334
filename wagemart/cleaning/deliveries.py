"""Merge late-arriving, corrected and withdrawn responses into the exported responses.

Exported rows and deliveries are both versions of a response. The latest `received_at` takes
precedence, with ties broken by the larger `delivery_id`; the export is older than any delivery. The
result is unaffected by version order or duplicates, so merges are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemart.functions.packed_texts import pack_texts, unpack_texts
from wagemart.sources.tables import ANSWERS, ANSWER_SCHEMA
from wagemart.storage.buckets import get_bucket_count, read_bucketed, write_bucketed
from wagemart.storage.incremental import IncrementalTable
from wagemart.storage.scratch import COMPACT_CODEC, spill
from wagemart.storage.snapshots import Snapshots

_ID = "response_id"
_RECENCY = "struct(received_at, delivery_id)"
_STRING_COLUMNS = [answer for answer, dtype in ANSWERS.items() if dtype == "string"]
_NUMERIC_COLUMNS = [answer for answer in ANSWERS if answer not in _STRING_COLUMNS]
_VERSION_SCHEMA = (
    "response_id bigint, exported boolean, submitted_at timestamp_ntz, "
    f"received_at timestamp_ntz, delivery_id bigint, withdrawn boolean, {ANSWER_SCHEMA}"
)


def responses_to_versions(responses: DataFrame) -> DataFrame:
    return responses.selectExpr(
        "response_id",
        "true AS exported",
        "submitted_at",
        "CAST(NULL AS timestamp_ntz) AS received_at",
        "CAST(NULL AS bigint) AS delivery_id",
        "false AS withdrawn",
        *ANSWERS,
    )


def deliveries_to_versions(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries to the version schema, setting all answers to null for withdrawals."""
    return deliveries.selectExpr(
        "response_id",
        "false AS exported",
        "CAST(NULL AS timestamp_ntz) AS submitted_at",
        "received_at",
        "delivery_id",
        "withdrawn IS TRUE AS withdrawn",
        *[f"if(withdrawn, NULL, {answer}) AS {answer}" for answer in ANSWERS],
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each response. Older versions are dropped before the shuffle."""
    metadata_cols = ("received_at", "delivery_id", "withdrawn")
    payload = F.struct(*metadata_cols, *_NUMERIC_COLUMNS, "texts")
    return (
        versions.withColumn("texts", pack_texts(_STRING_COLUMNS))
        .groupBy("response_id")
        .agg(
            F.max("exported").alias("exported"),
            F.max("submitted_at").alias("submitted_at"),
            F.max_by(payload, F.expr(_RECENCY)).alias("winner"),
        )
        .select("response_id", "exported", "submitted_at", "winner.*")
        .withColumns(unpack_texts("texts", _STRING_COLUMNS))
        .select("response_id", "exported", "submitted_at", *metadata_cols, *ANSWERS)
    )


class ResponseTable:
    """A merge-on-read table holding the current version of every response.

    The export is written once, deduplicated and bucketed by id. The latest deliveries are stored
    separately and override it at read time, so neither merges nor reads reshuffle the export.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._export = Snapshots(spark, f"{location}/export")
        self._winners = IncrementalTable(
            spark, f"{location}/deliveries", _VERSION_SCHEMA, latest_versions
        )

    def store_export(self, export: DataFrame, edition: str | None = None) -> None:
        """Replace the export, unless the stored one is already this `edition`."""
        if edition and edition == (self._export.latest() or {}).get("edition"):
            return
        folder = self._export.new_folder()
        n_buckets = get_bucket_count(self._spark)
        deduplicated = latest_versions(responses_to_versions(export)).repartition(
            n_buckets, _ID
        )
        write_bucketed(
            deduplicated, self._export.path(folder), _ID, n_buckets, COMPACT_CODEC
        )
        self._export.commit([folder], edition=edition, buckets=n_buckets)

    def merge(
        self,
        deliveries: DataFrame,
        export: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Apply inserts, updates and withdrawals, after storing an export if one is given.

        A streaming micro-batch is upserted as is. Otherwise only deliveries newer than the stored
        versions are upserted, so rerunning a merge adds no rows.
        """
        if export is not None:
            self.store_export(export)
        versions = deliveries_to_versions(deliveries)
        if batch_id is None and self._winners.stored_rows():
            stored = self._winners.read_uncombined().selectExpr(
                f"{_ID} id", f"{_RECENCY} recency"
            )
            not_newer = F.expr(f"{_ID} = id AND {_RECENCY} <= recency")
            versions = spill(
                latest_versions(versions).join(stored, not_newer, "left_anti"), "news"
            )
            if versions.isEmpty():
                return
        self._winners.upsert(versions, batch_id)

    def versions(self) -> DataFrame:
        """Return one row per response.

        A withdrawn response remains as a tombstone, so an older version cannot restore it.
        """
        updates = self._winners.read()
        manifest = self._export.latest()
        if manifest is None:
            return updates
        path = self._export.path(*manifest["folders"])
        export = read_bucketed(
            self._spark, path, _VERSION_SCHEMA, _ID, manifest["buckets"]
        )
        joined = export.alias("old").join(
            updates.alias("new").hint("shuffle_hash"), _ID, "full"
        )
        columns = ("received_at", "delivery_id", "withdrawn", *ANSWERS)
        return joined.selectExpr(
            _ID,
            "old.exported IS NOT NULL AS exported",
            "old.submitted_at",
            *[
                f"if(new.exported IS NULL, old.{name}, new.{name}) AS {name}"
                for name in columns
            ],
        )

    def responses(self) -> DataFrame:
        """Return non-withdrawn responses with their `origin`: 'kept', 'updated' or 'inserted'."""
        origin = (
            F.when(F.isnull("delivery_id"), "kept")
            .when(F.col("exported"), "updated")
            .otherwise("inserted")
        )
        active_responses = self.versions().where("NOT withdrawn")
        return active_responses.withColumn("origin", origin).drop(
            "exported", "withdrawn"
        )
