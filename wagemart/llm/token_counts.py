"""Count tokens, caching across runs so each distinct text is encoded only once per tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemart.llm.arrays import split_batches
from wagemart.llm.documents import select_texts
from wagemart.llm.skew import SaltedGroups
from wagemart.llm.staging import frugally, stage_table
from wagemart.llm.tokenizer import SharedTokenizer
from wagemart.storage.files import Location
from wagemart.storage.scratch import create_scratch_folder

_COUNT_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """An append-only Parquet table of counts keyed by content digest, partitioned by tokenizer."""

    def __init__(self, spark: SparkSession, location: str, tokenizer_version: str):
        self._spark = spark
        self._partition = Location(spark, location) / f"tokenizer={tokenizer_version}"

    def counts(self) -> DataFrame:
        """Return `digest` and `n_tokens` for this tokenizer version, deduplicated across runs."""
        if not self._partition.exists():
            return self._spark.createDataFrame([], _COUNT_SCHEMA).limit(0)
        cached_counts = self._spark.read.schema(_COUNT_SCHEMA).parquet(
            self._partition.path
        )
        return cached_counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def append(self, counts: DataFrame) -> None:
        with frugally(self._spark):
            counts.write.mode("append").parquet(self._partition.path)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    cache_location: str | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row, including null and duplicate ids.

    Counts are looked up by the SHA-256 of the normalised text, and only distinct cache misses are
    encoded and appended. Normalisation only replaces null with an empty string and converts to
    UTF-8; folding case, whitespace or accents would merge texts with different counts. Without
    `cache_location`, the cache starts empty and lasts for the current session.
    """
    spark = docs.sparkSession
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    location = cache_location or create_scratch_folder(spark, "token-counts")
    cache = TokenCountCache(spark, location, tokenizer.version)

    hashed_docs = select_texts(docs).withColumn("digest", F.unhex(F.sha2("text", 256)))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = stage_table(hashed_docs.select("doc_id", n_bytes, "digest"), "digests")
    lookup_keys = digests.select("digest").distinct()
    cache_misses = stage_table(
        lookup_keys.join(cache.counts(), "digest", "left_anti"), "misses"
    )
    if not cache_misses.isEmpty():
        # Duplicates are dropped map-side. With few misses, Spark also filters before the shuffle.
        distinct_texts = hashed_docs.select("digest", "text").dropDuplicates(["digest"])
        cache.append(
            _encode(distinct_texts.join(cache_misses, "digest", "left_semi"), tokenizer)
        )

    digest_groups = SaltedGroups(digests, ["digest"])
    doc_counts = digest_groups.join_back(
        digest_groups.summarise().join(cache.counts(), "digest")
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def _encode(hashed_docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            _, counts = tokenizer.encode(batch["text"])
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return hashed_docs.mapInArrow(count_batch_tokens, _COUNT_SCHEMA)
