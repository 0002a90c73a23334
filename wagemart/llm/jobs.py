"""Entry points of the form `job(spark, folder)` that run each operator on a corpus folder.

The folder contains `documents.parquet`, plus `labels.parquet` and `benchmark.parquet` for the jobs
that need them. Jobs that edit texts report digests and counts; the operators return the texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemart.llm.decontamination import flag_contaminated
from wagemart.llm.documents import read_table, split_words
from wagemart.llm.line_dedup import dedup_lines
from wagemart.llm.packing import pack_documents
from wagemart.llm.pii import replace_personal_data
from wagemart.llm.quality_rules import apply_quality_rules
from wagemart.llm.simhash import find_near_duplicate_groups
from wagemart.llm.substring_dedup import remove_repeated_passages
from wagemart.llm.suffix_dedup import remove_repeated_bytes
from wagemart.llm.token_counts import count_tokens
from wagemart.llm.toxicity import score_toxicity, train_toxicity_model

TOKEN_LIMIT = 512


def is_held_out() -> Column:
    """Return a predicate for the third of ids whose labels are held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~is_held_out())


def build_piece_report(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the metadata of packed pieces with a checksum of their token ids."""
    doc_columns = (
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*doc_columns, "sequence_id", "offset", *extra_columns)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scores = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, folder))
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and report the position of each piece."""
    return build_piece_report(pack_documents(read_table(spark, folder, "documents")))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents and report per-document stats."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed `TOKEN_LIMIT`."""
    counts = count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics and whether enough of it passes the line rules."""
    return apply_quality_rules(read_table(spark, folder, "documents")).drop(
        "text", "broken_rules"
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and report per-document stats."""
    cleaned = remove_repeated_bytes(read_table(spark, folder, "documents"))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", n_spans, digest)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and report per-document stats."""
    cleaned = dedup_lines(read_table(spark, folder, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogates."""
    return replace_personal_data(read_table(spark, folder, "documents")).drop("kinds")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
