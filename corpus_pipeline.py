"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the
`labels` and `benchmark` tables, and processes the full output of the previous stage. All stages
but the last preserve the input columns, including extra ones. Null text is treated as empty, and
empty input produces empty output. The first stage filters each row independently; later stages
drop rows with a null id and deduplicate by id, keeping the lexicographically greatest text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemart.llm.decontamination import drop_contaminated
from wagemart.llm.documents import read_table
from wagemart.llm.jobs import build_piece_report, read_training_labels
from wagemart.llm.line_dedup import dedup_lines
from wagemart.llm.packing import pack_documents
from wagemart.llm.simhash import drop_near_duplicates
from wagemart.llm.staging import stage_table
from wagemart.llm.toxicity import drop_toxic, train_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on this corpus and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and recompute `n_chars`. No documents are dropped."""
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("long"))
    return dedup_lines(docs).select(updated_row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids and position in a 1024-token sequence."""
    return build_piece_report(pack_documents(docs), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)
