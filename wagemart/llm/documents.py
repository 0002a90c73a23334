"""Shared helpers for corpus operators: document ids, text, word splitting and batching."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to long and `text` with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that reference documents by id.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one
    whose text sorts last is kept. Texts are shuffled only if there are duplicate ids.
    """
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs_with_id
    rows = docs_with_id.select("doc_id", F.struct("*").alias("row"))
    sort_key = F.struct(text_or_empty("row.text"), F.to_json("row"))
    return (
        rows.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def total_bytes(docs: DataFrame, per_row: int = 0) -> int:
    """Return the total UTF-8 size of all texts, plus `per_row` bytes of overhead for each row."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()) + per_row)).first()[0] or 0


def split_by_id_range(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the rows with an id into at most `n_batches` ascending id ranges of similar size."""
    percentiles = [i / n_batches for i in range(n_batches)]
    lower_bounds = docs.agg(F.percentile_approx("doc_id", percentiles)).first()[0] or []
    below_bounds = [F.col("doc_id") < bound for bound in sorted(set(lower_bounds))[1:]]
    range_predicates = zip([F.lit(False), *below_bounds], [*below_bounds, F.lit(True)])
    return [
        docs.where(~below_lower & below_upper)
        for below_lower, below_upper in range_predicates
    ]


def join_on_doc_id(
    docs: DataFrame, per_doc_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a narrow table on `doc_id` as the build side of a hash join, to avoid sorting texts."""
    return docs.join(per_doc_df.hint("shuffle_hash"), "doc_id", how)
