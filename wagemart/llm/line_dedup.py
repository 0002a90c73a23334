"""Deduplicate lines shared by many documents, such as footers and menus, keeping each in one.

A line's key is the line trimmed of ASCII whitespace, with A-Z lowercased. The index stores levelled
sorted runs of key hashes, each with its document count and its `keeper`, the largest document id.
Each batch is aggregated map-side, shuffled once into the index's buckets and sort-merge anti-joined
with every run, so a line already known to be common is not stored again. Runs are never shuffled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemart.llm.documents import (
    SPACES,
    join_on_doc_id,
    split_by_id_range,
    let,
    lower_ascii,
    deduplicate_by_id,
    text_or_empty,
    select_texts,
)
from wagemart.llm.levels import Levels
from wagemart.llm.skew import SaltedGroups
from wagemart.llm.staging import stage_table
from wagemart.storage.scratch import create_scratch_folder

_RUN_SCHEMA = "line_hash binary, n_docs long, keeper long"


def hash_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return `doc_id`, `line_no` and a 128-bit `line_hash` for lines with keys >= `min_chars` long.

    `first_in_doc` marks one line per key and document, so counting documents needs no shuffle.
    """

    def hash_line(line: Column, line_no: Column) -> Column:
        key = F.btrim(line, F.lit(SPACES))
        digest = F.unhex(F.substring(F.sha2(lower_ascii(key), 256), 1, 32))
        line_hash = F.when(F.length(key) >= min_chars, digest)
        return F.struct(line_hash.alias("hash"), line_no.alias("no"))

    def flag_first_occurrences(lines: Column) -> Column:
        return F.transform(
            lines,
            lambda line, i: F.struct(
                line.hash.alias("line_hash"),
                line.no.alias("line_no"),
                (~line.hash.eqNullSafe(F.get(lines, i - 1).hash)).alias("first_in_doc"),
            ),
        )

    lines = F.filter(
        F.transform(F.split("text", "\n"), hash_line),
        lambda line: line.hash.isNotNull(),
    )
    return select_texts(docs).select(
        "doc_id", F.inline(let(F.sort_array(lines), flag_first_occurrences))
    )


class LineIndex:
    """Tracks the document frequency of each line across all batches added at `location`.

    Batches may arrive in any order but must not share documents. `min_docs` is fixed by the first
    batch. Runs are compacted whenever `compact_every` new runs have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_docs: int = 3,
        compact_every: int = 3,
    ):
        self._compact_every = compact_every
        self.levels = Levels(spark, location, _RUN_SCHEMA, "line_hash")
        if self.levels.settings.setdefault("min_docs", min_docs) != min_docs:
            raise ValueError(
                f"The index at {location} was built with {self.levels.settings}"
            )
        self._is_common = F.col("n_docs") >= min_docs

    def add(self, batch_name: str, lines: DataFrame) -> None:
        """Index a batch of `hash_lines` output. Does nothing if `batch_name` was already added."""
        if self.levels.has_batch(batch_name):
            return
        new_counts = (
            lines.where("first_in_doc")
            .groupBy("line_hash")
            .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
            .transform(self.levels.in_buckets)
        )
        is_redundant = F.expr("line_hash = settled_hash AND keeper <= settled_keeper")
        for run in self.levels.runs():
            common_lines = run.where(self._is_common).toDF(
                "settled_hash", "settled_n", "settled_keeper"
            )
            new_counts = new_counts.join(common_lines, is_redundant, "left_anti")
        self.levels.add(batch_name, new_counts)
        if self.levels.levels().count(0) >= self._compact_every:
            self.levels.compact(
                lambda older, newer: _merge_line_counts(older, newer, "full")
            )

    def common_among(self, hashes: DataFrame) -> DataFrame:
        """Filter `hashes` to common lines and add their `keeper`. `line_hash` must be unique."""
        initial_values = {"n_docs": F.lit(0), "keeper": F.lit(None).cast("long")}
        counts = self.levels.in_buckets(hashes).withColumns(initial_values)
        return (
            reduce(_merge_line_counts, self.levels.runs(), counts)
            .where(self._is_common)
            .drop("n_docs")
        )

    def lines_to_drop(self, lines: DataFrame) -> DataFrame:
        """Return `doc_id` and `dropped`, the line numbers of common lines kept in another document."""
        by_hash = SaltedGroups(lines, ["line_hash"])
        duplicates = by_hash.join_back(self.common_among(by_hash.summarise())).where(
            "doc_id != keeper"
        )
        return duplicates.groupBy("doc_id").agg(
            F.collect_list("line_no").alias("dropped")
        )


def _merge_line_counts(
    tally: DataFrame, run: DataFrame, how: str = "left"
) -> DataFrame:
    merged_columns = {
        "n_docs": F.zeroifnull("n_docs") + F.zeroifnull("more_docs"),
        "keeper": F.greatest("keeper", "other_keeper"),
    }
    joined = tally.join(
        run.toDF("line_hash", "more_docs", "other_keeper"), "line_hash", how
    )
    return joined.withColumns(merged_columns).drop("more_docs", "other_keeper")


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate common lines, keeping each only in the document with the largest id.

    A line is common if its key has at least `min_chars` code points and occurs in at least
    `min_docs` documents.

    Returns `doc_id`, the remaining `text`, `n_lines` (before deduplication), `n_dropped`, and the
    full input row as the struct `original`. A null or empty text counts as one empty line, and a
    document with all lines dropped is kept with empty text. Null and duplicate ids are handled as
    in `deduplicate_by_id`. The corpus is loaded into a new `LineIndex` in `batches` parts, which
    does not affect the result.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    lines = stage_table(hash_lines(docs, min_chars), "line-hashes")
    index = LineIndex(spark, create_scratch_folder(spark, "line-index"), min_docs)
    for batch_id, batch in enumerate(reversed(split_by_id_range(lines, batches))):
        index.add(str(batch_id), batch)
    return drop_lines(docs, index.lines_to_drop(lines))


def drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Remove the lines listed by `LineIndex.lines_to_drop`. The schema matches `dedup_lines`."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = text_or_empty("original.text")
    lines = F.split(text, "\n")
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("original"))
    return join_on_doc_id(rows, lines_to_drop).select(
        "doc_id",
        F.when(F.isnull("dropped"), text)
        .otherwise(let(lines, join_remaining_lines))
        .alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        "original",
    )
