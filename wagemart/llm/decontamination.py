"""Detect documents that contain an exact or near-exact copy of a benchmark item.

A SimHash is computed over the words of every item-sized window of a text. A multi-index over bit
blocks returns all item fingerprints within a Hamming radius of it, and each candidate is verified
with the exact weighted-shingle similarity. The benchmark is sent to the executors in size-bounded
blocks, so texts are scanned in place and only matches are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.llm.arrays import (
    extract_normalized_words,
    split_batches,
    iter_text_slices,
)
from wagemart.llm.benchmark_index import BenchmarkIndex
from wagemart.llm.documents import (
    join_on_doc_id,
    deduplicate_by_id,
    text_or_empty,
    select_texts,
    total_bytes,
)
from wagemart.llm.staging import stage_table
from wagemart.operators.joins import union_all

_LEAK_SCHEMA = "doc_id long, item_id long, similarity double, start_word long"


class BenchmarkBlocks:
    """A benchmark split into `count` blocks of about `block_bytes`, indexed one at a time."""

    def __init__(
        self,
        benchmark: DataFrame,
        shingle_words: int = 5,
        min_similarity: float = 0.8,
        radius: int = 7,
        block_bytes: int = 2 << 20,
    ):
        item_id = F.col("item_id").cast("long")
        self._items = benchmark.select(
            item_id, text_or_empty().alias("text")
        ).distinct()
        self._settings = shingle_words, min_similarity, radius
        self.count = max(
            1, math.ceil(total_bytes(self._items, per_row=8) / block_bytes)
        )

    def index(self, block_id: int) -> tuple[BenchmarkIndex, pa.Array]:
        """Build the index for one block and return it with the block's item ids."""
        item_block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(self.count))
        table = self._items.where(item_block_id == block_id).toArrow()
        item_words = extract_normalized_words(table["text"].combine_chunks())
        return (
            BenchmarkIndex(item_words, *self._settings),
            table["item_id"].combine_chunks(),
        )


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the best match per `doc_id` and `item_id`, with its `similarity` and `start_word`.

    `benchmark` has `item_id` and `text` columns. Case, punctuation and whitespace are ignored.
    Shingles are weighted by the length of their words, and similarity is the weighted fraction of
    an item's distinct shingles found in one window of the item's length. An item is always verified
    if a fraction `min_similarity` of its words appears contiguously in a text, so complete items
    and items truncated at the ends are found. For items with internal edits, the window's
    fingerprint must be within `radius` bits.

    An item shorter than a shingle must appear in full. Items and texts without words never match,
    and an item without an id is reported with a null id. Ties go to the earliest match. Null and
    duplicate document ids are handled as in `deduplicate_by_id`. `options` are passed to
    `BenchmarkBlocks`.
    """
    matches = _find_all_matches(
        deduplicate_by_id(docs), BenchmarkBlocks(benchmark, **options)
    )
    best_start = F.max_by(
        "start_word", F.struct("similarity", -F.col("start_word"))
    ).alias("start_word")
    return matches.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), best_start
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return `contaminated`, `n_items` matched and max `similarity` (0 if none) per `doc_id`."""
    leaks_by_doc = find_leaks(docs, benchmark, **options).groupBy("doc_id")
    leak_stats = leaks_by_doc.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    doc_ids = select_texts(docs).select("doc_id").dropna().distinct()
    flagged = doc_ids.join(leak_stats, "doc_id", "left").fillna(0)
    return flagged.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "similarity"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the input rows for which `find_leaks` finds no match.

    A single-block benchmark is applied as a filter. With more blocks, texts are shuffled once by id.
    """
    docs = deduplicate_by_id(docs)
    blocks = BenchmarkBlocks(benchmark, **options)
    if blocks.count > 1:
        return join_on_doc_id(
            docs,
            _find_all_matches(docs, blocks).select("doc_id").distinct(),
            "left_anti",
        )
    index, _ = blocks.index(0)

    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for text_slice in iter_text_slices(texts):
            for row_indices, *_ in index.search(
                extract_normalized_words(texts[text_slice])
            ):
                clean_mask[text_slice.start + row_indices] = False
        return pa.array(clean_mask)

    return docs.where(F.arrow_udf(is_clean, "boolean")(text_or_empty()))


def _find_all_matches(docs: DataFrame, blocks: BenchmarkBlocks) -> DataFrame:
    block_matches = (
        _find_block_matches(select_texts(docs), *blocks.index(block_id))
        for block_id in range(blocks.count)
    )
    return union_all(stage_table(matches, "leaks") for matches in block_matches)


def _find_block_matches(
    docs: DataFrame, index: BenchmarkIndex, item_ids: pa.Array
) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for row_indices, item_indices, similarity, starts in index.search(
                extract_normalized_words(batch["text"])
            ):
                columns = [
                    batch["doc_id"].take(row_indices),
                    item_ids.take(item_indices),
                    similarity,
                    starts,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "item_id", "similarity", "start_word"]
                )

    return docs.mapInArrow(search_batches, _LEAK_SCHEMA)
