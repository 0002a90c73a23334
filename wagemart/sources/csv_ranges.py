"""Find record boundaries in CSV files that are read in parallel, one byte range per task.

A task cannot know whether its range starts inside a quoted field, so it groups its lines into
chunks and computes each chunk's final quote state for both possible start states. These flags
determine the actual state of every chunk, and a record that spans chunks is reassembled in the
chunk where it starts. No file has to be read by a single task, and the full text is never shuffled
unless the chunk metadata itself is too large to broadcast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemart.operators.measuring import prepare_lookup_table
from wagemart.sources.csv_records import RECORD, ends_inside_quotes, split_records
from wagemart.storage.scratch import spill

_CHUNK_KEYS = ["file_id", "range_start", "line_no"]
_CHUNK_SCHEMA = "file_id string, range_start bigint, line_no bigint, text binary"


def build_record_lists(lines_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Build the `parse_record_lists` input from a text scan's `file_id`, `range_start` and `value`.

    Files with no non-empty lines produce no rows.
    """
    chunks_df = spill(
        _with_quote_flags(_chunk_lines(lines_df, chunk_bytes)), "csv-chunks"
    )
    record_lists_df = _align_to_record_boundaries(chunks_df).select(
        *_CHUNK_KEYS, split_records("text").alias("records")
    )

    file_window = _cumulative_chunk_window(Window.currentRow)
    counts_df = record_lists_df.selectExpr(
        *_CHUNK_KEYS, "size(records) AS size", "get(records, 0) AS first"
    )
    offsets_df = counts_df.select(
        *_CHUNK_KEYS,
        (F.sum("size").over(file_window) - F.col("size")).alias("first_record_no"),
        F.first("first", ignorenulls=True).over(file_window).alias("header"),
    )
    return record_lists_df.join(
        prepare_lookup_table(offsets_df.where("header IS NOT NULL")), _CHUNK_KEYS
    )


def _chunk_lines(lines_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Group whole lines into chunks of about `chunk_bytes`, ordered by `line_no` within a range."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            is_start = (
                np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1) > 0
            )
            for key in (batch["file_id"], batch["range_start"]):
                is_start[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(
                    zero_copy_only=False
                )
            offsets = np.flatnonzero(is_start)
            line_groups = pa.ListArray.from_arrays(
                [*offsets, len(batch)], batch["text"]
            )
            yield batch.take(offsets).set_column(
                3, "text", pc.binary_join(line_groups, b"")
            )

    line_exprs = (
        "monotonically_increasing_id() AS line_no",
        r"binary(value || '\n') AS text",
    )
    return lines_df.selectExpr("file_id", "range_start", *line_exprs).mapInArrow(
        chunk_batches, _CHUNK_SCHEMA
    )


def _with_quote_flags(chunks_df: DataFrame) -> DataFrame:
    """Flag chunks that end inside quotes if they start outside (`opens`) or inside (`stays_open`)."""
    text = F.col("text")
    return chunks_df.withColumn("text", F.make_valid_utf8(text.cast("string"))).select(
        "*",
        ends_inside_quotes(text).alias("opens"),
        ends_inside_quotes(F.concat(F.lit('"'), text)).alias("stays_open"),
        F.length(_extract_record_continuation(text)).alias("rest_chars"),
        F.length(text).alias("chars"),
    )


def _extract_record_continuation(text: Column) -> Column:
    """Extract the rest of the current record from text that starts inside a quoted field."""
    return F.substr(F.regexp_extract(F.concat(F.lit('"'), text), RECORD, 0), F.lit(2))


def _cumulative_chunk_window(frame_end: int) -> Window:
    window = Window.partitionBy("file_id").orderBy(*_CHUNK_KEYS[1:])
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _align_to_record_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Realign each chunk's `text` to hold the complete records that start in that chunk."""
    # A chunk preserves the quote state, toggles it, or resets it regardless of the start state.
    prior_window = _cumulative_chunk_window(-1)
    flip_count = F.count_if(F.expr("opens AND NOT stays_open")).over(prior_window)
    reset_offset = F.last(
        F.expr("if(opens = stays_open, int(opens) - flips, NULL)"), True
    ).over(prior_window)
    has_record_start = F.expr("NOT inside OR rest_chars < chars")
    states_df = (
        chunks_df.withColumn("flips", flip_count)
        .withColumn("inside", (F.zeroifnull(reset_offset) + F.col("flips")) % 2 == 1)
        .withColumn(
            "owner",
            F.last(F.when(has_record_start, F.struct(*_CHUNK_KEYS)), True).over(
                prior_window
            ),
        )
    )
    owner_keys = {f"owner_{name}": name for name in _CHUNK_KEYS[1:]}
    owner_exprs = [f"owner.{name} AS {column}" for column, name in owner_keys.items()]
    continuations_df = prepare_lookup_table(
        states_df.where("inside").selectExpr(*_CHUNK_KEYS, "inside", *owner_exprs)
    )

    fragment = F.left("text", "rest_chars").alias("text")
    sorted_fragments = F.sort_array(F.collect_list(F.struct(*_CHUNK_KEYS, fragment)))
    suffixes_df = (
        chunks_df.join(continuations_df, _CHUNK_KEYS)
        .groupBy("file_id", *owner_keys)
        .agg(F.concat_ws("", sorted_fragments.text).alias("ending"))
        .withColumnsRenamed(owner_keys)
    )
    trimmed_text = F.expr("if(inside, substr(text, rest_chars + 1), text)")
    joined_df = chunks_df.join(continuations_df, _CHUNK_KEYS, "left").join(
        prepare_lookup_table(suffixes_df), _CHUNK_KEYS, "left"
    )
    return joined_df.select(
        *_CHUNK_KEYS, F.concat_ws("", trimmed_text, "ending").alias("text")
    )
