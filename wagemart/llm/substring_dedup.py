"""Use recompression to find and remove long passages duplicated from an earlier document.

Recompression assigns each word window a high-level symbol that depends only on its words.
Consecutive windows with the same symbol form a segment, and only segments are shuffled (about one
per twenty words). Three aggregations then narrow down the duplicates:

1. Segments whose symbol occurs in multiple documents become duplicate candidates.
2. A segment that exactly matches one in an earlier document is removed entirely.
3. Where different segments share a symbol, at the edges of duplicates, their windows are compared.

Steps 2 and 3 compare 128-bit fingerprints. No step generates pairs or collects a group in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.llm.arrays import (
    Words,
    expand_runs,
    mix64,
    find_run_starts,
    split_batches,
    split_on_whitespace,
)
from wagemart.llm.documents import deduplicate_by_id, select_texts
from wagemart.llm.recompression import select_window_symbols
from wagemart.llm.skew import SaltedGroups
from wagemart.llm.spans import SPAN_LIST, Spans, with_spans
from wagemart.llm.staging import stage_table

_PASSAGE_SCHEMA = "doc_id long, start int, end int, print_a long, print_b long"
_FINGERPRINT = ["print_a", "print_b"]
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_MAX_SEGMENT_WINDOWS = 64


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace. Matches are found in the original input, and repeats within
    a single document are kept. Returns `doc_id`, `n_words`, `n_removed`, the removed word `spans`,
    and the remaining `text`. Words are removed with their trailing whitespace. Nothing is removed
    from null, empty or short texts. Null and duplicate ids are handled as in `deduplicate_by_id`.
    """
    docs = select_texts(deduplicate_by_id(docs))
    schema = (
        f"doc_id long, n_words long, n_removed long, spans {SPAN_LIST}, text string"
    )
    return with_spans(docs, find_repeated_spans(docs, window)).mapInArrow(
        _remove_word_spans, schema
    )


def find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return `doc_id`, `start` and `end` of the exact duplicate word ranges, which may overlap."""
    segments = stage_table(_fingerprint_segments(docs, window), "segments")
    fingerprints_differ = F.expr(
        "min(print_a) != max(print_a) OR min(print_b) != max(print_b)"
    )
    candidates = stage_table(
        _shared(segments, ["symbol"], differs=fingerprints_differ).drop("first_doc"),
        "suspects",
    )

    by_fingerprint = SaltedGroups(candidates, _FINGERPRINT)
    with_first_doc = stage_table(
        by_fingerprint.join_back(by_fingerprint.summarise(first_doc=F.min("doc_id"))),
        "judged-segments",
    )

    unresolved = with_spans(
        docs, with_first_doc.where("differs AND doc_id = first_doc"), "inner"
    )
    windows = _shared(
        stage_table(_fingerprint_windows(unresolved, window), "windows"), _FINGERPRINT
    )
    passages = with_first_doc.unionByName(windows, allowMissingColumns=True)
    return stage_table(
        passages.where("doc_id > first_doc").select("doc_id", "start", "end"), "repeats"
    )


def _shared(df: DataFrame, keys: list[str], **aggregates: Column) -> DataFrame:
    """Return rows whose key occurs in multiple documents, with the smallest id as `first_doc`."""
    groups = SaltedGroups(df, keys)
    summary = groups.summarise(
        first_doc=F.min("doc_id"), last_doc=F.max("doc_id"), **aggregates
    )
    return groups.join_back(summary.where("first_doc < last_doc").drop("last_doc"))


def _fingerprint_segments(docs: DataFrame, window: int) -> DataFrame:
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_on_whitespace(batch["text"])
            hashes = words.hashes()
            rows, offsets = expand_runs(
                np.maximum(np.diff(words.bounds) - window + 1, 0)
            )
            starts = words.bounds[rows] + offsets
            symbols = select_window_symbols(hashes, window)[starts]

            run_ids, run_offsets = expand_runs(
                np.diff(find_run_starts(rows, symbols), append=len(rows))
            )
            start_idx = np.flatnonzero(run_offsets % _MAX_SEGMENT_WINDOWS == 0)
            sizes = np.diff(start_idx, append=len(run_ids)) + window - 1
            passages = _build_passage_batch(
                batch, words, hashes, rows[start_idx], starts[start_idx], sizes
            )
            yield passages.append_column(
                "symbol", pa.array(symbols[start_idx].view(np.int64))
            )

    return docs.mapInArrow(extract_segments, f"{_PASSAGE_SCHEMA}, symbol long")


def _fingerprint_windows(docs_with_spans: DataFrame, window: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_on_whitespace(batch["text"])
            spans = Spans.merged(batch["spans"], words.bounds)
            span_idx, offsets = expand_runs(spans.ends - spans.starts - window + 1)
            starts = spans.starts[span_idx] + offsets
            yield _build_passage_batch(
                batch, words, words.hashes(), spans.rows[span_idx], starts, window
            )

    return docs_with_spans.mapInArrow(extract_windows, _PASSAGE_SCHEMA)


def _build_passage_batch(
    batch: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray | int,
) -> pa.RecordBatch:
    """Build a batch of word ranges, each with two polynomial fingerprints of its word hashes."""
    relative_starts = (starts - words.bounds[rows]).astype(np.int32)
    columns = {"doc_id": batch["doc_id"].take(rows), "start": relative_starts}
    columns["end"] = (relative_starts + sizes).astype(np.int32)
    for name, base, terms in zip(_FINGERPRINT, _BASES, (hashes, mix64(hashes))):
        prefix_sums = np.insert(np.cumsum(terms * _powers(base, len(terms))), 0, 0)
        inverse_powers = _powers(pow(base, -1, 1 << 64), len(terms))[starts]
        columns[name] = (
            (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers
        ).view(np.int64)
    return pa.record_batch(columns)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _remove_word_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_on_whitespace(batch["text"])
        spans = Spans.merged(batch["spans"], words.bounds)
        next_word_starts = np.append(words.starts, len(words.data))[spans.ends]
        ends = np.minimum(next_word_starts, words.offsets[spans.rows + 1])
        byte_spans = Spans(spans.rows, words.starts[spans.starts], ends, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": spans.sizes(),
                "spans": spans.as_lists(),
                "text": byte_spans.cut_from(words.data).view(pa.string()),
            }
        )
