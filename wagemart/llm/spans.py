"""Collect half-open word or byte ranges per document, merge them, and remove them from texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.llm.arrays import binary_array, counts_to_offsets
from wagemart.llm.documents import join_on_doc_id

SPAN_LIST = "array<struct<start: long, end: long>>"


def with_spans(docs: DataFrame, spans: DataFrame, how: str = "left") -> DataFrame:
    """Collect `start` and `end` per `doc_id` and join them to `docs` as the array `spans`."""
    span_list = F.collect_list(F.struct("start", "end")).alias("spans")
    return join_on_doc_id(docs, spans.groupBy("doc_id").agg(span_list), how)


class Spans(NamedTuple):
    """Spans over concatenated texts, where text `i` starts at offset `bases[i]`."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bases: np.ndarray

    @classmethod
    def merged(cls, span_lists: pa.Array, bases: np.ndarray) -> "Spans":
        """Sort each row's spans and merge those that overlap or are adjacent."""
        rows = np.repeat(
            np.arange(len(span_lists)),
            span_lists.value_lengths().fill_null(0).to_numpy(),
        )
        starts, ends = (
            bases[rows] + field.to_numpy() for field in span_lists.flatten().flatten()
        )
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        return cls(
            rows[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            ends[is_boundary[1:]],
            bases,
        )

    def sizes(self) -> np.ndarray:
        """Return the total span length for each text."""
        return np.diff(
            counts_to_offsets(self.ends - self.starts)[self._first_of_each_text()]
        )

    def as_lists(self) -> pa.Array:
        """Return a `SPAN_LIST` column with offsets relative to the start of each text."""
        bounds = [
            offsets - self.bases[self.rows] for offsets in (self.starts, self.ends)
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return pa.ListArray.from_arrays(
            self._first_of_each_text().astype(np.int32), spans
        )

    def cut_from(self, data: np.ndarray) -> pa.Array:
        """Return a binary column of the texts with these byte spans removed."""
        bounds = np.concatenate(
            [[0], np.stack([self.starts, self.ends], 1).ravel(), [len(data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        return binary_array(
            data[keep_mask], self.bases - counts_to_offsets(self.sizes())
        )

    def _first_of_each_text(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(len(self.bases)))
