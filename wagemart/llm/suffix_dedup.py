"""Exact substring deduplication across documents, using an LSM-style index of suffix arrays.

Each batch's suffix array is merge-scanned against all levels and then inserted at level 0. Two
arrays on the same level are compacted into one on the next, so n batches leave at most log n
arrays. Arrays are sharded by the leading bytes of their suffixes. Each batch is shuffled once to
co-partition it with the index; existing levels are not shuffled and indexed texts are never reread.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.llm.arrays import (
    binary_array,
    buffers,
    find_run_starts,
    hashes_to_buckets,
    split_batches,
)
from wagemart.llm.documents import (
    split_by_id_range,
    deduplicate_by_id,
    select_texts,
    total_bytes,
)
from wagemart.llm.levels import Levels
from wagemart.llm.spans import SPAN_LIST, Spans, with_spans
from wagemart.llm.staging import stage_table
from wagemart.llm.suffix_arrays import REPEAT_DTYPE, SuffixArrays
from wagemart.operators.joins import union_all
from wagemart.storage.scratch import create_scratch_folder

# `suffixes` is compressed in stored runs and uncompressed during the shuffle.
_SHARD_SCHEMA = "shard long, suffixes binary, repeats array<struct<doc_id: long, start: int, end: int>>"

_SHARDS_PER_BUCKET = 8
_MAX_HOT_PREFIXES = 50_000
_SAMPLES_PER_HOT_PREFIX = 32
_MAX_UNSCANNED_ENTRIES = 200_000


def remove_repeated_bytes(
    docs: DataFrame,
    match_bytes: int = 50,
    batches: int = 4,
    passes: int = 2,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Remove every substring of `match_bytes` that also occurs in a document with a smaller id.

    Substrings of the original input are compared byte for byte, not by hash, and duplicates within
    a document are kept. Returns `doc_id`, `n_bytes`, `n_removed`, the removed byte `spans` and the
    `kept` bytes, which are binary because a span may split a character. Nothing is removed from
    null, empty or short texts. Null and duplicate ids are handled as in `deduplicate_by_id`.

    The corpus is added to a new `SuffixIndex` in up to `batches` batches of at least `shard_bytes`.
    A full index is about twice the size of the raw text, so each of the `passes` indexes one
    partition of the suffixes and then frees its storage. These settings do not affect the result.
    """
    docs = select_texts(deduplicate_by_id(docs))
    span_dfs = []
    expected_bytes = total_bytes(docs)
    batch_dfs = split_by_id_range(docs, min(batches, 1 + expected_bytes // shard_bytes))
    for part in range(passes):
        location = create_scratch_folder(docs.sparkSession, "suffix-index")
        index = SuffixIndex(
            docs, location, expected_bytes, match_bytes, shard_bytes, part, passes
        )
        span_dfs += [
            index.add(str(batch_id), batch) for batch_id, batch in enumerate(batch_dfs)
        ]
        index.levels.clear()
    schema = (
        f"doc_id long, n_bytes long, n_removed long, spans {SPAN_LIST}, kept binary"
    )
    return with_spans(docs, union_all(span_dfs)).mapInArrow(_remove_byte_spans, schema)


class SuffixIndex:
    """An incremental suffix array index stored at `location`.

    A new index is sized for `expected_bytes` of text, with one shard per `shard_bytes`. Prefixes
    frequent enough in `reference_docs` to cause skew are spread across all shards. An existing
    index keeps its layout, which only affects load balancing. If `num_parts` is above 1, an index
    finds only the matches in partition `part`; the indexes of all partitions find every match.
    """

    def __init__(
        self,
        reference_docs: DataFrame,
        location: str,
        expected_bytes: int,
        match_bytes: int = 50,
        shard_bytes: int = 2 << 20,
        part: int = 0,
        num_parts: int = 1,
    ):
        spark = reference_docs.sparkSession
        match_config = [match_bytes, part, num_parts]
        self._arrays = SuffixArrays(*match_config)
        shards = 1 + expected_bytes // (num_parts * shard_bytes)
        parallelism = spark.sparkContext.defaultParallelism
        num_buckets = max(shards // _SHARDS_PER_BUCKET, min(shards, 2 * parallelism))
        self.levels = Levels(spark, location, _SHARD_SCHEMA, "shard", num_buckets)
        if not self.levels.settings:
            # The hot prefix threshold is about a quarter of a typical shard's entry count.
            hot_prefixes = _find_hot_prefixes(
                select_texts(reference_docs), self._arrays, max(2, shard_bytes / 64)
            )
            self.levels.settings.update(
                content=match_config, shards=shards, crowded=hot_prefixes
            )
        if self.levels.settings["content"] != match_config:
            raise ValueError(
                f"The index at {location} is for another match length or part"
            )
        self.shards: int = self.levels.settings["shards"]

    def add(self, name: str, batch: DataFrame) -> DataFrame:
        """Index a batch and find duplicate spans. Its name and document ids must be new and unique.

        Returns the `doc_id`, `start` and `end` of each byte range. Ranges may overlap, and may
        belong to documents from earlier batches if this batch has smaller ids.
        """
        if self.levels.has_batch(name):
            raise ValueError(f"Batch {name} is already indexed")
        arrays, levels = self._arrays, self.levels
        levels.compact(lambda older, newer: _merge_runs(older, newer, arrays))
        hot_prefixes = np.array(levels.settings["crowded"], np.int64).view(np.uint64)
        entries_df = levels.in_buckets(
            _shard_entries(select_texts(batch), arrays, hot_prefixes, self.shards)
        )
        with levels.adding(name, _build_suffix_arrays(entries_df, arrays)) as run:
            return stage_table(
                _scan(run, levels.runs(), arrays).select(F.inline("repeats")), "repeats"
            )


def _find_hot_prefixes(
    docs: DataFrame, arrays: SuffixArrays, threshold: float
) -> list[int]:
    """Return prefix hashes with at least `threshold` distinct entries, estimated from a sample."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sampled = arrays.sample(batch["doc_id"].to_numpy(), batch["text"])
            entries, _ = arrays.merge_scan(sampled)
            yield pa.record_batch(
                {"prefix": arrays.prefix_hashes(entries).view(np.int64)}
            )

    modulus = math.ceil(threshold / _SAMPLES_PER_HOT_PREFIX)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(modulus)) == 0)
    counts = (
        sample.mapInArrow(extract_prefixes, "prefix long").groupBy("prefix").count()
    )
    hot_df = counts.where(F.col("count") * modulus >= threshold).orderBy(
        F.desc("count"), "prefix"
    )
    return [row.prefix for row in hot_df.limit(_MAX_HOT_PREFIXES).collect()]


def _shard_entries(
    docs: DataFrame, arrays: SuffixArrays, crowded: np.ndarray, shards: int
) -> DataFrame:
    """Assign suffix entries to shards, deduplicating within each Arrow batch before the shuffle."""

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            doc_ids = batch["doc_id"].to_numpy()
            entries, keys = arrays.keyed(arrays.sample(doc_ids, batch["text"]), crowded)
            order = np.argsort(keys)
            sizes = np.diff(find_run_starts(keys[order]), append=len(order))
            candidates = order[np.repeat(sizes > 1, sizes)]
            candidates = candidates[arrays.suffix_order(entries.take(candidates))]
            is_redundant = np.zeros(len(order), bool)
            is_redundant[candidates], repeats = arrays.repeats(entries.take(candidates))
            yield _build_shard_row(
                hash(tuple(doc_ids.tolist())) % shards, repeats=repeats
            )

            order = order[~is_redundant[order]]
            shard_ids = hashes_to_buckets(keys[order], shards)
            run_starts = find_run_starts(shard_ids)
            byte_offsets = np.append(run_starts, len(order)) * arrays.entry.itemsize
            chunks = binary_array(entries.take(order).view(np.uint8), byte_offsets)
            columns = [
                shard_ids[run_starts],
                chunks,
                pa.nulls(len(run_starts), _repeat_list_type()),
            ]
            yield pa.record_batch(columns, ["shard", "suffixes", "repeats"])

    # Sort for determinism, so a retried task finds the same duplicates and emits the same rows.
    return docs.sortWithinPartitions("doc_id").mapInArrow(assign_shards, _SHARD_SCHEMA)


def _build_suffix_arrays(entries_df: DataFrame, arrays: SuffixArrays) -> DataFrame:
    """Build a batch's suffix array for each shard and find the duplicates within the batch."""

    def sort_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        buffered = []
        limit = _MAX_UNSCANNED_ENTRIES
        for batch in batches:
            yield batch.filter(batch["repeats"].is_valid())
            buffered.append(buffers(batch["suffixes"])[0].view(arrays.entry))
            if sum(map(len, buffered)) > limit:
                # A very common substring skews its shard; deduplicate incrementally to save memory.
                remaining, repeats = arrays.merge_scan(arrays.joined(buffered))
                buffered = [remaining]
                limit = max(limit, 2 * len(remaining))
                yield _build_shard_row(shard, repeats=repeats)
        suffix_array, repeats = arrays.merge_scan(arrays.joined(buffered))
        yield _build_shard_row(shard, arrays.pack(suffix_array), repeats)

    return entries_df.groupBy("shard").applyInArrow(sort_shard, _SHARD_SCHEMA)


def _scan(run: DataFrame, levels: list[DataFrame], arrays: SuffixArrays) -> DataFrame:
    """Return the `repeats` within a new run and those from merge-scanning it against `levels`."""

    def scan_shard(
        shard: int, new_entries: np.ndarray, *existing: np.ndarray
    ) -> pa.RecordBatch:
        return _build_shard_row(
            shard, repeats=arrays.merge_scan(new_entries, existing)[1]
        )

    repeat_dfs = (
        [run, _map_cogrouped_shards([run, *levels], "left", arrays, scan_shard)]
        if levels
        else [run]
    )
    return union_all(df.select("repeats") for df in repeat_dfs)


def _merge_runs(older: DataFrame, newer: DataFrame, arrays: SuffixArrays) -> DataFrame:
    """Merge two runs into one, dropping entries that contain only duplicate windows."""

    def merge_shard(shard: int, *shard_arrays: np.ndarray) -> pa.RecordBatch:
        return _build_shard_row(
            shard, arrays.pack(arrays.merge_scan(arrays.joined(shard_arrays))[0])
        )

    return _map_cogrouped_shards([older, newer], "full", arrays, merge_shard)


def _map_cogrouped_shards(
    runs: list[DataFrame],
    how: str,
    arrays: SuffixArrays,
    func: Callable[..., pa.RecordBatch],
) -> DataFrame:
    """Join runs on shard and call `func` with each shard id and its non-null suffix arrays."""

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, *packed in zip(*batch.columns):
                shard_arrays = (
                    arrays.unpack(blob.as_buffer()) for blob in packed if blob.is_valid
                )
                yield func(shard.as_py(), *shard_arrays)

    run_dfs = (
        run.selectExpr("shard", f"suffixes run_{n}").dropna()
        for n, run in enumerate(runs)
    )
    joined = reduce(lambda left, right: left.join(right, "shard", how), run_dfs)
    return joined.mapInArrow(process_shards, _SHARD_SCHEMA)


def _repeat_list_type() -> pa.DataType:
    return pa.list_(
        pa.struct(
            [
                (name, pa.from_numpy_dtype(REPEAT_DTYPE[name]))
                for name in REPEAT_DTYPE.names
            ]
        )
    )


def _build_shard_row(
    shard: int,
    suffixes: bytes | None = None,
    repeats: np.ndarray = np.empty(0, REPEAT_DTYPE),
) -> pa.RecordBatch:
    repeat_structs = pa.array(repeats, _repeat_list_type().value_type)
    repeat_list = pa.ListArray.from_arrays([0, len(repeat_structs)], repeat_structs)
    columns = [[shard], pa.array([suffixes], pa.binary()), repeat_list]
    return pa.record_batch(columns, ["shard", "suffixes", "repeats"])


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = buffers(batch["text"])
        spans = Spans.merged(batch["spans"], offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": spans.sizes(),
                "spans": spans.as_lists(),
                "kept": spans.cut_from(data),
            }
        )
