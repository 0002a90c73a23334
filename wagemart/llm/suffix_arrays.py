"""Sparse suffix arrays that store text inline, so each shard can be scanned independently.

Each window of `match_bytes` samples one suffix starting in its first half, based only on content
(mod-sampling, Groot Koerkamp and Pibiri, 2024). Equal windows therefore sample suffixes with a long
common prefix, which are adjacent when sorted. About fifteen consecutive windows sample the same
suffix. Its entry stores the bytes they cover and their minimum (`nearest`) and maximum (`farthest`)
suffix offset, the distance from the start of a window to the start of the suffix.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from wagemart.llm.arrays import (
    buffers,
    sliding_uint64,
    expand_runs,
    hash_pair,
    mix64,
    find_run_starts,
    hashes_to_buckets,
)

REPEAT_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4")])

_SEED_BYTES = 7
_SEED_MULTIPLIER = np.uint64(0xD1342543DE82EF95)
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFF)


class SuffixArrays:
    """Builds, merges and scans sparse suffix arrays for matches of length `match_bytes`.

    Suffixes are hash-partitioned into `num_parts` by their leading bytes, and only those in
    partition `part` are sampled.
    """

    def __init__(self, match_bytes: int, part: int = 0, num_parts: int = 1):
        if not 10 <= match_bytes <= 500:
            raise ValueError("match_bytes must lie between 10 and 500")
        self._match = match_bytes
        self._part = part
        self._parts = num_parts
        self._reaches = (match_bytes - _SEED_BYTES + 1) // 2
        self._lead = self._reaches - 1
        self._prefix = match_bytes - self._lead
        self.entry = np.dtype(
            [
                ("bytes", "u1", (self._lead + match_bytes,)),
                ("nearest", "u1"),
                ("farthest", "u1"),
                ("position", "<i4"),
                ("doc_id", "<i8"),
            ]
        )

    def sample(self, doc_ids: np.ndarray, texts: pa.Array) -> np.ndarray:
        """Return unsorted entries that cover each window in this partition exactly once."""
        data, offsets = buffers(texts)
        if len(data) < self._match:
            return np.empty(0, self.entry)
        suffix_offsets = self._reach_of_windows(data)
        window_ends = np.maximum(offsets[1:] - self._match + 1, offsets[:-1])

        is_run_start = np.ones(len(suffix_offsets) + 1, bool)
        is_run_start[1:-1] = suffix_offsets[1:] + 1 != suffix_offsets[:-1]
        is_run_start[
            np.minimum(np.concatenate([offsets, window_ends]), len(suffix_offsets))
        ] = True
        bounds = np.flatnonzero(is_run_start)
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(bounds[:-1], offsets))
        )
        leading_bytes = sliding_uint64(data)[bounds[:-1] + suffix_offsets[bounds[:-1]]]
        in_partition = (
            hashes_to_buckets(mix64(leading_bytes), self._parts) == self._part
        )
        selected = np.flatnonzero(in_partition & (bounds[:-1] < window_ends[rows]))
        first_idx = bounds[selected]
        last_idx = bounds[selected + 1] - 1
        rows = rows[selected]

        entries = np.empty(len(first_idx), self.entry)
        entries["nearest"], entries["farthest"] = (
            suffix_offsets[last_idx],
            suffix_offsets[first_idx],
        )
        starts = first_idx + suffix_offsets[first_idx]
        entries["position"], entries["doc_id"] = starts - offsets[rows], doc_ids[rows]
        width = self._lead + self._match
        context = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, self._lead), width
        )[starts]
        entries["bytes"] = context * self._covered(entries)
        return entries

    def _reach_of_windows(self, data: np.ndarray) -> np.ndarray:
        """Return each window's suffix offset: the offset of its minimizer, modulo `_reaches`."""
        num_seeds = self._match - _SEED_BYTES + 1
        mod_table = (np.arange(num_seeds) % self._reaches).astype(np.uint8)
        suffix_offsets = np.empty(len(data) - self._match + 1, np.uint8)
        for base in range(0, len(suffix_offsets), _WINDOW_BATCH_SIZE):
            chunk = data[base : base + _WINDOW_BATCH_SIZE + self._match - 1]
            positions = np.arange(len(chunk) - _SEED_BYTES + 1, dtype=np.uint64)
            hashes = (
                sliding_uint64(chunk)[: len(positions)] << np.uint64(8)
            ) * _SEED_MULTIPLIER
            minimizers = hashes & ~_POSITION_MASK | positions
            width = 1
            while width < num_seeds:
                step = min(width, num_seeds - width)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                width = width + step
            offsets = (minimizers & _POSITION_MASK) - positions[: len(minimizers)]
            suffix_offsets[base : base + len(minimizers)] = mod_table.take(
                offsets.view(np.int64)
            )
        return suffix_offsets

    def _covered(self, entries: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes each entry's windows cover. Other bytes are stored as zero."""
        columns = np.arange(self._lead + self._match)
        offsets = np.arange(self._reaches)[:, None]
        start_mask = columns >= self._lead - offsets
        end_mask = columns < len(columns) - offsets
        return start_mask.take(entries["farthest"], 0) & end_mask.take(
            entries["nearest"], 0
        )

    def prefix_hashes(self, entries: np.ndarray) -> np.ndarray:
        """Hash the prefix of each suffix that is common to all of its windows."""
        return self._hashes(entries, self._prefix)

    def keyed(
        self, entries: np.ndarray, hot_prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries and their shard keys. Equal windows always get equal keys.

        To reduce skew, an entry whose prefix hash is in `hot_prefixes` is exploded into one entry
        per window, keyed by a hash of the full window.
        """
        keys = self.prefix_hashes(entries)
        is_hot = np.isin(keys, hot_prefixes)
        if not is_hot.any():
            return entries, keys
        skewed = entries.compress(is_hot)
        entry_idx, window_idx = expand_runs(
            skewed["farthest"].astype(int) - skewed["nearest"] + 1
        )
        suffix_offsets = skewed["nearest"][entry_idx] + window_idx
        windows = np.lib.stride_tricks.sliding_window_view(
            skewed["bytes"], self._match, axis=1
        )
        exploded = np.zeros(len(entry_idx), self.entry)
        exploded["bytes"][:, self._lead :] = windows[
            entry_idx, self._lead - suffix_offsets
        ]
        exploded["position"] = skewed["position"][entry_idx] - suffix_offsets
        exploded["doc_id"] = skewed["doc_id"][entry_idx]
        keys = np.concatenate([keys[~is_hot], self._hashes(exploded, self._match)])
        return self.joined([entries.compress(~is_hot), exploded]), keys

    def _hashes(self, entries: np.ndarray, length: int) -> np.ndarray:
        hashes = np.full(len(entries), length, np.uint64)
        for start in [
            *range(self._lead, self._lead + length - 8, 8),
            self._lead + length - 8,
        ]:
            hashes = hash_pair(
                hashes, entries["bytes"][:, start : start + 8].view("<u8")[:, 0]
            )
        return hashes

    def joined(self, arrays: Sequence[np.ndarray]) -> np.ndarray:
        byte_views = [array.view(np.uint8) for array in arrays]
        return np.concatenate([np.empty(0, np.uint8), *byte_views]).view(self.entry)

    def suffix_order(self, entries: np.ndarray) -> np.ndarray:
        """Return the indices that sort by suffix. Merge sort only has to merge presorted runs."""
        return np.argsort(
            _to_byte_strings(entries["bytes"][:, self._lead :]), kind="stable"
        )

    def merge_scan(
        self, new_entries: np.ndarray, levels: Sequence[np.ndarray] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match new entries against each other and against the existing sorted arrays.

        A window is a duplicate if it also occurs in a document with a smaller id. Returns the
        suffix array of the new entries, excluding those with only duplicate windows, and a
        `REPEAT_DTYPE` record for each entry with at least one duplicate window.
        """
        entries = self.joined([new_entries, *levels])
        order = self.suffix_order(entries)
        run_starts = find_run_starts(self.prefix_hashes(entries)[order])
        sizes = np.diff(run_starts, append=len(order))
        is_new = order < len(new_entries)
        is_candidate = np.repeat(
            (sizes > 1) & np.logical_or.reduceat(is_new, run_starts), sizes
        )

        is_redundant = np.zeros(len(order), bool)
        is_redundant[is_candidate], repeats = self.repeats(
            entries.take(order[is_candidate])
        )
        return entries.take(order[is_new & ~is_redundant]), repeats

    def repeats(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of entries with only duplicate windows, and the duplicate byte ranges.

        `entries` must be sorted by suffix. Windows starting `offset` bytes before two suffixes are
        equal if the suffixes share the rest of the window as a prefix and the preceding bytes,
        reversed, share a prefix of length `offset`.
        """
        suffixes = entries["bytes"][:, self._lead :]
        preceding = entries["bytes"][:, self._lead - 1 :: -1]
        back_keys = np.hstack([suffixes[:, : self._prefix], preceding])
        back_order = np.argsort(_to_byte_strings(back_keys), kind="stable")
        lcp = _compute_lcp_array(suffixes)
        back_lcp = _compute_lcp_array(back_keys[back_order])
        back_rank = np.argsort(back_order, kind="stable")
        doc_ids, nearest, farthest = (
            entries[c].copy() for c in ("doc_id", "nearest", "farthest")
        )

        is_duplicate = np.zeros((self._reaches, len(entries)), bool)
        for offset in range(self._reaches):
            rows = np.flatnonzero((nearest <= offset) & (offset <= farthest))
            group_ids = np.cumsum(lcp < self._match - offset)[rows]
            keys = (
                group_ids << 32
                | np.cumsum(back_lcp < self._prefix + offset)[back_rank[rows]]
            )
            order = np.argsort(keys, kind="stable")
            rows = rows[order]
            run_starts = find_run_starts(keys[order])
            min_doc_ids = np.minimum.reduceat(doc_ids[rows], run_starts)
            sizes = np.diff(run_starts, append=len(rows))
            is_duplicate[offset, rows] = doc_ids[rows] > np.repeat(min_doc_ids, sizes)

        # An entry's windows all overlap, so its first and last duplicate windows cover the rest.
        counts = is_duplicate.sum(axis=0)
        matched = np.flatnonzero(counts)
        repeats = np.empty(len(matched), REPEAT_DTYPE)
        repeats["doc_id"], position = doc_ids[matched], entries["position"][matched]
        repeats["start"] = (
            position - self._lead + is_duplicate[::-1, matched].argmax(axis=0)
        )
        repeats["end"] = (
            position - is_duplicate[:, matched].argmax(axis=0) + self._match
        )
        return counts > farthest - nearest, repeats

    def pack(self, entries: np.ndarray) -> bytes:
        """Serialise and compress entries: byte-transposed numeric fields, followed by the text."""
        payload = np.concatenate(
            [self._numbers(entries).T, entries["bytes"]], axis=None
        )
        compressed = pa.Codec("zstd", 1).compress(payload, asbytes=True)
        return len(entries).to_bytes(8, "little") + compressed

    def unpack(self, packed: bytes | pa.Buffer) -> np.ndarray:
        entries = np.empty(int.from_bytes(packed[:8], "little"), self.entry)
        payload = np.frombuffer(
            pa.Codec("zstd").decompress(packed[8:], entries.nbytes), np.uint8
        )
        numeric_bytes = self._numbers(entries)
        numeric_bytes[:] = (
            payload[: numeric_bytes.size].reshape(numeric_bytes.T.shape).T
        )
        entries["bytes"] = payload[numeric_bytes.size :].reshape(entries["bytes"].shape)
        return entries

    def _numbers(self, entries: np.ndarray) -> np.ndarray:
        """Return a byte view of each entry's numeric fields."""
        rows = entries.view(np.uint8).reshape(-1, self.entry.itemsize)
        return rows[:, self._lead + self._match :]


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _compute_lcp_array(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)
