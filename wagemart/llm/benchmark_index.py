"""In-memory indexes that a task uses to search its texts for one block of benchmark items."""

from collections.abc import Iterator
from functools import reduce

import numpy as np

from wagemart.llm.arrays import Words, expand_runs, hash_pair, counts_to_offsets

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_WINDOW_BATCH_SIZE = 16384


class HammingIndex:
    """Exact Hamming radius search using multi-index hashing (Norouzi et al., 2012).

    Two fingerprints within the radius differ by at most `radius // 4` bits in one of their four
    16-bit blocks. Each block is therefore indexed under all values within that distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES).astype(np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, counts_to_offsets(counts).astype(np.int32), entries)
            )

    def within_radius(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return query and fingerprint indices of pairs within the radius. Pairs may repeat."""
        pairs = []
        for block, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.int64)
            bucket_starts = offsets[keys]
            hit_idx, position = expand_runs(offsets[keys + 1] - bucket_starts)
            query_idx = hits[hit_idx]
            entry_idx = entries[bucket_starts[hit_idx] + position]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            pairs.append(np.stack([query_idx[in_radius], entry_idx[in_radius]]))
        return tuple(np.hstack(pairs))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


class SlidingSimHash:
    """SimHash over sliding windows of up to `max_window_size` words, using per-bit prefix sums.

    Words longer than three bytes get double weight, as shorter ones are common to unrelated texts.
    Several sums are packed into each uint64; carries between lanes cancel out on subtraction.
    """

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray, max_window_size: int):
        self._lane = np.min_scalar_type(2 * max_window_size)
        weights = (1 + (lengths > 3)).astype(np.uint64)
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .astype(self._lane, copy=False)
            .reshape(-1, 64)
        )
        self._sums = np.zeros((len(hashes) + 1, 8 * self._lane.itemsize), np.uint64)
        np.cumsum(bits.view(np.uint64) * weights[:, None], axis=0, out=self._sums[1:])
        self._totals = counts_to_offsets(weights)

    def windows(self, size: int) -> np.ndarray:
        """Return the fingerprint of every full window of `size` words."""
        bit_sums = (self._sums[size:] - self._sums[:-size]).view(self._lane)
        thresholds = ((self._totals[size:] - self._totals[:-size]) >> 1).astype(
            self._lane
        )
        return np.packbits(bit_sums > thresholds[:, None]).view(np.uint64)


def compute_window_sizes(
    item_sizes: np.ndarray, min_overlap_ratio: float
) -> np.ndarray:
    """Return each item's window size: the minimum overlap length that counts as contamination.

    Sizes are rounded down by less than 25% to limit the number of distinct window sizes.
    """
    min_lengths = np.ceil(item_sizes * min_overlap_ratio)
    allowed_sizes = [0, 1]
    while allowed_sizes[-1] < min_lengths.max(initial=0):
        allowed_sizes.append(max(allowed_sizes[-1] + 1, allowed_sizes[-1] * 4 // 3))
    return np.array(allowed_sizes)[
        np.searchsorted(allowed_sizes, min_lengths, "right") - 1
    ]


class BenchmarkIndex:
    """Index of benchmark items: window fingerprints find candidates, and shingles verify them."""

    def __init__(
        self, items: Words, shingle_words: int, min_similarity: float, radius: int
    ):
        self._shingle_words = shingle_words
        self._min_similarity = min_similarity
        self._sizes = np.diff(items.bounds)
        hashes = items.hashes()
        lengths = items.ends - items.starts

        window_sizes = compute_window_sizes(self._sizes, min_similarity)
        self._longest = int(window_sizes.max(initial=1))
        simhash = SlidingSimHash(hashes, lengths, self._longest)
        self._by_size = {}
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            item, offset = expand_runs(
                np.where(window_sizes == size, self._sizes - size + 1, 0)
            )
            fingerprints = simhash.windows(size)[items.bounds[item] + offset]
            self._by_size[size] = HammingIndex(fingerprints, radius), item, offset

        all_items = np.arange(len(self._sizes))
        item, starts, keys = self._shingles(
            hashes, all_items, items.bounds[:-1], items.bounds[1:]
        )
        self._keys, unique_idx = np.unique(keys, return_index=True)
        item = item[unique_idx]
        starts = starts[unique_idx]
        byte_offsets = counts_to_offsets(lengths)
        self._weights = (
            byte_offsets[starts + self._shingle_size(item)] - byte_offsets[starts]
        )
        self._item_weights = np.bincount(item, self._weights, len(self._sizes))

    def search(self, words: Words) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield verified matches as arrays of row index, item index, similarity and word offset."""
        hashes = words.hashes()
        lengths = words.ends - words.starts
        for base in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            batch = slice(base, base + _WINDOW_BATCH_SIZE + self._longest - 1)
            simhash = SlidingSimHash(hashes[batch], lengths[batch], self._longest)
            for size, (index, item, offset) in self._by_size.items():
                windows, hits = index.within_radius(
                    simhash.windows(size)[:_WINDOW_BATCH_SIZE]
                )
                if len(windows):
                    rows = (
                        np.searchsorted(
                            words.bounds, base + windows + size // 2, "right"
                        )
                        - 1
                    )
                    candidates = np.stack(
                        [rows, item[hits], base + windows - offset[hits]]
                    )
                    yield from self._verify(
                        words, hashes, *np.unique(candidates, axis=1)
                    )

    def _verify(
        self,
        words: Words,
        hashes: np.ndarray,
        rows: np.ndarray,
        items: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        starts = np.maximum(offsets, words.bounds[rows])
        ends = np.minimum(offsets + self._sizes[items], words.bounds[rows + 1])
        candidate, _, keys = self._shingles(hashes, items, starts, ends)
        shingle = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        matched_pairs = (candidate * len(self._keys) + shingle)[
            self._keys[shingle] == keys
        ]
        candidate, shingle = np.divmod(np.unique(matched_pairs), len(self._keys))
        matched_weight = np.bincount(candidate, self._weights[shingle], len(items))
        similarity = matched_weight / self._item_weights[items]
        is_match = similarity >= self._min_similarity
        if is_match.any():
            yield rows[is_match], items[is_match], similarity[is_match], (
                starts - words.bounds[rows]
            )[is_match]

    def _shingle_size(self, items: np.ndarray) -> np.ndarray:
        return np.clip(self._sizes[items], 1, self._shingle_words)

    def _shingles(
        self,
        hashes: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the range index, word offset and item-specific hash of each range's shingles."""
        sizes = self._shingle_size(items)
        range_idx, position = expand_runs(np.maximum(ends - starts - sizes + 1, 0))
        shingle_starts = starts[range_idx] + position
        max_offset = sizes[range_idx] - 1
        word_hashes = (
            hashes[shingle_starts + np.minimum(i, max_offset)]
            for i in range(self._shingle_words)
        )
        return (
            range_idx,
            shingle_starts,
            hash_pair(reduce(hash_pair, word_hashes), items[range_idx]),
        )
