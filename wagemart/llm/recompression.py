"""Recompression (Jeż, 2015): parse words so that identical passages share interior symbols.

Each round replaces runs of the same symbol, then left-right symbol pairs, with new symbols.
A symbol's name and side are hashes of its content, so they are consistent across tasks without a
shared dictionary. Each symbol also records its context: the range of words that determines it.
The same context always produces the same symbol, regardless of the surrounding text.
"""

from typing import NamedTuple

import numpy as np

from wagemart.llm.arrays import hash_pair, find_run_starts

ROUNDS = 6

# A symbol spanning this many words is rare enough to indicate a true duplicate.
_MIN_DISTINCTIVE_WORDS = 6
_OUT_OF_BOUNDS = 1 << 30


class Symbols(NamedTuple):
    """Symbol arrays. Symbol `i` spans `lengths[i]` words and has the context `[lo[i], hi[i])`."""

    names: np.ndarray
    lengths: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))

    def with_neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Return `lo` and `hi` extended to include the context of both adjacent symbols."""
        return np.insert(self.lo[:-1], 0, -_OUT_OF_BOUNDS), np.append(
            self.hi[1:], np.int32(_OUT_OF_BOUNDS)
        )


def compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Collapse each run of equal symbols. Return the result and the indices of new symbols."""
    run_starts = find_run_starts(symbols.names)
    counts = np.diff(run_starts, append=len(symbols.names))
    names = symbols.names[run_starts]
    new_idx = np.flatnonzero(counts > 1)
    names[new_idx] = hash_pair(~names[new_idx], counts[new_idx])
    lo, hi = symbols.with_neighbours()
    lengths = symbols.lengths[run_starts] * counts
    return Symbols(names, lengths, lo[run_starts], hi[run_starts + counts - 1]), new_idx


def compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    """Merge each adjacent left-right pair into one symbol. Return values match `compress_runs`."""
    is_left = (symbols.names >> np.uint64(round_number)) & np.uint64(1) == 1
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    lo, hi = symbols.with_neighbours()
    lo = np.where(is_left, symbols.lo, lo)
    hi = np.where(is_left, hi, symbols.hi)
    keep_idx = np.flatnonzero(~np.roll(is_pair_start, 1))
    paired = symbols._replace(lo=lo, hi=hi).take(keep_idx)
    new_idx = np.flatnonzero(is_pair_start[keep_idx])
    paired.names[new_idx] = hash_pair(
        paired.names[new_idx], symbols.names[keep_idx[new_idx] + 1]
    )
    paired.lengths[new_idx] += symbols.lengths[keep_idx[new_idx] + 1]
    return paired, new_idx


def select_window_symbols(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """For the window starting at each word, select the top-ranked symbol whose context it contains.

    Identical windows get the same symbol. Longer symbols rank higher, with ties going to the
    smaller context, since more consecutive windows can then share the symbol.
    """
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(
        word_hashes, np.ones(len(word_hashes), np.int64), positions, positions + 1
    )
    maxima = _RangeMaxima(len(word_hashes), window)

    def add_candidates(candidates: Symbols) -> None:
        candidates = candidates.take(
            np.flatnonzero(
                (candidates.lo >= 0) & (candidates.hi <= candidates.lo + window)
            )
        )
        context_score = 63 - np.minimum(candidates.hi - candidates.lo, 63)
        score = (
            np.minimum(candidates.lengths, _MIN_DISTINCTIVE_WORDS) << 6 | context_score
        ).astype(np.uint64)
        rank_keys = score << np.uint64(55) | candidates.names >> np.uint64(9)
        maxima.raise_to(
            rank_keys, np.maximum(candidates.hi - window, 0), candidates.lo + 1
        )

    add_candidates(symbols)
    for round_number in range(ROUNDS if len(word_hashes) else 0):
        symbols, new_idx = compress_runs(symbols)
        add_candidates(symbols.take(new_idx))
        symbols, new_idx = compress_pairs(symbols, round_number)
        add_candidates(symbols.take(new_idx))
    return maxima.values()


class _RangeMaxima:
    """Sparse table for range-maximum updates. Each range is stored as two power-of-two blocks."""

    def __init__(self, size: int, max_length: int):
        self._table = np.zeros((max_length.bit_length(), size), np.uint64)
        self._level_of = np.array(
            [length.bit_length() - 1 for length in range(max_length + 1)]
        )

    def raise_to(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        levels = self._level_of[ends - starts]
        for block_starts in (starts, ends - (1 << levels)):
            np.maximum.at(
                self._table.ravel(),
                levels * self._table.shape[1] + block_starts,
                values,
            )

    def values(self) -> np.ndarray:
        for level in range(len(self._table) - 1, 0, -1):
            parents = self._table[level]
            children = self._table[level - 1]
            half = 1 << (level - 1)
            np.maximum(children, parents, out=children)
            np.maximum(children[half:], parents[:-half], out=children[half:])
        return self._table[0]
