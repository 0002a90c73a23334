"""NumPy utilities for tasks that process text in batches of a few megabytes."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Non-ASCII symbols: the UTF-8 lead byte of Latin-1 symbols, and the code point ranges of general,
# CJK and full-width punctuation.
_LATIN1_SYMBOL_LEAD_BYTE = 0xC2
_UNICODE_SYMBOL_RANGES = (
    (0x2000, 0x2BFF),
    (0x3000, 0x303F),
    (0xFE00, 0xFF0F),
    (0xFF1A, 0xFF20),
)
_LAST_IDEOGRAPH = 0x9FFF

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words as byte ranges of `data`. Text `i` begins at byte `offsets[i]` and word `bounds[i]`."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the source row index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and value offsets of an Arrow string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and offsets; the inverse of `buffers`."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - counts_to_offsets(counts)[run_idx]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over row slices of roughly `max_bytes` each. Longer texts are never split."""
    starts = find_run_starts(buffers(texts)[1][:-1] // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by `text` size to limit the memory used by per-byte working arrays."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"]):
            yield batch[row_slice]


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, without normalization."""
    data, offsets = buffers(texts)
    return _words(data, offsets, ~is_space(data), offsets)


def extract_normalized_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase alphanumeric words. Each ideograph or kana is a separate word."""
    data, offsets = buffers(pc.utf8_lower(texts))
    in_word = (
        (data >= 0x80)
        | ((data >= 0x61) & (data <= 0x7A))
        | ((data >= 0x30) & (data <= 0x39))
    )
    lead_idx = np.flatnonzero((data >= 0xE2) & (data <= 0xEF))
    code_points = (data[lead_idx] & 0x0F).astype(int) << 12 | (
        data[lead_idx + 1] & 0x3F
    ).astype(int) << 6
    code_points |= data[lead_idx + 2] & 0x3F
    in_word[
        np.flatnonzero(data == _LATIN1_SYMBOL_LEAD_BYTE)[:, None] + np.arange(2)
    ] = False
    for low, high in _UNICODE_SYMBOL_RANGES:
        in_word[
            lead_idx[(code_points >= low) & (code_points <= high)][:, None]
            + np.arange(3)
        ] = False
    lead_idx = lead_idx[code_points <= _LAST_IDEOGRAPH]
    return _words(
        data, offsets, in_word, np.concatenate([offsets, lead_idx, lead_idx + 3])
    )


def _words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, boundaries: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[boundaries] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_pair(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine a hash and a second value into an order-dependent hash."""
    return mix64(left * _GOLDEN_RATIO + np.asarray(right).astype(np.uint64, copy=False))


def hashes_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to buckets from 0 to `num_buckets - 1`, preserving sort order."""
    return (((hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)).view(
        np.int64
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    chunks = sliding_uint64(data)

    def read_chunk(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        return chunks[offset] << (8 * np.maximum(offset + 8 - end, 0)).astype(np.uint64)

    lengths = ends - starts
    hashes = hash_pair(mix64(read_chunk(starts, ends)), lengths)
    span_idx, chunk_idx = expand_runs((lengths - 1) >> 3)
    remaining_chunks = read_chunk(
        starts[span_idx] + 8 * (chunk_idx + 1), ends[span_idx]
    )
    np.add.at(hashes, span_idx, hash_pair(mix64(remaining_chunks), ~chunk_idx))
    return hashes
