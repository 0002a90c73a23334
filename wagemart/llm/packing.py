"""Pack tokenised documents into fixed-length training sequences with little padding.

Documents are hashed into groups of a few megabytes, and each group is tokenised and packed
independently with first-fit decreasing bin packing. Texts are shuffled once.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.llm.arrays import counts_to_offsets
from wagemart.llm.documents import deduplicate_by_id, select_texts, total_bytes
from wagemart.llm.skew import get_shuffle_partitions
from wagemart.llm.tokenizer import ID_TYPE, SharedTokenizer

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)
# Per-document overhead used when sizing groups, so that empty documents cannot overload a group.
_BYTES_PER_DOCUMENT = 64


class Piece(NamedTuple):
    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.001,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Append `end_id` to each document, split it into pieces and assign each piece to a sequence.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`
    tokens, `sequence_id`, `offset` in that sequence, and `token_ids` as little-endian 32-bit
    integers. Sequence ids are unique but not consecutive. A null or empty text yields only
    `end_id`. Length ties are broken by id, so the result depends on `seed` but not on row order.
    Null and duplicate ids are handled as in `deduplicate_by_id`. See `plan_sequences` for
    `max_padding`.
    """
    docs = select_texts(deduplicate_by_id(docs))
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    n_groups = max(1, math.ceil(total_bytes(docs, _BYTES_PER_DOCUMENT) / group_bytes))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        token_ids, token_counts = tokenizer.encode(group["text"].combine_chunks())
        token_ids, token_counts = (
            np.insert(token_ids, np.cumsum(token_counts), end_id),
            token_counts + 1,
        )
        sequences = plan_sequences(token_counts.tolist(), capacity, max_padding)

        doc_index, start, length = np.array(
            [piece for pieces in sequences for piece in pieces]
        ).T
        piece_counts = np.array([len(pieces) for pieces in sequences])
        sequence_index = np.repeat(np.arange(len(sequences)), piece_counts)
        offsets = counts_to_offsets(length)[:-1]
        token_starts = counts_to_offsets(token_counts)[doc_index] + start
        return pa.table(
            {
                "doc_id": group["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "doc_tokens": token_counts[doc_index],
                "sequence_id": sequence_index * n_groups + group["group"][0].as_py(),
                "offset": offsets
                - offsets[counts_to_offsets(piece_counts)[sequence_index]],
                "token_ids": [
                    token_ids[pos : pos + size].tobytes()
                    for pos, size in zip(token_starts, length)
                ],
            }
        )

    group_id = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(n_groups)).cast("int")
    # Assign groups round-robin; with so few per partition, hash partitioning would cause skew.
    n_partitions = min(n_groups, get_shuffle_partitions(docs.sparkSession))
    partitioned = docs.withColumn("group", group_id).repartitionById(
        n_partitions, "group"
    )
    return partitioned.groupBy("group").applyInArrow(pack_group, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `pieces` and padded `token_ids`.

    Sequences are padded to `capacity` unless their length is a power of two.
    """
    piece = F.struct("offset", "doc_id", "start", "length", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda x: x.dropFields("token_ids")).alias("pieces"),
        F.rpad(
            token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding
        ).alias("token_ids"),
    )


def plan_sequences(
    lengths: list[int], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Bin-pack documents of the given lengths and return the pieces of each sequence.

    Long documents fill whole sequences first. The remainder of each document is placed without
    splitting, using first-fit decreasing. If the padding fraction still exceeds `max_padding`, the
    least full sequences are split to fill the free space in the others.
    """
    full_pieces, remainders = [], []
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, capacity):
            piece = Piece(doc_index, start, min(capacity, length - start))
            (full_pieces if piece.length == capacity else remainders).append(piece)

    tree = TournamentTree(len(remainders), capacity)
    bins: list[list[Piece]] = [[] for _ in remainders]
    for piece in sorted(remainders, key=lambda piece: -piece.length):
        bins[tree.place(piece.length)].append(piece)

    min_sequences = sum(lengths) / capacity
    max_sequences = max(
        math.ceil(min_sequences),
        math.floor(min_sequences / max(1 - max_padding, 1 / capacity)),
    )
    used_bins = [pieces for pieces in bins if pieces]
    return [[piece] for piece in full_pieces] + _compact_bins(
        used_bins, max_sequences - len(full_pieces), capacity
    )


class TournamentTree:
    """Tracks free space per bin. Each internal node stores the maximum in its subtree."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Allocate `size` in the first bin with enough free space and return that bin's index."""
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bin_index = node - self._leaves
        free_space[node] -= size
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return bin_index


def _compact_bins(
    bins: list[list[Piece]], max_bins: int, capacity: int
) -> list[list[Piece]]:
    """Keep the `max_bins` fullest bins and redistribute the rest into them, largest gap first."""

    def get_free_space(pieces: list[Piece]) -> int:
        return capacity - sum(piece.length for piece in pieces)

    bins = sorted(bins, key=get_free_space)
    overflow = [piece for pieces in bins[max_bins:] for piece in pieces]
    for pieces in reversed(bins[:max_bins]):
        free_space = get_free_space(pieces)
        while overflow and free_space:
            doc_index, start, length = overflow.pop()
            n_placed = min(length, free_space)
            pieces.append(Piece(doc_index, start, n_placed))
            if n_placed < length:
                overflow.append(Piece(doc_index, start + n_placed, length - n_placed))
            free_space -= n_placed
    return bins[:max_bins]
