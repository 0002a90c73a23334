"""Group near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

A fingerprint is embedded as the bit counts of its 32 two-bit segments. Flipping a bit changes one
count by one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance.
A grid-based range join finds candidates within the radius, which are then verified exactly.

Segments are narrow because wider segments' counts concentrate around the mean: two unrelated
fingerprints have the same eight byte counts once in 500,000 pairs, but share a cell once in 10^10.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.llm.components import connected_components
from wagemart.llm.documents import (
    join_on_doc_id,
    let,
    lower_ascii,
    deduplicate_by_id,
    select_texts,
    split_words,
)
from wagemart.llm.skew import SaltedGroups
from wagemart.llm.staging import stage_table

MAX_DISTANCE = 4

_LOW_BITS = 0x5555555555555555
_AXIS_GROUPS = 8
_HASH_BATCH_SIZE = 32768


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_cell_size: int = 32,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a 64-bit long) and `component_id` (the group's smallest id).

    Fingerprints are linked if they differ in at most `max_distance` bits. Identical fingerprints
    collapse to one point, so exact duplicates generate no pairs. Grid cells with more than
    `max_cell_size` points use exact lookups instead of pairwise comparison, with the same result.
    Texts without words, including nulls, have fingerprint 0 and form one group. Null and duplicate
    ids are handled as in `deduplicate_by_id`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    fingerprints = stage_table(
        compute_fingerprints(deduplicate_by_id(docs), shingle_words), "fingerprints"
    )
    return group_fingerprints(fingerprints, max_distance, max_cell_size)


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the input row with the smallest id in each group from `find_near_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicate_groups(docs, **options).where(
        "doc_id != component_id"
    )
    return join_on_doc_id(docs, duplicates.select("doc_id"), "left_anti")


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return `doc_id` and `fingerprint`, the strict bitwise majority of the XXH64 shingle hashes.

    ASCII letters are lowercased. A text shorter than `shingle_words` is treated as one shingle.
    """

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.xxhash64(
                F.concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _majority_bits(batch["hashes"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": bits})

    hashes = let(split_words(lower_ascii(F.col("text"))), hash_shingles).alias("hashes")
    return (
        select_texts(docs)
        .select("doc_id", hashes)
        .mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    hashes = hash_lists.values.to_numpy()
    offsets = hash_lists.offsets.to_numpy()
    bit_counts = np.zeros((len(hash_lists), 64), np.int64)
    for row, (row_start, row_end) in enumerate(
        zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ):
        for start in range(row_start, row_end, _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : min(start + _HASH_BATCH_SIZE, row_end)].view(np.uint8)
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Add `component_id` to a materialized table of `doc_id` and `fingerprint`.

    No table is broadcast: all grow with the corpus and are far larger in memory than on disk.
    """
    by_fingerprint = SaltedGroups(fingerprints, ["fingerprint"])
    points = stage_table(by_fingerprint.summarise(point=F.min("doc_id")), "points")
    cells = stage_table(
        _find_shared_cells(points.select("point", "fingerprint"), max_distance), "cells"
    )

    sparse_cells = cells.where(F.col("population") <= max_cell_size)
    dense_points = (
        cells.where(F.col("population") > max_cell_size)
        .select("point", "fingerprint")
        .distinct()
    )
    edges = _range_join(sparse_cells, max_distance).union(
        _meet_in_the_middle_join(dense_points, max_distance)
    )

    components = connected_components(edges).withColumnRenamed("node", "point")
    grouped = by_fingerprint.join_back(
        points.join(components.hint("merge"), "point", "left")
    )
    component_id = F.coalesce("component_id", "point").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component_id)


def segment_counts(bits: Column) -> Column:
    """Embed a fingerprint by encoding each two-bit segment's bit count in unary (00, 01 or 11)."""
    low = bits.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(bits, 1).bitwiseAND(_LOW_BITS)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance, which equals the Manhattan distance for unary-encoded counts."""
    return F.bit_count(left.bitwiseXOR(right))


def _find_shared_cells(points: DataFrame, radius: int) -> DataFrame:
    """Return a row for each point and `cell` it shares with others, with the cell's `population`.

    A single 32-dimensional grid would require probing thousands of neighbouring cells. Points
    within the radius differ along at most `radius` axes, so one grid is built per combination of
    `radius` axis groups. Its cells span those groups and are one unit wide along all other axes.
    """
    width = 64 // _AXIS_GROUPS
    group_masks = [((1 << width) - 1) << shift for shift in range(0, 64, width)]
    grid_masks = _long_array(
        [~sum(spanned) for spanned in combinations(group_masks, radius)]
    )
    exploded = points.select("*", F.explode(grid_masks).alias("axes"))
    cell = F.xxhash64(
        "axes", segment_counts(F.col("fingerprint")).bitwiseAND(F.col("axes"))
    )
    cells = SaltedGroups(
        exploded.select(*points.columns, cell.alias("cell")), ["cell"], "point"
    )
    return cells.join_back(
        cells.summarise(population=F.count("*")).where("population > 1")
    )


def _range_join(cells: DataFrame, radius: int) -> DataFrame:
    """Self-join on `cell`, filtering pairs by the Manhattan bound and then the Hamming distance."""
    others = cells.selectExpr(
        "cell", "point AS other", "fingerprint AS other_fingerprint"
    )
    pair = F.col("fingerprint"), F.col("other_fingerprint")
    in_range = hamming_distance(*map(segment_counts, pair)) <= radius
    is_match = (
        (F.col("point") > F.col("other"))
        & in_range
        & (hamming_distance(*pair) <= radius)
    )
    return (
        cells.join(others.hint("merge"), "cell")
        .where(is_match)
        .select("point", "other")
    )


def _meet_in_the_middle_join(points: DataFrame, radius: int) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within the radius.

    Two points match if some bit pattern is within floor(radius / 2) of one and ceil(radius / 2) of
    the other. All points that generate a pattern link to the smallest point within the floor bound.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range((radius + 1) // 2 + 1)
        for bits in combinations(range(64), count)
    ]
    probes = points.select(
        "*", F.explode(_long_array(flip_masks)).alias("flip")
    ).selectExpr(
        "point",
        "fingerprint ^ flip AS pattern",
        f"bit_count(flip) <= {radius // 2} AS nearer",
    )
    by_pattern = SaltedGroups(probes, ["pattern"], "point")
    summary = by_pattern.summarise(
        other=F.expr("min(point) FILTER (WHERE nearer)"), n=F.count("*")
    )
    shared_patterns = summary.where("n > 1 AND other IS NOT NULL")
    return by_pattern.join_back(shared_patterns).select("point", "other")


def _long_array(bit_patterns: list[int]) -> Column:
    signed = ((pattern + 2**63) % 2**64 - 2**63 for pattern in bit_patterns)
    return F.expr(f"array({', '.join(f'{value}L' for value in signed)})")
