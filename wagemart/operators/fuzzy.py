"""Fuzzy join on edit distance without a cross join.

Each lookup string is split into d + 1 segments. After at most d edits, at least one segment is
unchanged and shifted by at most d positions (Li et al., Pass-Join, 2011). An equi-join on segments
therefore finds every match, and the edit distance is computed only for those candidate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.operators.measuring import prepare_lookup_table


def edit_distance_join(
    df: DataFrame,
    text_col: str,
    lookup_df: DataFrame,
    lookup_col: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct row pairs within `max_distance` edits, with their Levenshtein `distance`.

    The DataFrames must not share a column name. An edit inserts, deletes or replaces a code point.
    """
    num_segments = max_distance + 1
    start = f"(_length * _part) div {num_segments}"
    width = f"(_length * (_part + 1)) div {num_segments} - {start}"
    segment_indices = F.expr(f"explode(sequence(0, {max_distance}))")
    offsets = F.expr(f"explode(sequence(-{max_distance}, {max_distance}))")

    segments_df = (
        lookup_df.withColumn("_length", F.length(lookup_col))
        .withColumn("_part", segment_indices)
        .withColumn(
            "_piece", F.expr(f"substr(`{lookup_col}`, int({start}) + 1, int({width}))")
        )
    )
    probes_df = (
        df.withColumn("_growth", offsets)
        .withColumn("_shift", offsets)
        .where(f"abs(_shift) + abs(_growth - _shift) <= {max_distance}")
        .withColumn("_length", F.length(text_col) - F.col("_growth"))
        .withColumn("_part", segment_indices)
        .withColumn(
            "_piece",
            F.expr(f"substr(`{text_col}`, int({start}) + _shift + 1, int({width}))"),
        )
    )
    distance = F.levenshtein(text_col, lookup_col).alias("distance")
    return (
        probes_df.join(
            prepare_lookup_table(segments_df), ["_length", "_part", "_piece"]
        )
        .select(*df.columns, *lookup_df.columns, distance)
        .where(F.col("distance") <= max_distance)
        .distinct()
    )
