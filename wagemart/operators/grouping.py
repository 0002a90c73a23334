"""Subtotals for non-additive measures.

Medians cannot be re-aggregated, so every level must be computed from the base rows. Spark's
`rollup` and `cube` only support built-in aggregates; `expand_grouping_sets` applies the same row
expansion for use with the distributed median.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "(all)"
LEVEL = "level"

GroupingSets = Sequence[Sequence[str]]


def rollup(*columns: str) -> GroupingSets:
    """Return rollup grouping sets: level 0 is the grand total, level i uses the first i columns."""
    return [columns[:depth] for depth in range(len(columns) + 1)]


def cube(*columns: str) -> GroupingSets:
    """Return a grouping set for every subset of the columns, starting with the empty set."""
    return [
        subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    ]


def keys_with_level(
    keys: Sequence[str], grouping_sets: GroupingSets | None
) -> list[str]:
    """Return the grouping keys to use after `expand_grouping_sets`."""
    return [LEVEL, *keys] if grouping_sets else [*keys]


def expand_grouping_sets(
    df: DataFrame, grouping_sets: GroupingSets | None
) -> DataFrame:
    """Replicate each row once per grouping set, with '(all)' in the rolled-up columns.

    `level` is the grouping set's index, which distinguishes subtotals from a literal '(all)' value.
    If there are no grouping sets, `df` is returned unchanged.
    """
    if not grouping_sets:
        return df
    key_exprs = {}
    for column in dict.fromkeys(
        column for columns in grouping_sets for column in columns
    ):
        levels = ", ".join(
            str(level) for level, keys in enumerate(grouping_sets) if column in keys
        )
        key_exprs[column] = F.expr(
            f"if({LEVEL} IN ({levels}), string(`{column}`), '{ALL}')"
        )
    expanded_df = df.withColumn(
        LEVEL, F.expr(f"explode(sequence(0, {len(grouping_sets) - 1}))")
    )
    return expanded_df.withColumns(key_exprs)


def with_grand_total(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ensure the grand total (level 0) row exists, with n = 0 and null measures for empty input."""
    labels = [f"'{ALL}' AS `{key}`" for key in keys]
    default_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"0 AS {LEVEL}", *labels, "0L AS n"
    )
    measures = [column for column in df.columns if column not in (LEVEL, *keys)]
    return (
        df.unionByName(default_df, allowMissingColumns=True)
        .groupBy(LEVEL, *keys)
        .agg(*[F.expr(f"max(`{measure}`) AS `{measure}`") for measure in measures])
    )
