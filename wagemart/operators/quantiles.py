"""Exact order statistics for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task. This module instead
builds a log-scale histogram for large groups. Cumulative counts identify the bins that contain the
target positions and the number of rows preceding them. Only those bins are read again, and they
are subdivided while any is too large for a task. The input is scanned at most twice, and both
scans aggregate before shuffling, so even a heavily skewed value reduces to a single count.

Common options:

* `min_n` filters out smaller groups before the second scan.
* `weight` names a frequency weight column: the number of rows each row represents.
* `sets` adds subtotals and a `level` key; see `grouping.expand_grouping_sets`.
* `max_rows` is a known upper bound on the row count of any group. If small, binning is skipped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.operators.grouping import (
    GroupingSets,
    expand_grouping_sets,
    keys_with_level,
)
from wagemart.operators.joins import skew_aware_join
from wagemart.operators.measuring import Measured, checkpoint
from wagemart.settings import get_task_row_limit

# SQL expressions that bin `value` at increasing resolutions. Each grid subdivides the previous one.
# The first covers the double range in under 100,000 bins; the last is close to double precision.
GRIDS = tuple(
    f"floor(signum(double(value)) * log1p(abs(double(value))) * {2**bits})"
    for bits in (6, 18, 30, 42, 52)
)


def rank_distinct_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    predicate: str = "true",
    *,
    min_n: int = 0,
    weight: str | None = None,
    sets: GroupingSets | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Compute the exact rank of each distinct non-null value within its group.

    Returns `keys`, `value`, `weight` (weight of rows with that value), `below` (weight of rows with
    a smaller value) and `total` (weight of the group). Values must not be NaN.

    `predicate` selects the values to return. It is a SQL condition on `below`, `weight` and `total`
    that must also hold for any range of values containing a matching value.
    """
    row_limit = get_task_row_limit(df.sparkSession)
    predicate = f"total >= {int(min_n)} AND ({predicate})"
    group_cols = keys_with_level(keys, sets)
    values_df = df.selectExpr(
        *keys, f"{value_col} AS value", f"{weight or 1} AS weight"
    )
    values_df = values_df.where("value IS NOT NULL")
    if max_rows is not None and max_rows <= row_limit:
        return _compute_cumulative_weights(
            expand_grouping_sets(values_df, sets), group_cols, "value"
        ).where(predicate)

    for bin_expr in GRIDS:
        values_df = values_df.selectExpr("*", f"{bin_expr} AS _cell")
        if sets and bin_expr == GRIDS[0]:
            values_df, bins = _narrow_grouping_sets(values_df, keys, sets, predicate)
        else:
            ranges_df = values_df.selectExpr(
                "*", "1 AS _rows", "value AS _low", "value AS _high"
            )
            bins = _find_target_bins(ranges_df, group_cols, predicate)
            values_df = _filter_to_bins(values_df, bins, group_cols)
        if bins.metrics["largest"] <= row_limit:
            break
        grouped = values_df.groupBy(*group_cols, "_start", "total", "value")
        values_df = checkpoint(grouped.agg(F.expr("sum(weight) AS weight"))).frame
    return _compute_cumulative_weights(values_df, group_cols, "value").where(predicate)


def covers_position_sql(position: str) -> str:
    """Build a SQL predicate matching the ranked values at or adjacent to a 0-based position.

    An integer position matches one value; a fractional position matches the value on each side.
    """
    return f"({position}) > below - 1 AND ({position}) < below + weight"


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[float],
    *,
    min_n: int = 0,
    weight: str | None = None,
    sets: GroupingSets | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Compute exact percentiles, interpolated linearly at position (n - 1) * percent / 100.

    Returns `keys`, `percent`, `n` and `value` for each group that has a non-null value.
    """
    percents_sql = f"array({', '.join(f'{float(percent)!r}D' for percent in sorted(set(percents)))})"
    position = "(total - 1) * percent / 100"
    predicate = f"exists({percents_sql}, percent -> {covers_position_sql(position)})"
    group_cols = keys_with_level(keys, sets)
    ranked_df = rank_distinct_values(
        df,
        keys,
        value_col,
        predicate,
        min_n=min_n,
        weight=weight,
        sets=sets,
        max_rows=max_rows,
    )
    bounds_df = (
        ranked_df.selectExpr("*", f"explode({percents_sql}) AS percent")
        .where(covers_position_sql(position))
        .groupBy(*group_cols, "percent", "total")
        .agg(
            F.expr("double(min(value)) AS _low"), F.expr("double(max(value)) AS _high")
        )
    )
    interpolation_expr = f"_low + ({position}) % 1 * (_high - _low)"
    value_expr = (
        f"if(_low IN (_high, double('-inf')), _low, {interpolation_expr}) AS value"
    )
    return bounds_df.selectExpr(*group_cols, "percent", "total AS n", value_expr)


def compute_medians(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    *,
    min_n: int = 0,
    weight: str | None = None,
    sets: GroupingSets | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Compute the row count `n` and the exact median of each measure per group.

    `measures` maps output names to input columns, which must not contain nulls. Empty input
    produces an empty result, even if there are no keys.
    """
    group_cols = keys_with_level(keys, sets)
    min_count_filter = f"n >= {max(int(min_n), 1)}"
    if max_rows is not None and max_rows <= get_task_row_limit(df.sparkSession):
        agg_exprs = [f"sum({weight or 1}) AS n"] + [
            f"percentile({column}, 0.5D, {weight or 1}) AS {name}"
            for name, column in measures.items()
        ]
        return (
            expand_grouping_sets(df, sets)
            .groupBy(*group_cols)
            .agg(*map(F.expr, agg_exprs))
            .where(min_count_filter)
        )

    id_cols = [*keys, weight] if weight else [*keys]
    unpivoted_df = df.unpivot(id_cols, [*measures.values()], "_measure", "_amount")
    medians_df = compute_percentiles(
        unpivoted_df,
        [*keys, "_measure"],
        "_amount",
        [50],
        min_n=min_n,
        weight=weight,
        sets=sets,
    )
    agg_exprs = ["max(n) AS n"] + [
        f"max(value) FILTER (WHERE _measure = '{column}') AS {name}"
        for name, column in measures.items()
    ]
    return (
        medians_df.groupBy(*group_cols)
        .agg(*map(F.expr, agg_exprs))
        .where(min_count_filter)
    )


def _compute_cumulative_weights(
    df: DataFrame, keys: Sequence[str], order_col: str, *extra_aggs: str
) -> DataFrame:
    """Sum weights by `order_col` (a bin or value) and add the cumulative weight preceding each.

    Input already filtered to target bins carries the bin's `_start` offset and the group's `total`,
    so the running sum is computed per bin.
    """
    has_offsets = "_start" in df.columns
    partition_cols = [*keys, "_start", "total"] if has_offsets else [*keys]
    weights_df = df.groupBy(*partition_cols, order_col).agg(
        *map(F.expr, ["sum(weight) AS weight", *extra_aggs])
    )
    partition_clause = (
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else ""
    )
    window_prefix = f"sum(weight) OVER ({partition_clause} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING"
    preceding_weight = f"coalesce({window_prefix} AND 1 PRECEDING), 0)"
    if has_offsets:
        return weights_df.selectExpr(
            "* EXCEPT (_start)", f"_start + {preceding_weight} AS below"
        )
    total_weight = f"{window_prefix} AND UNBOUNDED FOLLOWING) AS total"
    return weights_df.selectExpr("*", total_weight, f"{preceding_weight} AS below")


def _find_target_bins(
    ranges_df: DataFrame, keys: Sequence[str], predicate: str
) -> Measured:
    """Return the bins matching `predicate`, with the maximum rows to sort in any bin as `largest`.

    Each row of `ranges_df` summarizes `_rows` rows of one bin, with values from `_low` to `_high`.
    """
    agg_exprs = ("sum(_rows) AS _rows", "min(_low) AS _low", "max(_high) AS _high")
    bins_df = _compute_cumulative_weights(ranges_df, keys, "_cell", *agg_exprs).where(
        predicate
    )
    return checkpoint(bins_df, largest="coalesce(max(if(_low < _high, _rows, 1)), 0)")


def _filter_to_bins(
    values_df: DataFrame, bins: Measured, keys: Sequence[str]
) -> DataFrame:
    """Keep the values that fall in `bins`, adding the bin's `_start` and the group's `total`."""
    offsets = bins.select(*keys, "_cell", "below AS _start", "total")
    return skew_aware_join(values_df.drop("_start", "total"), offsets, [*keys, "_cell"])


def _narrow_grouping_sets(
    values_df: DataFrame, keys: Sequence[str], sets: GroupingSets, predicate: str
) -> tuple[DataFrame, Measured]:
    """Return the values in the target bins of all grouping sets, along with those bins.

    Counts are additive, unlike medians, so rows are counted once at the finest grain and only the
    counts are replicated to every set. A value is replicated only to the sets that target its bin,
    so a cube costs little more than its finest level.
    """
    group_cols = keys_with_level(keys, sets)
    key_aliases = {key: f"_own_{key}" for key in keys}
    agg_exprs = (
        "sum(weight) weight",
        "count(*) _rows",
        "min(value) _low",
        "max(value) _high",
    )
    histogram_df = checkpoint(
        values_df.groupBy(*keys, "_cell").agg(*map(F.expr, agg_exprs))
    ).frame
    expanded_df = expand_grouping_sets(
        histogram_df.withColumns(
            {alias: F.col(key) for key, alias in key_aliases.items()}
        ),
        sets,
    )

    bins = _find_target_bins(expanded_df, group_cols, predicate)
    join_keys = [*key_aliases.values(), "_cell"]
    filtered_df = _filter_to_bins(expanded_df, bins, group_cols)
    bin_mapping = checkpoint(
        filtered_df.select(*join_keys, *group_cols, "_start", "total")
    )
    required_bins = checkpoint(bin_mapping.frame.select(*join_keys).distinct())
    candidates_df = (
        skew_aware_join(
            values_df.withColumnsRenamed(key_aliases), required_bins, join_keys
        )
        .groupBy(*join_keys, "value")
        .agg(F.expr("sum(weight) AS weight"))
    )
    return skew_aware_join(candidates_df, bin_mapping, join_keys), bins
