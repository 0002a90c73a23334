"""Compute a few exact percentiles of a whole column as scalars for use in filters.

This is the grid method of `quantiles` for a single group, whose histogram is small enough to
collect: under 100,000 bins initially, then at most 4,096 per refined bin. The target bins become
range filters, so every pass after the first discards nearly all rows at the scan.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.operators.quantiles import GRIDS


class Cutoffs(NamedTuple):
    """The value count `n` and a percent-to-value mapping `at`, which is empty if `n` is 0."""

    n: int
    at: dict[float, float]


class _Bin(NamedTuple):
    """A histogram bin's minimum and maximum, and the `positions` of its rows in sorted order."""

    low: float
    high: float
    positions: range


def compute_exact_cutoffs(
    df: DataFrame,
    value_sql: str,
    percents: Sequence[float],
    *,
    weight: str | None = None,
) -> Cutoffs:
    """Compute percentiles with linear interpolation, ignoring nulls and NaNs.

    `weight` names a frequency weight column: the number of rows that each row represents.
    """
    values_df = df.selectExpr(
        f"double({value_sql}) AS value", f"{weight or 1} AS weight"
    )
    bins = _split_bins(values_df, [_Bin(-math.inf, math.inf, range(0))], GRIDS[0])
    if not bins:
        return Cutoffs(0, {})

    n = bins[-1].positions.stop
    positions = {percent: (n - 1) * percent / 100 for percent in percents}
    ranks = {
        round_fn(pos)
        for pos in positions.values()
        for round_fn in (math.floor, math.ceil)
    }
    for grid in (*GRIDS[1:], "value"):
        bins = [b for b in bins if any(rank in b.positions for rank in ranks)]
        unresolved = [b for b in bins if b.low < b.high]
        if not unresolved:
            break
        bins = [b for b in bins if b not in unresolved] + _split_bins(
            values_df, unresolved, grid
        )

    value_by_rank = {rank: b.low for b in bins for rank in ranks if rank in b.positions}
    return Cutoffs(
        n, {pct: _interpolate(value_by_rank, pos) for pct, pos in positions.items()}
    )


def _split_bins(df: DataFrame, bins: Sequence[_Bin], grid: str) -> list[_Bin]:
    """Split `bins` on a finer grid in a single scan and return the non-empty sub-bins."""
    predicate = " OR ".join(
        f"value BETWEEN double('{b.low}') AND double('{b.high}')" for b in bins
    )
    aggregates = map(F.expr, ("min(value)", "max(value)", "sum(weight)"))
    histogram = (
        df.where(predicate)
        .groupBy(F.expr(f"{grid} AS cell"))
        .agg(*aggregates)
        .collect()
    )

    sub_bins = []
    for parent_bin in bins:
        start = parent_bin.positions.start
        for _, low, high, weight in sorted(histogram):
            if parent_bin.low <= low <= parent_bin.high:
                sub_bins.append(_Bin(low, high, range(start, start + weight)))
                start += weight
    return sub_bins


def _interpolate(value_by_rank: dict[int, float], position: float) -> float:
    low = value_by_rank[math.floor(position)]
    high = value_by_rank[math.ceil(position)]
    return low if low in (high, -math.inf) else low + position % 1 * (high - low)
