"""Aggregation shared by all reports: filter the facts, group them and compute exact medians.

Pay is non-additive and long-tailed, so it is always summarized by its median.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.facts import ADJUSTED_CENTS, USD_CENTS, Facts, Slice
from wagemart.functions.money import whole_dollars
from wagemart.operators.grouping import GroupingSets, keys_with_level
from wagemart.operators.quantiles import compute_medians

ADJUSTED = {"median_adj": ADJUSTED_CENTS}
NOMINAL_AND_ADJUSTED = {"median_usd": USD_CENTS, **ADJUSTED}


def slice_rows(df: DataFrame, where: Slice, without: Slice | None = None) -> DataFrame:
    """Return the rows that match every attribute filter in `where` and none in `without`."""

    def is_in(attribute: str, values: str | Sequence[str]) -> Column:
        return F.col(attribute).isin([values] if isinstance(values, str) else [*values])

    for attribute, values in where.items():
        df = df.where(is_in(attribute, values))
    for attribute, values in (without or {}).items():
        df = df.where(F.isnull(attribute) | ~is_in(attribute, values))
    return df


def compute_medians_in_dollars(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str] = ADJUSTED,
    *,
    min_n: int = 0,
    weight: str | None = None,
    sets: GroupingSets | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Compute the medians of amounts in cents and convert them to unrounded dollars.

    Returns `keys`, the count `n` and one column per measure, for groups with `n >= min_n`.
    """
    medians = compute_medians(
        df, keys, measures, min_n=min_n, weight=weight, sets=sets, max_rows=max_rows
    )
    dollar_exprs = [f"{name} / 100 AS {name}" for name in measures]
    return medians.selectExpr(*keys_with_level(keys, sets), "n", *dollar_exprs)


def median_pay(
    facts: Facts,
    by: Sequence[str],
    measures: Mapping[str, str] = ADJUSTED,
    *,
    where: Slice | None = None,
    without: Slice | None = None,
    sets: GroupingSets | None = None,
    min_n: int = 0,
) -> DataFrame:
    """Compute unrounded median pay and the count `n` per group, over facts with adjusted pay.

    Before aggregation, `where` includes and `without` excludes facts by attribute value. If `sets`
    is given, the result has one row per group in each grouping set, plus a `level` column; see
    `grouping.expand_grouping_sets`.

    A stored warehouse is filtered and grouped by its integer surrogate keys, and names are looked
    up only after aggregation.
    """
    where = facts.keyed(where or {})
    without = facts.keyed(without or {})
    key_map = facts.keys_for(by)
    keys, *key_sets = (
        [key_map.get(col, col) for col in cols] for cols in (by, *(sets or ()))
    )
    df = facts.adjusted(*dict.fromkeys([*keys, *where, *without]), *measures.values())
    df = slice_rows(df, where, without)
    # Languages and cubes fan out each fact so much that the grid-based median algorithm is just as
    # fast, even on small inputs.
    has_high_fan_out = "language_name" in by or len(key_sets) > len(by) + 1
    max_rows = None if has_high_fan_out else facts.max_rows
    medians = compute_medians_in_dollars(
        df, keys, measures, min_n=min_n, sets=key_sets, max_rows=max_rows
    )
    return reduce(facts.named, key_map, medians).select(
        *keys_with_level(by, sets), "n", *measures
    )


def round_to_dollars(df: DataFrame) -> DataFrame:
    """Round median columns to whole dollars for display. Rank before rounding and sort after."""
    median_cols = [name for name in df.columns if name.startswith("median_")]
    return df.withColumns({name: whole_dollars(name) for name in median_cols})
