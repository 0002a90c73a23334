"""Ranking helpers for aggregated data, such as one row per country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_descending(measure: str, *partition_cols: str) -> Column:
    """Rank by descending `measure`, starting at 1. Ties share a rank and leave a gap."""
    return (
        F.rank()
        .over(Window.partitionBy(*partition_cols).orderBy(F.desc(measure)))
        .cast("bigint")
    )


def top_k(df: DataFrame, measure: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the top `k` rows by descending `measure`, then ascending `tiebreak_col`."""
    return df.orderBy(F.desc(measure), tiebreak_col).limit(k)
