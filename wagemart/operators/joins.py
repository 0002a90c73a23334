"""Null-safe and skew-aware alternatives to `DataFrame.join(other, names)`."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.operators.measuring import Measured, checkpoint
from wagemart.settings import get_task_row_limit

# Any key beyond this limit accounts for less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared columns `keys` using null-safe equality."""
    renamed = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{left}` <=> `{right}`" for left, right in renamed.items()
    )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(renamed), F.expr(condition), how
    )
    return joined_df.drop(*renamed.values())


def salted_join(
    df: DataFrame, lookup: Measured, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, handling join key skew in `df`.

    The lookup's `count_col` holds the number of rows in `df` per key. If the lookup is too large to
    broadcast, each key that exceeds the task row limit is spread over as many salts as it needs,
    and only those keys' lookup rows are replicated. The join is null-safe.
    """
    if lookup.is_small:
        joined_df = null_safe_join(df, lookup.join_side, keys, "left")
    else:
        key_counts_df = lookup.frame.select(*keys, F.col(count_col).alias("count"))
        joined_df = _join_on_salted_keys(df, lookup.frame, keys, key_counts_df, "left")
    return joined_df.selectExpr(*keys, f"* EXCEPT ({', '.join(keys)})")


def skew_aware_join(
    df: DataFrame,
    lookup: Measured,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join like `salted_join`, but without precomputed key counts.

    If the lookup is too large to broadcast, key counts are first computed from `df`, or from the
    cheaper DataFrame `counted` if provided.
    """
    if lookup.is_small:
        return null_safe_join(df, lookup.join_side, keys, how)
    key_counts_df = (df if counted is None else counted).groupBy(*keys).count()
    return _join_on_salted_keys(df, lookup.frame, keys, key_counts_df, how)


def _join_on_salted_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    key_counts_df: DataFrame,
    how: str,
) -> DataFrame:
    # Identify hot keys by hash and keep only the most frequent ones to bound the broadcast size.
    key_hash = F.xxhash64(*[F.col(key).cast("string") for key in keys])
    num_salts = F.ceil(F.col("count") / get_task_row_limit(df.sparkSession))
    hot_keys_df = (
        key_counts_df.where(num_salts > 1)
        .groupBy(key_hash.alias("_hot"))
        .agg(F.max(num_salts).alias("_salts"))
    )
    top_keys_df = checkpoint(
        hot_keys_df.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS)
    ).frame

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            F.broadcast(top_keys_df), key_hash == F.col("_hot"), "left"
        )
        return (
            joined_df.fillna(1, ["_salts"])
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    # The salt is stable across task retries in any row order. The partition ID spreads duplicates.
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), F.col("_salts"))
    )
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
