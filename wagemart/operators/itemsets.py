"""Level-wise frequent itemset mining (Agrawal and Srikant's Apriori, 1994).

Candidates are generated only by extending frequent itemsets, so a long basket's cost depends on its
frequent subsets rather than all its subsets. Each level is a count with partial aggregation before
the shuffle. FP-growth would instead send all baskets that share an item to one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.operators.joins import skew_aware_join, union_all
from wagemart.operators.measuring import checkpoint
from wagemart.storage.scratch import spill

# Prune with an IN filter for up to this many frequent items, and with a join above that.
_MAX_LISTED_ITEMS = 1000


def init_itemsets(baskets_df: DataFrame, items_col: str) -> DataFrame:
    """Prepare baskets for `extend_itemsets`. `items_col` must be a sorted, deduplicated array."""
    return baskets_df.withColumnRenamed(items_col, "_basket").withColumn(
        "_taken", F.lit(0)
    )


def extend_itemsets(itemsets_df: DataFrame, item_col: str) -> DataFrame:
    """Emit one row per basket item after the itemset's last item, storing it in `item_col`."""
    explode_sql = f"posexplode_outer(slice(_basket, _taken + 1, size(_basket))) AS (_step, `{item_col}`)"
    return (
        itemsets_df.selectExpr("*", explode_sql)
        .where("_step IS NOT NULL")
        .withColumn("_taken", F.expr("_taken + _step + 1"))
        .drop("_step")
    )


def find_frequent_itemsets(
    baskets_df: DataFrame, items_col: str, weight_col: str, min_count: int
) -> DataFrame:
    """Find all itemsets whose support, weighted by `weight_col`, is at least `min_count`.

    Returns `members`, a sorted array, and the support count `n`. `baskets_df` is scanned once per
    itemset size, with infrequent items pruned after the first pass.
    """
    candidates_df = init_itemsets(baskets_df.select(items_col, weight_col), items_col)
    member_cols: list[str] = []
    levels: list[DataFrame] = []
    while True:
        member_cols.append(f"item_{len(member_cols) + 1}")
        candidates_df = extend_itemsets(candidates_df, member_cols[-1])
        support_df = candidates_df.groupBy(*member_cols).agg(
            F.sum(weight_col).alias("n")
        )
        frequent = checkpoint(support_df.where(F.col("n") >= min_count))
        levels.append(
            frequent.frame.select(F.array(*member_cols).alias("members"), "n")
        )
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent.rows <= len(member_cols):
            return union_all(levels)
        if len(member_cols) == 1 and frequent.rows <= _MAX_LISTED_ITEMS:
            frequent_items = [row[member_cols[0]] for row in frequent.frame.collect()]
            pruned = baskets_df.groupBy(
                F.filter(items_col, lambda item: item.isin(frequent_items)).alias(
                    items_col
                )
            )
            baskets_df = spill(
                pruned.agg(F.sum(weight_col).alias(weight_col)), "baskets"
            )
            candidates_df = extend_itemsets(
                init_itemsets(baskets_df, items_col), member_cols[0]
            )
        else:
            candidates_df = skew_aware_join(
                candidates_df, frequent.select(*member_cols), member_cols
            )
