"""Frequent itemset mining on the languages that respondents list."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.functions.text import LIST_SEPARATOR, entry_set
from wagemart.operators.itemsets import find_frequent_itemsets
from wagemart.operators.measuring import checkpoint
from wagemart.sources.tables import LANGUAGE_LIST


def frequent_language_sets(
    responses: DataFrame, min_percent: float = 2, min_rows: int = 30
) -> DataFrame:
    """Find language sets in at least `min_rows` rows and `min_percent` of non-empty lists."""
    list_counts = responses.groupBy(LANGUAGE_LIST).agg(F.count("*").alias("copies"))
    language_sets = checkpoint(
        list_counts.select(entry_set(LANGUAGE_LIST).alias("languages"), "copies"),
        listing="nvl(sum(if(size(languages) > 0, copies, 0)), 0)",
    )
    non_empty_count = language_sets.metrics["listing"]
    min_count = max(min_rows, math.ceil(non_empty_count * min_percent / 100))
    return find_frequent_itemsets(
        language_sets.frame, "languages", "copies", min_count
    ).select(
        F.array_join("members", LIST_SEPARATOR).alias("languages"),
        F.size("members").alias("set_size"),
        "n",
        F.try_divide("n", F.lit(non_empty_count)).alias("support"),
    )
