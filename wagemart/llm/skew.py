"""Join group aggregates back to their rows, using salting to handle skewed keys.

Each row is assigned a salt. `summarise` aggregates map-side and collects each key's salts;
`join_back` replicates the key's summary for only those salts. This avoids replicating rare keys,
spreads hot keys across many tasks, and requires no broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Cap the salt count because every task sends a hot key's salts to the same reducer.
_MAX_SALTS = 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class SaltedGroups:
    """Groups `rows` by `keys`, salted on `spread_by`, which must vary within a key to spread it."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread_by: str = "doc_id"):
        n_salts = min(get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
        self._rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), F.lit(n_salts)))
        self._keys = list(keys)

    def summarise(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per key. Callers may filter or add columns before `join_back`."""
        aliased = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self._rows.groupBy(self._keys).agg(
            F.collect_set("_salt").alias("_salts"), *aliased
        )

    def join_back(self, summary: DataFrame) -> DataFrame:
        """Inner-join `summary` to the original rows on the keys and salt."""
        replicated = summary.withColumn("_salt", F.explode("_salts")).drop("_salts")
        # Force a sort-merge join: Spark sizes exploded rows by their input and would broadcast them.
        return self._rows.join(replicated.hint("merge"), [*self._keys, "_salt"]).drop(
            "_salt"
        )
