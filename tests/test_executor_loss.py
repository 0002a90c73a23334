"""Test that recomputing shuffle output lost mid-read does not drop or duplicate rows."""

from collections import Counter

import pytest

from tests.support import HUGE_DATA_CONF, create_isolated_session
from wagemart.operators.joins import salted_join
from wagemart.operators.measuring import checkpoint
from wagemart.operators.numbering import range_sort


@pytest.fixture
def session(spark):
    return create_isolated_session(
        spark, {**HUGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}
    )


def with_nondeterministic_order(df):
    """Randomize row order within each partition on every task attempt to mimic a shuffle read."""
    return df.mapInPandas(
        lambda batches: (batch.sample(frac=1) for batch in batches), df.schema
    )


def read_with_shuffle_loss(df):
    """Read every other partition, unregister all shuffle output, then read the rest."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    partitions = range(rdd.getNumPartitions())
    rows_before_loss = sc.runJob(rdd, list, partitions[::2])
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return rows_before_loss + sc.runJob(rdd, list, partitions[1::2])


def test_range_sort_preserves_rows_after_shuffle_loss(session):
    df = session.range(0, 3000, 1, 3).selectExpr("if(id % 3 = 0, 1500, id) AS id")
    actual = read_with_shuffle_loss(
        range_sort(with_nondeterministic_order(df), ["id"], 3000)
    )
    assert Counter(actual) == Counter(df.collect())


def test_salted_join_preserves_rows_after_shuffle_loss(session):
    df = session.range(0, 3000, 1, 3).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    key_counts_df = checkpoint(df.groupBy("key").count())
    actual = read_with_shuffle_loss(
        salted_join(with_nondeterministic_order(df), key_counts_df, ["key"], "count")
    )
    assert sorted(row["id"] for row in actual) == [*range(3000)]
