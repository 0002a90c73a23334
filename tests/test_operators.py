"""Tests for row numbering, joins, constraints and itemsets against plain Python results."""

import random
from collections import Counter
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HUGE_DATA_CONF,
    NO_AUTO_BROADCAST_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    create_isolated_session,
)
from wagemart.operators.constraints import (
    ForeignKey,
    RowRule,
    UniqueKey,
    check_rules,
    offending_rows,
    find_tables_with_violations,
)
from wagemart.operators.fuzzy import edit_distance_join
from wagemart.operators.itemsets import find_frequent_itemsets
from wagemart.operators.joins import salted_join
from wagemart.operators.measuring import checkpoint, prepare_lookup_table
from wagemart.operators.numbering import (
    add_row_number,
    add_row_number_by_group,
    range_sort,
)
from wagemart.operators.ranking import rank_descending
from wagemart.settings import MAX_BROADCAST_BYTES_KEY


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_dense_and_ordered_with_skewed_sort_key(spark, partitions):
    ids_df = create_isolated_session(spark, HUGE_DATA_CONF).range(
        0, 4000, 1, partitions
    )
    sorted_df = range_sort(
        ids_df.selectExpr("if(id % 2 = 0, 7, xxhash64(id)) AS id"), ["id"], 4000
    )
    numbered = sorted(
        collect_rows(add_row_number(sorted_df, "key").select("key", "id"))
    )
    assert [key for key, _ in numbered] == [*range(1, 4001)]
    assert [value for _, value in numbered] == sorted(value for _, value in numbered)
    assert get_max_partition_rows(sorted_df) < 1000


def test_row_numbers_start_at_one_per_group(any_scale):
    df = checkpoint(any_scale.range(90).selectExpr("id % 3 AS side", "id"))
    numbered_df = add_row_number_by_group(df, "side", ["id"], "key").select("id", "key")
    assert_same_rows(numbered_df, [(value, value // 3 + 1) for value in range(90)])


def test_lookup_table_is_broadcast_only_below_size_limit(spark):
    conf = {MAX_BROADCAST_BYTES_KEY: "5000", **NO_AUTO_BROADCAST_CONF}
    ids_df = create_isolated_session(spark, conf).range(10)

    def get_join_plan(width):
        lookup_df = ids_df.selectExpr("id", f"repeat('x', {width}) AS text")
        return get_executed_plan(ids_df.join(prepare_lookup_table(lookup_df), "id"))

    assert "BroadcastHashJoin" in get_join_plan(width=10)
    assert "Broadcast" not in get_join_plan(width=1000)


def test_salted_join_preserves_all_rows_with_hot_key(any_scale):
    df = any_scale.range(900).selectExpr("id", "if(id % 3 = 0, -1, id div 5) AS key")
    joined_df = salted_join(df, checkpoint(df.groupBy("key").count()), ["key"], "count")
    key_by_id = dict(collect_rows(df))
    counts = Counter(key_by_id.values())
    assert_same_rows(
        joined_df, [(key, row_id, counts[key]) for row_id, key in key_by_id.items()]
    )


def test_rank_leaves_gaps_after_ties(spark):
    df = spark.range(1).selectExpr("explode(array(300, 100.2, 300, 100.4)) AS pay")
    assert sorted(collect_rows(df.select(rank_descending("pay")))) == [
        (1,),
        (1,),
        (3,),
        (4,),
    ]


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, limit):
    rng = random.Random(5)
    left_values, right_values = (
        {"".join(rng.choices("abé\U0001d538", k=rng.randrange(9))) for _ in range(120)}
        for _ in range(2)
    )
    result_df = edit_distance_join(
        spark.createDataFrame([*zip(left_values)], "typed string"),
        "typed",
        spark.createDataFrame([*zip(right_values)], "known string"),
        "known",
        limit,
    )
    pairs = [(a, b, edits(a, b)) for a in left_values for b in right_values]
    assert_same_rows(result_df, [pair for pair in pairs if pair[2] <= limit])


def test_frequent_itemsets_match_brute_force(any_scale):
    rng = random.Random(6)
    baskets = [
        (sorted(rng.sample("abcdefg", rng.randrange(7))), rng.randint(1, 3))
        for _ in range(80)
    ]
    baskets += [([*"abcde"], 30), ([*"abcdefghijkl"], 1)]
    counts = Counter()
    for items, weight in baskets:
        for size in range(1, len(items) + 1):
            counts.update(dict.fromkeys(combinations(items, size), weight))
    df = any_scale.createDataFrame(baskets, "items array<string>, copies long")
    expected = [
        ([*itemset], support) for itemset, support in counts.items() if support >= 30
    ]
    assert_same_rows(find_frequent_itemsets(df, "items", "copies", 30), expected)


class TestConstraints:
    RULES = [
        RowRule("child", "short", "length(label) > 1", "label IS NOT NULL"),
        RowRule("child", "present", "id IS NULL"),
        UniqueKey("child", "id", ("id",)),
        UniqueKey("child", "pair", ("id", "label")),
        UniqueKey("parent", "key", ("key",)),
        ForeignKey("child", "refers", "ref", "parent", "key"),
        UniqueKey("nothing", "key", ("key",)),
    ]

    @pytest.fixture
    def tables(self, spark):
        child_rows = [
            (1, "a", 63),
            (1, "bb", 64),
            (1, None, None),
            (2, "c", -1),
            (3, "c", 64),
        ]
        parent_df = spark.createDataFrame([(-1,), (0,), (63,), (128,)], "key int")
        return {
            "child": spark.createDataFrame(
                child_rows, "id long, label string, ref long"
            ),
            "parent": parent_df,
            "nothing": parent_df.where("key > 1000"),
        }

    def test_check_rules_reports_counts_per_rule(self, tables):
        expected = [
            ("child", "short", 4, 1, 0),
            ("child", "present", 5, 0, 0),
            ("child", "id", 5, 1, 2),
            ("child", "pair", 5, 0, 0),
            ("parent", "key", 4, 0, 0),
            ("child", "refers", 4, 2, 0),
            ("nothing", "key", 0, 0, 0),
        ]
        assert_same_rows(check_rules(tables, self.RULES), expected)

    def test_bitmap_check_detects_exactly_the_violated_rules(self, tables):
        violated = [
            rule.name
            for rule in self.RULES
            if find_tables_with_violations(tables, [rule])
        ]
        assert violated == ["short", "id", "refers"]
        assert find_tables_with_violations(tables, self.RULES) == {"child"}

    def test_offending_rows_list_all_violated_rules(self, tables):
        expected = [
            (1, "a", 63, ["id"]),
            (1, "bb", 64, ["short", "id", "refers"]),
            (1, None, None, ["id"]),
            (3, "c", 64, ["refers"]),
        ]
        assert_same_rows(offending_rows(tables, "child", self.RULES), expected)

    def test_supports_many_row_rules_per_table(self, spark):
        rules = [
            RowRule("ids", f"isn't below {limit}", f"id < {limit}")
            for limit in range(70)
        ]
        expected = [
            ("ids", rule.name, 100, limit, 0) for limit, rule in enumerate(rules)
        ]
        assert_same_rows(check_rules({"ids": spark.range(100)}, rules), expected)
