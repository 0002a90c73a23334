"""Tests that exact order statistics match sort-based results on the direct and grid-based plans."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    create_isolated_session,
)
from wagemart.operators.cutoffs import compute_exact_cutoffs
from wagemart.operators.grouping import ALL, cube, rollup, with_grand_total
from wagemart.operators.quantiles import (
    compute_medians,
    compute_percentiles,
    rank_distinct_values,
)


def generate_edge_case_groups():
    rng = random.Random(3)
    return {
        "spread": [rng.lognormvariate(11, 1) for _ in range(400)],
        "heaped": [
            rng.choice([5.0, rng.random(), 10 * rng.random()]) for _ in range(300)
        ],
        "packed tightly": [1000 + rng.random() * 1e-7 for _ in range(200)],
        "both signs": [-1e300, -2.5, -0.0, 0.0, 5e-324, 1e-9, 3.0, 1e300],
        "far apart in the middle": [1.0] * 30 + [1e9] * 30,
        "single": [7.0],
        None: [1.0, 2.0],
    }


def create_groups_df(spark, groups):
    rows = [{"name": name, "x": x} for name, values in groups.items() for x in values]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_percentiles_match_numpy(any_scale):
    groups = generate_edge_case_groups()
    percents = [0, 1, 12.5, 50, 99, 100]
    result_df = compute_percentiles(
        create_groups_df(any_scale, groups), ["name"], "x", percents, max_rows=400
    )
    expected = [
        (name, float(percent), len(values), float(np.percentile(values, percent)))
        for name, values in groups.items()
        for percent in percents
    ]
    assert_same_rows(result_df, expected)


def test_ranks_distinct_values_and_ignores_nulls(any_scale):
    groups = generate_edge_case_groups()
    df = create_groups_df(any_scale, {**groups, "only nulls": [None]})
    result_df = rank_distinct_values(df, ["name"], "x", max_rows=400)
    expected = [
        (name, x, values.count(x), sum(other < x for other in values), len(values))
        for name, values in groups.items()
        for x in set(values)
    ]
    ranks_df = result_df.select("name", "below", "weight", "total", "value")
    assert_same_rows(
        ranks_df, [(name, b, w, total, x) for name, x, w, b, total in expected]
    )


@pytest.mark.parametrize(
    ("values", "bounds"),
    [
        (range(1, 102), [2.0, 100.0]),
        (range(1, 101), [1.99, 99.01]),
        ([1, 2], [1.01, 1.99]),
        ([-math.inf, 1, 2, math.inf], [-math.inf, math.inf]),
    ],
)
def test_trim_percentiles_interpolate(spark, values, bounds):
    df = create_groups_df(spark, {"all": [float(value) for value in values]})
    result_rows = compute_percentiles(df, [], "x", [1, 99], max_rows=200).collect()
    assert sorted(row["value"] for row in result_rows) == pytest.approx(bounds)
    assert [*compute_exact_cutoffs(df, "x", [1, 99]).at.values()] == pytest.approx(
        bounds
    )


@pytest.mark.parametrize("name", generate_edge_case_groups())
def test_weighted_cutoffs_exactly_match_sort_based_reference(spark, name):
    values = generate_edge_case_groups()[name]
    percents = [0, 1, 30, 45, 50, 99, 100]
    df = create_groups_df(
        spark, {"once": [*values[::2], None, math.nan], "thrice": values[1::2]}
    )
    sorted_values = sorted(values[::2] + 3 * values[1::2])
    expected = {}
    for percent in percents:
        position = (len(sorted_values) - 1) * percent / 100
        low = sorted_values[math.floor(position)]
        high = sorted_values[math.ceil(position)]
        expected[percent] = low + position % 1 * (high - low)
    weighted_df = df.selectExpr("x", "if(name = 'once', 1, 3) AS copies")
    assert compute_exact_cutoffs(weighted_df, "x", percents, weight="copies") == (
        len(sorted_values),
        expected,
    )


def test_weighted_cube_medians_are_computed_from_underlying_rows(any_scale):
    rng = random.Random(4)
    rows = [
        (
            rng.choice(["p", "q", ALL, None]),
            rng.choice("uv"),
            rng.randrange(50),
            rng.randint(1, 4),
        )
        for _ in range(150)
    ]
    grouping_sets = cube("a", "b")
    amounts = defaultdict(list)
    for a, b, x, weight in rows:
        for level, group_cols in enumerate(grouping_sets):
            amounts[
                level, a if "a" in group_cols else ALL, b if "b" in group_cols else ALL
            ] += [x] * weight

    df = any_scale.createDataFrame(rows, "a string, b string, x long, copies long")
    result_df = compute_medians(
        df.withColumn("y", -F.col("x")),
        ["a", "b"],
        {"mid_x": "x", "mid_y": "y"},
        weight="copies",
        sets=grouping_sets,
        max_rows=len(rows),
    )
    medians = {key: float(statistics.median(values)) for key, values in amounts.items()}
    assert_same_rows(
        result_df, [(*key, len(amounts[key]), m, -m) for key, m in medians.items()]
    )


def test_rollup_of_empty_input_includes_grand_total(any_scale):
    empty_df = create_groups_df(any_scale, {"a": [1.0]}).where("x > 1")
    medians_df = compute_medians(
        empty_df, ["name"], {"mid": "x"}, sets=rollup("name"), max_rows=100
    )
    assert collect_rows(with_grand_total(medians_df, ["name"])) == [(0, ALL, 0, None)]


def test_large_groups_avoid_builtin_percentile_aggregate(spark):
    df = create_groups_df(
        create_isolated_session(spark, LARGE_DATA_CONF), generate_edge_case_groups()
    )
    assert "percentile(" not in get_executed_plan(
        compute_medians(df, ["name"], {"mid": "x"}, max_rows=400)
    )
