"""Tests for column expressions, focusing on edge cases where SQL engines tend to differ."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wagemart.functions.experience import experience_band, whole_years
from wagemart.functions.money import (
    adjust_by_index,
    from_cents,
    to_cents,
    whole_dollars,
)
from wagemart.functions.text import (
    category,
    entry_set,
    list_entries,
    parse_integer,
    strip,
)


def evaluate(spark, expression, data_type, values):
    input_df = spark.range(1).select(
        F.explode(F.lit(values).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in input_df.select(expression(F.col("value"))).collect()]


def assert_maps(spark, expression, data_type, expected):
    assert (
        dict(zip(expected, evaluate(spark, expression, data_type, [*expected])))
        == expected
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    texts = ["\ta\n", "\u00a0a b\u3000", "\u2003\x1f", "\u200ba", "é ", ""]
    assert_maps(
        spark, strip, "string", {**{text: text.strip() for text in texts}, None: None}
    )


def test_category_maps_only_null_to_unknown(spark):
    assert_maps(
        spark, category, "string", {None: "Unknown", " ": "", " b": "b", "NA": "NA"}
    )


def test_list_entries_drops_blanks_and_entry_set_also_deduplicates(spark):
    assert_maps(
        spark, list_entries, "string", {"b; A;;b": ["b", "A", "b"], " ; ": [], None: []}
    )
    assert_maps(spark, entry_set, "string", {"b; A;;b;a": ["A", "a", "b"], None: []})


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {"007": 7, " -3 ": -3, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys(["1.0", "1e3", "R_1", "", str(2**63), "٣"])
    assert_maps(spark, parse_integer, "string", valid | invalid)


def test_years_are_truncated_toward_zero(spark):
    labels = {"Less than 1 year": 0, "More than 50 years": 51}
    numbers = {
        "2.7": 2,
        "-2.7": -2,
        "\u00a007 ": 7,
        "1e1": 10,
        ".5": 0,
        "32767.9": 32767,
    }
    invalid = [
        "ten",
        "2,5",
        "5+",
        "5d",
        "0x10",
        "NaN",
        "inf",
        "32768",
        "1e999",
        "",
        None,
    ]
    expected = labels | numbers | dict.fromkeys([*invalid, "less than 1 year"])
    assert_maps(spark, whole_years, "string", expected)


def test_experience_band_upper_bounds_are_inclusive(spark):
    bands = evaluate(spark, experience_band, "smallint", [-1, 2, 3, 5, 6, 10, 11, None])
    expected = [
        "Junior",
        "Junior",
        "Mid",
        "Mid",
        "Senior",
        "Senior",
        "Expert",
        "Unknown",
    ]
    assert [band.split()[0] for band in bands] == expected


def test_stored_amounts_round_half_to_even_in_binary(spark):
    expected = {
        0.125: "0.12",
        0.375: "0.38",
        1.015: "1.01",
        -9999999999.99: "-9999999999.99",
    }
    actual = evaluate(
        spark, lambda pay: from_cents(to_cents(pay)), "double", [*expected]
    )
    assert actual == [*map(Decimal, expected.values())]


@pytest.mark.parametrize("pay", [1e10, -math.inf])
def test_decimal_overflow_raises(spark, pay):
    with pytest.raises(Exception, match="do not fit decimal"):
        evaluate(spark, lambda amount: from_cents(to_cents(amount)), "double", [pay])


def test_whole_dollars_rounds_half_away_from_zero(spark):
    assert_maps(
        spark, whole_dollars, "double", {100.5: 101, 100.495: 100, -100.5: -101}
    )


def test_adjust_by_index_returns_null_unless_index_is_positive(spark):
    indices = [40.0, 0.0, -1.0, math.nan, None]
    adjusted = evaluate(
        spark, lambda index: adjust_by_index(F.lit(6e4), index), "double", indices
    )
    assert adjusted == [150_000.0, None, None, None, None]
