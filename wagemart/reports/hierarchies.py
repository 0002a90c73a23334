"""Rollups, drill-downs and pivots. Each subtotal is the median of its underlying facts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.facts import MIN_FACTS, Facts
from wagemart.functions.experience import EXPERT, JUNIOR, MID, SENIOR
from wagemart.functions.text import UNKNOWN
from wagemart.operators.grouping import LEVEL, cube, rollup, with_grand_total
from wagemart.operators.ranking import rank_descending
from wagemart.reports.median_pay import (
    NOMINAL_AND_ADJUSTED,
    round_to_dollars,
    median_pay,
    compute_medians_in_dollars,
)
from wagemart.warehouse.schema import CATEGORIES

GEOGRAPHY_LEVELS = ("region", "sub_region", "country_name")
CUBE_ATTRIBUTES = ("region", "experience_band", "devtype_name", "work_mode")

# Labels for subtotal and grand total rows in the published reports.
WORLD_LABEL = "** MONDO **"
ALL_SUB_REGIONS_LABEL = "(tutte)"
REGION_TOTAL_LABELS = {"Europe": "** TOTALE EUROPA **"}

_BAND_COLUMNS = {JUNIOR: "junior", MID: "mid", SENIOR: "senior", EXPERT: "expert"}


def geo_level() -> Column:
    """Return the name of each row's level in a rollup over `GEOGRAPHY_LEVELS`."""
    return F.expr(
        f"array('world', 'region', 'sub_region', 'country')[{LEVEL}] AS geo_level"
    )


def _with_subtotal_label(column: str, max_level: int, label: str) -> Column:
    return (
        F.when(F.col(LEVEL) <= max_level, label).otherwise(F.col(column)).alias(column)
    )


def geography_rollup(facts: Facts) -> DataFrame:
    """Roll up median adjusted pay by region and sub-region.

    Each region lists its sub-regions by descending pay, followed by its subtotal. The grand total
    comes last.
    """
    keys = ["region", "sub_region"]
    medians = round_to_dollars(
        with_grand_total(median_pay(facts, keys, sets=rollup(*keys)), keys)
    )
    sort_cols = [
        F.col(LEVEL) == 0,
        "region",
        F.desc(LEVEL),
        F.desc("median_adj"),
        "sub_region",
    ]
    return medians.orderBy(*sort_cols).select(
        _with_subtotal_label("region", 0, WORLD_LABEL),
        _with_subtotal_label("sub_region", 1, ALL_SUB_REGIONS_LABEL),
        "n",
        "median_adj",
    )


def region_rollup(facts: Facts, region: str = "Europe") -> DataFrame:
    """Return a region's sub-regions by descending median adjusted pay, followed by its total."""
    keys = ["sub_region"]
    medians = median_pay(facts, keys, where={"region": region}, sets=rollup(*keys))
    label = REGION_TOTAL_LABELS.get(region, f"** TOTALE {region.upper()} **")
    return (
        round_to_dollars(with_grand_total(medians, keys))
        .orderBy(F.desc(LEVEL), F.desc("median_adj"), "sub_region")
        .select(_with_subtotal_label("sub_region", 0, label), "n", "median_adj")
    )


def build_geography_drill_down(facts: Facts) -> DataFrame:
    """Compute nominal and adjusted median pay at world, region, sub-region and country level."""
    keys = GEOGRAPHY_LEVELS
    medians = with_grand_total(
        median_pay(facts, keys, NOMINAL_AND_ADJUSTED, sets=rollup(*keys)), keys
    )
    return round_to_dollars(medians).select(
        geo_level(), *keys, "n", *NOMINAL_AND_ADJUSTED
    )


def build_experience_rollup(facts: Facts) -> DataFrame:
    """Roll up median adjusted pay by years of experience, with band subtotals and a grand total."""
    keys = ["experience_band", "years_code_pro"]
    medians = round_to_dollars(
        with_grand_total(median_pay(facts, keys, sets=rollup(*keys)), keys)
    )
    years_label = F.coalesce("years_code_pro", F.lit(UNKNOWN)).alias("years_label")
    return medians.select("experience_band", years_label, "n", "median_adj")


def experience_by_region(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Return regions by descending median adjusted pay within each known experience band."""
    keys = ["experience_band", "region"]
    medians = median_pay(facts, keys, without={"experience_band": UNKNOWN}, min_n=min_n)
    return round_to_dollars(medians).orderBy(
        "experience_band", F.desc("median_adj"), "region"
    )


def build_experience_region_pivot(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Pivot median adjusted pay with regions as rows and experience bands as columns.

    Cells with fewer than `min_n` facts are null.
    """
    return (
        round_to_dollars(median_pay(facts, ["region", "experience_band"]))
        .groupBy("region")
        .pivot("experience_band", [*_BAND_COLUMNS])
        .agg(F.max(F.when(F.col("n") >= min_n, F.col("median_adj"))))
        .toDF("region", *_BAND_COLUMNS.values())
    )


def build_pay_cube(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Compute median adjusted pay for every grouping set in the cube over `CUBE_ATTRIBUTES`."""
    medians = median_pay(
        facts, CUBE_ATTRIBUTES, sets=cube(*CUBE_ATTRIBUTES), min_n=min_n
    )
    return round_to_dollars(medians).drop(LEVEL)


def dimension_pay_profile(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Rank the members of each single-attribute dimension by median adjusted pay."""
    measure_cols = NOMINAL_AND_ADJUSTED.values()
    table_by_attribute = {
        category.attribute: category.table.name for category in CATEGORIES
    }
    unpivoted = (
        facts.adjusted(*table_by_attribute, *measure_cols)
        .withColumnsRenamed(table_by_attribute)
        .unpivot([*measure_cols], [*table_by_attribute.values()], "dimension", "member")
    )
    medians = compute_medians_in_dollars(
        unpivoted,
        ["dimension", "member"],
        NOMINAL_AND_ADJUSTED,
        min_n=min_n,
        max_rows=facts.max_rows,
    )
    return round_to_dollars(
        medians.withColumn("rank_real", rank_descending("median_adj", "dimension"))
    )
