"""Approximate aggregates from mergeable sketches: one scan, fixed memory per group, known error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.responses import CleanSurvey, TrimBounds, select_cleaned_columns
from wagemart.facts import ADJUSTED_CENTS, Facts
from wagemart.functions.text import LIST_SEPARATOR
from wagemart.operators.grouping import (
    LEVEL,
    expand_grouping_sets,
    rollup,
    with_grand_total,
)
from wagemart.reports.hierarchies import GEOGRAPHY_LEVELS, geo_level
from wagemart.sources.tables import PAY


def approx_trim_bounds(survey: CleanSurvey, rank_error: float = 0.001) -> DataFrame:
    """Estimate trim bounds within relative `rank_error`, with an exact count of retained rows."""
    quantiles = [percent / 100 for percent in survey.rules.trim_percents]
    bounds_expr = F.percentile_approx(PAY, quantiles, _get_sketch_accuracy(rank_error))
    bounds = TrimBounds(*survey.untrimmed.agg(bounds_expr).first()[0] or (None, None))
    return survey.untrimmed.agg(
        F.count("*").alias("n"),
        F.lit(bounds.low).cast("double").alias("pay_low"),
        F.lit(bounds.high).cast("double").alias("pay_high"),
        F.count_if(bounds.keep(PAY)).alias("kept"),
    )


def approx_geography_medians(facts: Facts, rank_error: float = 0.01) -> DataFrame:
    """Estimate median adjusted pay at each geographic level, within relative `rank_error` per group."""
    group_cols = GEOGRAPHY_LEVELS
    median = (
        F.percentile_approx(ADJUSTED_CENTS, 0.5, _get_sketch_accuracy(rank_error)) / 100
    )
    return (
        expand_grouping_sets(
            facts.adjusted(*group_cols, ADJUSTED_CENTS), rollup(*group_cols)
        )
        .groupBy(LEVEL, *group_cols)
        .agg(F.count("*").alias("n"), median.alias("median_adj"))
        .select(geo_level(), *group_cols, "n", "median_adj")
    )


def approx_distinct_stacks(survey: CleanSurvey, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct respondents and language sets per country and worldwide with HyperLogLog.

    The standard error is 1.04 / sqrt(2 ** log2_registers), 0.8% by default. Worldwide totals
    are computed by merging the per-country sketches.
    """
    group_cols = ["country_name"]
    df = select_cleaned_columns(
        survey.from_listed_countries, *group_cols, "response_id", "languages"
    )
    stack_key = F.nullif(F.array_join("languages", LIST_SEPARATOR), F.lit(""))
    sketch_inputs = {"respondents": F.col("response_id"), "stacks": stack_key}
    sketches_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        *[
            F.hll_sketch_agg(col, log2_registers).alias(name)
            for name, col in sketch_inputs.items()
        ],
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    grouped = expand_grouping_sets(sketches_df, rollup(*group_cols)).groupBy(
        LEVEL, *group_cols
    )
    return (
        with_grand_total(grouped.agg(F.sum("n").alias("n"), *estimates), group_cols)
        .drop(LEVEL)
        .fillna(0)
    )


def _get_sketch_accuracy(rank_error: float) -> int:
    """Return the sketch accuracy for `rank_error`, with a margin for merging many partial sketches."""
    return round(4 / rank_error)
