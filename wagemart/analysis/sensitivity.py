"""Sensitivity of the country ranking to the price index, trim percentage and sample definition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.countries import checked_cost_index
from wagemart.cleaning.responses import CleanSurvey, TrimBounds, select_cleaned_columns
from wagemart.facts import ADJUSTED_CENTS, FULL_TIME, MIN_FACTS, Facts
from wagemart.functions.money import adjust_by_index, to_cents
from wagemart.operators.cutoffs import compute_exact_cutoffs
from wagemart.operators.ranking import rank_descending
from wagemart.reports.median_pay import round_to_dollars, compute_medians_in_dollars
from wagemart.sources.tables import COST_INDICES, PAY, PURCHASING_POWER

# Purchasing power measures wages, not prices, so pay cannot be adjusted by it.
PRICE_INDICES = tuple(index for index in COST_INDICES if index != PURCHASING_POWER)


def _rank_by_scenario(
    df: DataFrame, scenario_col: str, min_n: int, max_rows: int
) -> DataFrame:
    """Rank the countries within each scenario. All scenarios share one pass over the facts."""
    group_cols = [scenario_col, "country_name"]
    medians = compute_medians_in_dollars(df, group_cols, min_n=min_n, max_rows=max_rows)
    ranked = medians.withColumn(
        "rank_real", rank_descending("median_adj", scenario_col)
    )
    return round_to_dollars(ranked)


def index_sensitivity(survey: CleanSurvey, min_n: int = MIN_FACTS) -> DataFrame:
    """Rank countries under each price index. Requires the unrounded indices from the raw tables."""
    indices = [checked_cost_index(index).alias(index) for index in PRICE_INDICES]
    df = (
        survey.kept.select("country_name", PAY, *indices)
        .unpivot(["country_name", PAY], [*PRICE_INDICES], "index_name", "index")
        .withColumn(
            ADJUSTED_CENTS, to_cents(adjust_by_index(F.col(PAY), F.col("index")))
        )
        .where(F.isnotnull(ADJUSTED_CENTS))
    )
    return _rank_by_scenario(df, "index_name", min_n, survey.max_rows)


def trim_sensitivity(
    survey: CleanSurvey, trims: Sequence[int] = (0, 1, 2, 5, 10), min_n: int = MIN_FACTS
) -> DataFrame:
    """Rank countries after trimming both pay distribution tails by each percentage in `trims`."""
    cutoffs = compute_exact_cutoffs(
        survey.untrimmed, PAY, [*trims, *[100 - trim for trim in trims]]
    )
    trim_labels = [
        F.when(TrimBounds.of(cutoffs, (trim, 100 - trim)).keep(PAY), trim)
        for trim in trims
    ]
    df = (
        select_cleaned_columns(survey.untrimmed, "country_name", PAY, ADJUSTED_CENTS)
        .withColumn("trim_percent", F.explode(F.array(*trim_labels)))
        .where(f"trim_percent IS NOT NULL AND {ADJUSTED_CENTS} IS NOT NULL")
    )
    return _rank_by_scenario(df, "trim_percent", min_n, cutoffs.n)


def full_time_robustness(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Compare each country's rank on all facts with its rank on exclusively full-time employees."""
    samples = F.when(
        F.col("employment_status") == FULL_TIME, F.lit(["all", "full_time"])
    )
    df = facts.adjusted("country_name", "employment_status", ADJUSTED_CENTS).withColumn(
        "sample", F.explode(samples.otherwise(F.lit(["all"])))
    )
    medians = compute_medians_in_dollars(
        df, ["sample", "country_name"], max_rows=facts.max_rows
    )
    medians = medians.withColumn("qualifies", F.col("n") >= min_n)
    rank = F.when(
        F.col("qualifies"), rank_descending("median_adj", "sample", "qualifies")
    )
    return (
        medians.withColumn("place", rank)
        .groupBy("country_name")
        .agg(
            F.expr("sum(if(sample = 'all', n, 0)) AS n_all"),
            F.expr("sum(if(sample = 'full_time', n, 0)) AS n_full_time"),
            F.expr("max(place) FILTER (WHERE sample = 'all') AS rank_all"),
            F.expr("max(place) FILTER (WHERE sample = 'full_time') AS rank_full_time"),
        )
        .where("rank_all IS NOT NULL")
        .withColumn("rank_gain", F.expr("rank_all - rank_full_time"))
    )
