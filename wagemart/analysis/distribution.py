"""Pay distribution analysis: percentiles, respondent ranks and per-country outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.responses import CleanSurvey, select_cleaned_columns
from wagemart.concurrency import run_concurrently
from wagemart.facts import ADJUSTED_CENTS, MIN_FACTS, USD_CENTS, Facts
from wagemart.functions.money import from_cents
from wagemart.operators.joins import salted_join
from wagemart.operators.measuring import Measured, checkpoint, prepare_lookup_table
from wagemart.operators.quantiles import (
    compute_medians,
    compute_percentiles,
    rank_distinct_values,
)
from wagemart.sources.tables import PAY

_FINITE_PAY = "abs(pay) < double('inf')"


def global_quantiles(responses: DataFrame) -> DataFrame:
    """Compute percentiles 0 to 100 of all finite reported pay, before any cleaning."""
    percents = range(101)
    reported_pay = responses.selectExpr(f"{PAY} AS pay").where(_FINITE_PAY)
    percentiles = compute_percentiles(reported_pay, [], "pay", percents)
    return (
        responses.sparkSession.range(0, len(percents), 1, 1)
        .join(percentiles, F.col("id") == F.col("percent"), "left")
        .selectExpr("int(id) AS pct", "nvl(n, 0) AS n", "value AS pay")
        .orderBy("pct")
    )


def country_pay_distribution(
    facts: Facts, percents: Sequence[int] = (10, 25, 50, 75, 90), min_n: int = MIN_FACTS
) -> DataFrame:
    """Compute exact adjusted pay percentiles (`p10`, ...) per country and experience band."""
    group_cols = ["country_name", "experience_band"]
    df = facts.adjusted(*group_cols, ADJUSTED_CENTS)
    agg_exprs = [
        F.expr(f"max(value) FILTER (WHERE percent = {p}) / 100 AS p{p}")
        for p in percents
    ]
    percentiles = compute_percentiles(
        df, group_cols, ADJUSTED_CENTS, percents, min_n=min_n, max_rows=facts.max_rows
    )
    return percentiles.groupBy(*group_cols, "n").agg(*agg_exprs)


def pay_inequality(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Compute the exact Gini coefficient and top-decile share of positive pay per country.

    Both are the same for nominal and adjusted pay, so countries without a cost index are included.
    """
    positive_pay = facts.select("country_name", USD_CENTS).where(f"{USD_CENTS} > 0")
    ranked_pay = rank_distinct_values(
        positive_pay, ["country_name"], USD_CENTS, min_n=min_n, max_rows=facts.max_rows
    )
    gini_weight = "(2 * below + weight - total)"
    top_decile_count = "greatest(below + weight - greatest(below, 0.9D * total), 0)"
    return ranked_pay.groupBy("country_name", F.col("total").alias("n")).agg(
        F.expr(
            f"sum(value * weight * {gini_weight}) / sum(value * weight * total) gini"
        ),
        F.expr(
            f"sum(value * {top_decile_count}) / sum(value * weight) AS top_tenth_share"
        ),
    )


def respondent_pay_standing(facts: Facts) -> DataFrame:
    """Return each fact's country rank, world rank and cumulative country share by adjusted pay.

    Distinct amounts are ranked in parallel and joined back. Ranking the facts directly with a
    window would move a whole country, or the whole dataset, into a single partition.
    """
    df = facts.adjusted("response_id", "country_name", ADJUSTED_CENTS)
    df = df.withColumnRenamed(ADJUSTED_CENTS, "value")
    rank = "total - below - weight + 1"
    exprs_by_keys = {
        ("country_name",): [
            f"{rank} AS country_rank",
            "(below + weight) / total AS country_share",
        ],
        (): [f"{rank} AS world_rank"],
    }

    def compute_ranks(keys: tuple[str, ...]) -> Measured:
        ranked_pay = rank_distinct_values(df, keys, "value", max_rows=facts.max_rows)
        return checkpoint(
            ranked_pay.selectExpr(*keys, "value", "weight", *exprs_by_keys[keys])
        )

    for keys, ranks in run_concurrently(
        facts.spark, compute_ranks, exprs_by_keys
    ).items():
        df = salted_join(df, ranks, [*keys, "value"], "weight").drop("weight")
    return df.select(
        "response_id",
        "country_name",
        from_cents(F.col("value")).alias("comp_adjusted"),
        "country_rank",
        "world_rank",
        "country_share",
    )


def country_pay_outliers(
    survey: CleanSurvey, min_score: float = 5, min_n: int = MIN_FACTS
) -> DataFrame:
    """Find pay outliers within each country and flag those the global trim does not remove.

    `score` is the distance of ln(pay) from the country's median, in median absolute deviations.
    """
    group_cols = ["country_name"]
    df = select_cleaned_columns(
        survey.untrimmed, "response_id", *group_cols, "pay"
    ).where(f"pay > 0 AND {_FINITE_PAY}")
    df = df.withColumn("log_pay", F.log("pay"))

    median_df = compute_medians(
        df, group_cols, {"centre": "log_pay"}, min_n=min_n, max_rows=survey.max_rows
    )
    df = df.join(prepare_lookup_table(median_df.drop("n")), group_cols)
    df = df.withColumn("deviation", F.expr("abs(log_pay - centre)"))
    mad_df = compute_medians(
        df, group_cols, {"spread": "deviation"}, max_rows=survey.max_rows
    )
    survives_trim = survey.bounds.keep("pay").alias("survives_trim")
    return (
        df.join(prepare_lookup_table(mad_df.where("spread > 0").drop("n")), group_cols)
        .withColumn("score", F.expr("(log_pay - centre) / spread"))
        .where(F.abs("score") > min_score)
        .select("response_id", *group_cols, "pay", "score", survives_trim)
    )
