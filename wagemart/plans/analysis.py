"""Statistical analyses and models with their default parameters."""

from pyspark.sql import DataFrame, SparkSession

from wagemart.analysis import (
    approximate,
    distribution,
    head_to_head,
    language_sets,
    pay_factors,
    raking,
    remote_effect,
    sampling,
    sensitivity,
    uncertainty,
)
from wagemart.cleaning.responses import CleanSurvey
from wagemart.models import pay, plausibility, roles, segments
from wagemart.plans.inputs import open_facts
from wagemart.sources.tables import read_table


def global_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute every exact percentile of reported pay to help choose the trim bounds."""
    return distribution.global_quantiles(read_table(spark, folder, "survey_responses"))


def country_pay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute deciles and quartiles of adjusted pay per country and experience band."""
    return distribution.country_pay_distribution(open_facts(spark, folder))


def pay_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure pay inequality within each country, which the median does not capture."""
    return distribution.pay_inequality(open_facts(spark, folder))


def respondent_pay_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each respondent's adjusted pay within their country and globally."""
    return distribution.respondent_pay_standing(open_facts(spark, folder))


def country_pay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find pay outliers within each country and flag whether trimming removes them."""
    return distribution.country_pay_outliers(
        CleanSurvey.read(spark, folder, priced=False)
    )


def country_head_to_head(
    spark: SparkSession, folder: str, salary: float = 60_000
) -> DataFrame:
    """Compare earnings and the equivalent of `salary` for every pair of countries."""
    return head_to_head.country_head_to_head(CleanSurvey.read(spark, folder), salary)


def index_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries under each of the five price indices."""
    return sensitivity.index_sensitivity(CleanSurvey.read(spark, folder))


def trim_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries at trim levels from 0 to 10 percent."""
    return sensitivity.trim_sensitivity(CleanSurvey.read(spark, folder))


def full_time_robustness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each country's rank over all facts with its rank for full-time employees only."""
    return sensitivity.full_time_robustness(open_facts(spark, folder))


def country_median_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a roughly 95% confidence interval and rank range for each country's median."""
    return uncertainty.median_intervals(open_facts(spark, folder))


def bootstrap_rank_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each country's probability of ranking in the top ten by bootstrapping."""
    return uncertainty.bootstrap_rank_stability(open_facts(spark, folder))


def raked_country_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries after reweighting each to the global mix of experience and work modes."""
    return raking.raked_country_ranking(open_facts(spark, folder))


def median_polish(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the separate effects of country, experience and role on adjusted pay."""
    return pay_factors.median_polish(open_facts(spark, folder))


def adjusted_remote_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each region's remote premium, controlling for country, experience and role."""
    return remote_effect.adjusted_remote_effect(open_facts(spark, folder))


def approx_trim_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the trim bounds and count the responses they would retain."""
    return approximate.approx_trim_bounds(CleanSurvey.read(spark, folder, priced=False))


def approx_geography_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median adjusted pay at every geographic level."""
    return approximate.approx_geography_medians(open_facts(spark, folder))


def approx_distinct_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct respondent and language combination counts, per country and globally."""
    return approximate.approx_distinct_stacks(
        CleanSurvey.read(spark, folder, priced=False)
    )


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a weighted random sample of up to 100 respondents per country."""
    return sampling.stratified_sample(open_facts(spark, folder, priced=False))


def frequent_language_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the language combinations listed in at least 2% of responses."""
    return language_sets.frequent_language_sets(
        read_table(spark, folder, "survey_responses")
    )


def pay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted and reported pay for the pay model's holdout set."""
    return pay.held_out_pay_predictions(open_facts(spark, folder, priced=False))


def implausible_response_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each response for implausibility based on all its answers, and report why."""
    return plausibility.implausible_response_scores(
        CleanSurvey.read(spark, folder, priced=False)
    )


def impute_role(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a role for respondents without one, and for a 20% holdout of the rest."""
    return roles.impute_role(read_table(spark, folder, "survey_responses"))


def language_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster respondents into six segments by the languages they use."""
    return segments.cluster_by_languages(read_table(spark, folder, "survey_responses"))
