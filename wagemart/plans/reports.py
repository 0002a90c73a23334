"""OLAP reports with their default parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wagemart.facts import MIN_FACTS, REMOTE, Slice
from wagemart.functions.experience import EXPERT, SENIOR
from wagemart.functions.text import UNKNOWN
from wagemart.plans.inputs import open_facts, open_warehouse
from wagemart.plans.tables import dim_geography
from wagemart.reports import countries, extracts, hierarchies, languages, work_modes
from wagemart.reports.countries import CountryRanking
from wagemart.reports.median_pay import round_to_dollars, median_pay
from wagemart.reports.workloads import DEMO, OLAP
from wagemart.storage.scratch import create_scratch_folder

EXPERIENCED_REMOTE: Slice = {"experience_band": (SENIOR, EXPERT), "work_mode": REMOTE}
NOT_KNOWN_LOCAL: Slice = {"experience_band": UNKNOWN, "work_mode": (REMOTE, UNKNOWN)}


def olap_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Run the eight main reports against one stored warehouse and return a combined digest."""
    warehouse = open_warehouse(spark, folder)
    return OLAP.digest(OLAP.deliver(warehouse, create_scratch_folder(spark, "reports")))


def demo_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Run the demo and bonus queries against one stored warehouse and return a combined digest."""
    warehouse = open_warehouse(spark, folder)
    return DEMO.digest(DEMO.deliver(warehouse, create_scratch_folder(spark, "reports")))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 countries by median adjusted pay."""
    return CountryRanking.of(open_facts(spark, folder)).top()


def country_rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 countries with the largest rank gain after cost-of-living adjustment."""
    return CountryRanking.of(open_facts(spark, folder)).movers()


def country_scorecard(
    spark: SparkSession, folder: str, min_n: int = MIN_FACTS
) -> DataFrame:
    """Return dashboard medians and ranks for countries with at least `min_n` stored facts."""
    return CountryRanking.of(open_warehouse(spark, folder)).scorecard(min_n)


def nominal_vs_real_top(spark: SparkSession, folder: str) -> DataFrame:
    """Compare nominal and adjusted median pay for the top 15 countries, in ascending order."""
    return CountryRanking.of(open_facts(spark, folder)).nominal_vs_real()


def country_focus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the featured country's medians, adjusted pay rank and rank gain."""
    return CountryRanking.of(open_facts(spark, folder)).focus()


def qualifying_countries(spark: SparkSession, folder: str) -> DataFrame:
    """List and count the countries that meet the sample-size threshold."""
    return countries.get_qualifying_countries(open_facts(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Rank countries at every sample-size threshold available in the dashboard."""
    return CountryRanking.of(open_facts(spark, folder)).sweep()


def top_countries_for_role(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-paying countries for full-stack developers."""
    return countries.top_countries_for_role(open_facts(spark, folder))


def top_countries_full_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten best-paying countries for respondents whose only status is full-time."""
    return countries.top_countries_for_status(open_facts(spark, folder))


def slice_dice(
    spark: SparkSession, folder: str, where: Slice = EXPERIENCED_REMOTE
) -> DataFrame:
    """Return the ten best-paying countries for any combination of dimension filters."""
    return countries.get_top_countries_in_slice(open_facts(spark, folder), where)


def medians_excluding_members(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("region", "sub_region", "experience_band"),
    without: Slice = NOT_KNOWN_LOCAL,
    where: Slice | None = None,
    min_n: int = MIN_FACTS,
) -> DataFrame:
    """Compute median adjusted pay excluding the given members; by default, keep local workers."""
    facts = open_facts(spark, folder)
    return round_to_dollars(
        median_pay(facts, by, where=where, without=without, min_n=min_n)
    )


def parameterized_query(
    spark: SparkSession, folder: str, real_pay: int = 100_000
) -> DataFrame:
    """Compute each country's share of stored facts reaching `real_pay`, using parameterized SQL."""
    return countries.rank_by_share_reaching_pay(open_warehouse(spark, folder), real_pay)


def geography_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median adjusted pay by sub-region, by region and globally."""
    return hierarchies.geography_rollup(open_facts(spark, folder))


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median adjusted pay for Europe and each of its sub-regions."""
    return hierarchies.region_rollup(open_facts(spark, folder))


def geography_drill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Compute nominal and adjusted median pay at every level from global to country."""
    return hierarchies.build_geography_drill_down(open_facts(spark, folder))


def experience_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median adjusted pay by years of experience, by band and overall."""
    return hierarchies.build_experience_rollup(open_facts(spark, folder))


def experience_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Compute median adjusted pay by experience band and region."""
    return hierarchies.experience_by_region(open_facts(spark, folder))


def experience_region_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot median adjusted pay with regions as rows and experience bands as columns."""
    return hierarchies.build_experience_region_pivot(open_facts(spark, folder))


def pay_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of median adjusted pay over region, experience band, role and work mode."""
    return hierarchies.build_pay_cube(open_facts(spark, folder))


def dimension_pay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the members of the seven single-attribute dimensions by median adjusted pay."""
    return hierarchies.dimension_pay_profile(open_facts(spark, folder))


def remote_vs_inperson(spark: SparkSession, folder: str) -> DataFrame:
    """Compare remote and in-person medians for regions with a sufficient sample of both."""
    return work_modes.remote_vs_inperson(open_facts(spark, folder))


def remote_vs_inperson_all(spark: SparkSession, folder: str) -> DataFrame:
    """Compare remote and in-person medians for every region, regardless of sample size."""
    return work_modes.remote_vs_inperson_all(open_facts(spark, folder))


def remote_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the remote-work premium as a percentage, per region and per country."""
    return work_modes.compute_remote_premium(open_facts(spark, folder))


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 languages by their users' median adjusted pay."""
    return languages.top_languages(open_facts(spark, folder))


def top_languages_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-paying languages in each region."""
    return languages.get_top_languages_per_region(open_facts(spark, folder))


def language_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each language's pay premium over peers with the same country and experience."""
    return languages.compute_language_premium(open_facts(spark, folder))


def language_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each language's usage share per country with its global share."""
    return languages.language_share_by_country(open_facts(spark, folder, priced=False))


def language_pair_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Report co-occurring language pairs and the pay of respondents who use both."""
    return languages.language_pair_pay(open_facts(spark, folder))


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the main stored tables with their sizes and roles."""
    return extracts.table_inventory(open_warehouse(spark, folder))


def country_drill_through(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five responses with the highest pay in the featured country."""
    return extracts.country_drill_through(open_facts(spark, folder))


def geography_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up a few countries by code to spot-check that the master was repaired and matched."""
    return extracts.geography_lookup(dim_geography(spark, folder))
