"""Country rankings by developer pay, adjusted for cost of living."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemart.facts import FULL_STACK, FULL_TIME, MIN_FACTS, Facts, Slice
from wagemart.operators.measuring import checkpoint
from wagemart.operators.ranking import rank_descending, top_k
from wagemart.reports.median_pay import (
    NOMINAL_AND_ADJUSTED,
    round_to_dollars,
    median_pay,
)
from wagemart.warehouse.published import Warehouse

FEATURED_COUNTRY = "Georgia"

# Minimum sample sizes selectable in a dashboard.
THRESHOLD_CHOICES = range(10, 201, 5)


class CountryRanking:
    """Ranking reports built from each country's nominal and adjusted median pay.

    There is at most one row per valid country, so window partitions are small. Sample-size
    thresholds apply to these aggregated rows, so changing the threshold after calling
    `precomputed` does not rescan the facts.
    """

    def __init__(self, countries: DataFrame):
        self._countries = countries

    @classmethod
    def of(cls, facts: Facts) -> "CountryRanking":
        return cls(
            median_pay(
                facts, ["country_name", "alpha3", "region"], NOMINAL_AND_ADJUSTED
            )
        )

    def precomputed(self) -> "CountryRanking":
        """Return a copy of the ranking with its medians materialized for interactive use."""
        return CountryRanking(checkpoint(self._countries).frame)

    def top(self, min_n: int = MIN_FACTS, k: int = 15) -> DataFrame:
        """Return the top `k` countries by median adjusted pay."""
        rounded = round_to_dollars(self._qualifying(min_n))
        rounded = rounded.select("country_name", "n", "median_usd", "median_adj")
        return top_k(rounded, "median_adj", "country_name", k)

    def nominal_vs_real(self, min_n: int = MIN_FACTS, k: int = 15) -> DataFrame:
        """Return both medians for the top `k` countries, sorted ascending for a bar chart."""
        return self.top(min_n, k).drop("n").orderBy("median_adj", "country_name")

    def scorecard(self, min_n: int = MIN_FACTS) -> DataFrame:
        """Return each qualifying country with its code, region, both medians and both ranks."""
        return (
            self._ranked(min_n)
            .drop("rank_gain")
            .orderBy(F.desc("median_adj"), "country_name")
        )

    def movers(self, min_n: int = MIN_FACTS, k: int = 20) -> DataFrame:
        """Return the `k` countries with the largest rank gain after cost-of-living adjustment."""
        ranked = self._ranked(min_n).drop("alpha3", "region")
        return ranked.orderBy(
            F.desc("rank_gain"), F.desc("median_adj"), "country_name"
        ).limit(k)

    def focus(
        self, country: str = FEATURED_COUNTRY, min_n: int = MIN_FACTS
    ) -> DataFrame:
        """Return one country's row from the full ranking, or no rows if it does not qualify."""
        country_df = self._ranked(min_n).where(F.col("country_name") == country)
        return country_df.drop("alpha3", "rank_nominal")

    def sweep(self, thresholds: Sequence[int] = THRESHOLD_CHOICES) -> DataFrame:
        """Return the nominal and adjusted ranks of the qualifying countries at each threshold."""
        threshold_col = F.explode(F.lit([*thresholds]))
        return (
            self._countries.withColumn("min_n", threshold_col)
            .where("n >= min_n")
            .select(
                "min_n",
                "country_name",
                "n",
                F.count("*").over(Window.partitionBy("min_n")).alias("n_countries"),
                rank_descending("median_usd", "min_n").alias("rank_nominal"),
                rank_descending("median_adj", "min_n").alias("rank_real"),
            )
        )

    def _qualifying(self, min_n: int) -> DataFrame:
        return self._countries.sparkSession.sql(
            "SELECT * FROM {countries} WHERE n >= :min_n",
            args={"min_n": min_n},
            countries=self._countries,
        )

    def _ranked(self, min_n: int) -> DataFrame:
        rank_cols = {
            "rank_nominal": rank_descending("median_usd"),
            "rank_real": rank_descending("median_adj"),
        }
        ranked = self._qualifying(min_n).withColumns(rank_cols)
        return round_to_dollars(
            ranked.withColumn("rank_gain", F.expr("rank_nominal - rank_real"))
        )


def get_qualifying_countries(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Return the countries that meet the `min_n` threshold, with the number of such countries."""
    counts = facts.adjusted("country_name").groupBy("country_name").count()
    n_countries = F.count("*").over(Window.partitionBy()).alias("n_countries")
    qualifying = counts.where(F.col("count") >= min_n)
    return qualifying.select("country_name", n_countries).orderBy("country_name")


def get_top_countries_in_slice(
    facts: Facts, where: Slice, min_n: int = MIN_FACTS, k: int = 10
) -> DataFrame:
    """Return the top `k` countries by median adjusted pay in a slice.

    `min_n` applies to the facts within the slice.
    """
    country_medians = median_pay(facts, ["country_name"], where=where, min_n=min_n)
    return top_k(round_to_dollars(country_medians), "median_adj", "country_name", k)


def top_countries_for_role(
    facts: Facts, role: str = FULL_STACK, min_n: int = MIN_FACTS, k: int = 10
) -> DataFrame:
    """Return the top `k` countries by median adjusted pay for the given role."""
    return get_top_countries_in_slice(facts, {"devtype_name": role}, min_n, k)


def top_countries_for_status(
    facts: Facts, status: str = FULL_TIME, min_n: int = MIN_FACTS, k: int = 10
) -> DataFrame:
    """Return the top `k` countries by median adjusted pay for the given employment status.

    Respondents who also report another status are excluded.
    """
    return get_top_countries_in_slice(facts, {"employment_status": status}, min_n, k)


def rank_by_share_reaching_pay(
    warehouse: Warehouse, real_pay: int, min_n: int = MIN_FACTS
) -> DataFrame:
    """Rank countries by the share of their facts with adjusted pay of at least `real_pay`."""
    return warehouse.sql(
        """
        SELECT country_name, count(*) AS n, count_if(comp_adjusted >= :real_pay) / count(*) AS share
        FROM v_fact_geo
        GROUP BY country_name
        HAVING n >= :min_n
        ORDER BY share DESC, country_name
        """,
        {"real_pay": real_pay, "min_n": min_n},
    )
