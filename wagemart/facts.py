"""Read interface for reports and analyses: valid responses with their dimension attributes."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

USD_CENTS = "usd_cents"
ADJUSTED_CENTS = "adjusted_cents"

# Minimum sample size for reporting a median. The load itself applies no threshold.
MIN_FACTS = 30

# Dimension values that reports reference directly.
REMOTE, IN_PERSON = "Remote", "In-person"
FULL_TIME = "Employed, full-time"
FULL_STACK = "Developer, full-stack"

# A dimension filter that maps each attribute to one or more values.
Slice = Mapping[str, str | Sequence[str | int]]


class Facts(ABC):
    """A source of fact rows: a published `Warehouse`, or a `CleanSurvey` built from the raw tables.

    Both expose these columns, and perform only the joins and parsing that the selection requires:

    * `response_id`
    * `country_name`, `alpha3`, `sub_region`, `region`, `col_index`
    * `years_code_pro`, `experience_band`
    * `devtype_name`, `education_level`, `org_size`, `work_mode`, `employment_status`,
      `industry_name`, `age_band`
    * `languages`, a sorted array, or `language_name`, which explodes to one row per language
    * `comp_usd` and `comp_adjusted` as decimals, `usd_cents` and `adjusted_cents` as doubles
    """

    spark: SparkSession

    @property
    @abstractmethod
    def max_rows(self) -> int:
        """An upper bound on the fact row count, and therefore on the size of any group."""

    @abstractmethod
    def select(self, *columns: str) -> DataFrame:
        """Select the given columns from all fact rows."""

    def adjusted(self, *columns: str) -> DataFrame:
        """Select the given columns from fact rows whose country has a cost-of-living index."""
        df = self.select(*dict.fromkeys([*columns, ADJUSTED_CENTS]))
        df = df.where(f"{ADJUSTED_CENTS} IS NOT NULL")
        return df if ADJUSTED_CENTS in columns else df.drop(ADJUSTED_CENTS)

    def keys_for(self, attributes: Iterable[str]) -> dict[str, str]:
        """Map attributes to key columns where grouping by key, then calling `named`, is cheaper."""
        return {}

    def keyed(self, members: Slice) -> Slice:
        """Rewrite a dimension filter to use the key columns from `keys_for`."""
        return members

    def named(self, grouped_df: DataFrame, attribute: str) -> DataFrame:
        """Replace a key column from `keys_for` with its attribute values in a grouped result."""
        return grouped_df
