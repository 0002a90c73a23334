"""Row-level views of the warehouse, for analysts and for spot checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.facts import Facts
from wagemart.functions.text import LIST_SEPARATOR
from wagemart.operators.joins import union_all
from wagemart.reports.countries import FEATURED_COUNTRY
from wagemart.warehouse.published import Warehouse
from wagemart.warehouse.schema import (
    BRIDGE,
    CATEGORY_ATTRIBUTES,
    EXPERIENCE,
    FACT,
    GEOGRAPHY,
    LANGUAGE,
    TABLES,
    Table,
)

# South and North Korea, which the country master mixes up, plus three countries that are easy to
# verify manually.
SPOT_CHECK_CODES = ("KOR", "PRK", "USA", "GBR", "GEO")

MAIN_TABLES = (FACT, BRIDGE, GEOGRAPHY, EXPERIENCE, LANGUAGE)


def count_table_rows(
    warehouse: Warehouse, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Count the rows in each stored table, returning `table_name`, `row_count` and `table_role`."""
    return union_all(
        warehouse.table(table).select(
            F.lit(table.name).alias("table_name"),
            F.expr("count(*) AS row_count"),
            F.lit(table.role).alias("table_role"),
        )
        for table in tables
    )


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """List the main tables with their row counts and roles, largest first."""
    return count_table_rows(warehouse, MAIN_TABLES).orderBy(
        F.desc("row_count"), "table_name"
    )


def denormalize_star(warehouse: Warehouse) -> DataFrame:
    """Denormalize the star schema into one wide table, with languages as a delimited string."""
    facts = warehouse.select(
        "fact_key",
        "response_id",
        "country_name",
        "alpha3",
        "sub_region",
        "region",
        "years_code_pro",
        "experience_band",
        *CATEGORY_ATTRIBUTES,
        "languages",
        "comp_usd",
        "comp_adjusted",
    )
    return facts.withColumn("languages", F.array_join("languages", LIST_SEPARATOR))


def country_drill_through(
    facts: Facts, country: str = FEATURED_COUNTRY, k: int = 5
) -> DataFrame:
    """Return a country's top `k` responses by adjusted pay, including the cost index used."""
    responses = facts.select(
        "response_id",
        "country_name",
        "sub_region",
        "experience_band",
        "devtype_name",
        "work_mode",
        "comp_usd",
        "col_index",
        "comp_adjusted",
    )
    return (
        responses.where(F.col("country_name") == country)
        .orderBy(F.desc_nulls_first("comp_adjusted"), "response_id")
        .limit(k)
    )


def geography_lookup(
    geography: DataFrame, codes: Sequence[str] = SPOT_CHECK_CODES
) -> DataFrame:
    """Return the geography dimension rows for the given alpha-3 codes, sorted by country name."""
    return (
        geography.where(F.col("alpha3").isin([*codes]))
        .select("country_name", "alpha3", "sub_region", "region", "col_index")
        .orderBy("country_name")
    )
