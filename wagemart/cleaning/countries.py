"""Reconcile country names across the master table, the survey responses and the cost table.

Names are matched exactly after stripping whitespace. Aliases are applied once, never chained.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.rules import CleaningRules
from wagemart.functions.text import strip
from wagemart.sources.tables import COST_INDICES, Sources

SURVEY_ALIASES = "survey"
COST_ALIASES = "cost"


def is_excluded(excluded_names: Sequence[str]) -> Column:
    """Check whether the raw, unstripped `country` is in `excluded_names`. Null yields false."""
    return F.coalesce(F.col("country").isin(*excluded_names), F.lit(False))


def patch_master(master: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return all master rows, with country names stripped and known mislabelled ones corrected."""
    name = strip("country_name")
    for code, corrected_name in rules.master_names.items():
        name = F.when(F.col("alpha3") == code, corrected_name).otherwise(name)
    return master.withColumn("country_name", name)


def get_valid_countries(master: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the corrected master rows that have both a region and a sub-region."""
    return patch_master(master, rules).where(
        "sub_region IS NOT NULL AND region IS NOT NULL"
    )


def get_source_aliases(aliases: DataFrame, source: str) -> DataFrame:
    """Return the aliases that apply to `source`, as `spelling` and `canonical_name`."""
    source_aliases = aliases.where(f"applies_to = '{source}'")
    return source_aliases.selectExpr("raw_name AS spelling", "canonical_name")


def with_canonical_name(df: DataFrame, aliases: DataFrame, source: str) -> DataFrame:
    """Add `spelling` (stripped `country`), `country_canon` (one alias lookup) and `aliased`."""
    return (
        df.withColumn("spelling", strip("country"))
        .join(get_source_aliases(aliases, source), "spelling", "left")
        .selectExpr(
            "* EXCEPT (canonical_name)",
            "coalesce(canonical_name, spelling) AS country_canon",
            "canonical_name IS NOT NULL AS aliased",
        )
    )


def normalize_costs(sources: Sources, rules: CleaningRules) -> DataFrame:
    """Return the unrounded cost indices by canonical `country_name`, with NaN replaced by null."""
    included_costs = sources.costs.where(~is_excluded(rules.excluded_cost_rows))
    indices = [f"nanvl({index}, NULL) AS {index}" for index in COST_INDICES]
    canonical_costs = with_canonical_name(included_costs, sources.aliases, COST_ALIASES)
    return canonical_costs.selectExpr("country_canon AS country_name", *indices)


def join_country_costs(sources: Sources, rules: CleaningRules) -> DataFrame:
    """Left join valid countries to their unrounded cost indices and assign a `geography_key`.

    A country that matches multiple cost rows is duplicated: `copies` counts its rows and
    `first_copy` flags one of them. Both tables have about one row per country regardless of the
    number of responses, so the join and key assignment run in a single task.
    """
    return (
        get_valid_countries(sources.master, rules)
        .coalesce(1)
        .join(normalize_costs(sources, rules).coalesce(1), "country_name", "left")
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY country_name) AS copies",
            "row_number() OVER (PARTITION BY country_name ORDER BY alpha3) = 1 AS first_copy",
        )
        .coalesce(1)
        .sortWithinPartitions("country_name")
        .selectExpr("int(monotonically_increasing_id() + 1) AS geography_key", "*")
    )


def checked_cost_index(index: str) -> Column:
    """Return a `join_country_costs` index column that raises if evaluated on a duplicate match."""
    error_sql = (
        "raise_error(concat('More than one cost row stands for ', country_name))"
    )
    return F.expr(f"if(copies > 1, {error_sql}, {index})")
