"""Reconcile country names, report unmatched records and suggest aliases to recover them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.countries import (
    COST_ALIASES,
    SURVEY_ALIASES,
    get_source_aliases,
    normalize_costs,
    is_excluded,
    get_valid_countries,
    patch_master,
    with_canonical_name,
)
from wagemart.cleaning.responses import CleanSurvey
from wagemart.cleaning.rules import DEFAULT_RULES, CleaningRules
from wagemart.functions.text import strip
from wagemart.operators.fuzzy import edit_distance_join
from wagemart.operators.measuring import checkpoint
from wagemart.sources.tables import COST_OF_LIVING, Sources


def reconcile_country_spellings(
    sources: Sources, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the match outcome of each raw country spelling in the responses and the cost table."""

    def count_spellings(
        df: DataFrame, source: str, excluded: tuple[str, ...]
    ) -> DataFrame:
        counts = (
            df.where("country IS NOT NULL")
            .groupBy("country")
            .agg(F.count("*").alias("n"))
        )
        tag_cols = {"applies_to": F.lit(source), "excluded": is_excluded(excluded)}
        return with_canonical_name(counts, sources.aliases, source).withColumns(
            tag_cols
        )

    valid_countries = get_valid_countries(sources.master, rules)
    valid_countries = valid_countries.selectExpr(
        "country_name AS country_canon", "true AS listed"
    )
    outcome = (
        F.when(F.col("excluded"), "excluded")
        .when(F.isnull("listed"), "unmatched")
        .when(F.col("aliased"), "aliased")
        .otherwise("direct")
    )
    return (
        count_spellings(sources.responses, SURVEY_ALIASES, rules.excluded_places)
        .unionByName(
            count_spellings(sources.costs, COST_ALIASES, rules.excluded_cost_rows)
        )
        .join(valid_countries, "country_canon", "left")
        .withColumn("outcome", outcome)
        .selectExpr(
            "applies_to", "country AS raw_name", "country_canon", "outcome", "n"
        )
    )


def alias_suggestions(survey: CleanSurvey, max_distance: int = 2) -> DataFrame:
    """Suggest the nearest country within `max_distance` edits, if any, for each unmatched spelling.

    Matching is case-insensitive and considers known aliases as well as country names.
    """
    unmatched = survey.located.where("country_name IS NULL AND spelling <> ''")
    unmatched = unmatched.where(~F.col("spelling").isin(*survey.rules.excluded_places))
    spellings = checkpoint(
        unmatched.groupBy("spelling").agg(F.count("*").alias("responses"))
    ).frame

    candidates = _get_known_spellings(survey).selectExpr(
        "lower(spelling) AS known", "country_name"
    )
    normalized = spellings.selectExpr("spelling", "lower(spelling) AS typed")
    best_matches = (
        edit_distance_join(normalized, "typed", candidates, "known", max_distance)
        .groupBy("spelling")
        .agg(F.min(F.struct("distance", "country_name")).alias("nearest"))
    )
    return spellings.join(best_matches, "spelling", "left").selectExpr(
        "spelling",
        "responses",
        "nearest.country_name AS suggestion",
        "nearest.distance",
    )


def _get_known_spellings(survey: CleanSurvey) -> DataFrame:
    """Map each known `spelling` to a valid country. Aliases take precedence over country names."""
    countries = survey.countries.frame.select("country_name")
    aliases = get_source_aliases(survey.sources.aliases, SURVEY_ALIASES).toDF(
        "spelling", "country_name"
    )
    canonical_names = countries.withColumn("spelling", F.col("country_name"))
    return canonical_names.join(aliases, "spelling", "left_anti").unionByName(
        aliases.join(countries, "country_name", "left_semi")
    )


def compute_cost_index_coverage(survey: CleanSurvey) -> DataFrame:
    """Return the cost index status and fact count per country, including unmatched cost rows."""
    sources, rules = survey.sources, survey.rules
    valid_countries = get_valid_countries(sources.master, rules).selectExpr(
        "country_name", "true AS listed"
    )
    costs = normalize_costs(sources, rules).selectExpr(
        "country_name", f"({COST_OF_LIVING} > 0) IS TRUE AS usable"
    )
    facts = survey.select("country_name").withColumn("fact", F.lit(True))
    status = (
        F.when(F.count("listed") == 0, "not_in_geography")
        .when(F.count("usable") == 0, "no_cost_row")
        .when(F.max("usable"), "covered")
        .otherwise("no_index")
    )
    return (
        facts.unionByName(valid_countries, allowMissingColumns=True)
        .unionByName(costs, allowMissingColumns=True)
        .groupBy("country_name")
        .agg(status.alias("status"), F.count("fact").alias("facts"))
    )


def find_master_repairs(
    sources: Sources, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the country master rows that a load alters, with the `responses` count for each.

    `repair` is 'dropped' for an incomplete hierarchy, 'renamed' for a changed name, or 'stripped'
    if only whitespace was removed.
    """
    master = patch_master(
        sources.master.withColumn("raw_name", F.col("country_name")), rules
    )
    repair = (
        F.when(F.isnull("sub_region") | F.isnull("region"), "dropped")
        .when(F.col("country_name") != strip("raw_name"), "renamed")
        .when(F.col("country_name") != F.col("raw_name"), "stripped")
    )
    spelling_counts = sources.responses.groupBy("country").count()
    response_counts = (
        with_canonical_name(spelling_counts, sources.aliases, SURVEY_ALIASES)
        .groupBy(F.col("country_canon").alias("country_name"))
        .agg(F.sum("count").alias("responses"))
    )
    return (
        master.withColumn("repair", repair)
        .where("repair IS NOT NULL")
        .join(response_counts, "country_name", "left")
        .selectExpr(
            "alpha3",
            "raw_name",
            "country_name",
            "repair",
            "nvl(responses, 0) responses",
        )
    )
