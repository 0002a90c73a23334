"""Jobs that return one cleaned or modelled table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wagemart.cleaning import responses
from wagemart.cleaning.countries import join_country_costs
from wagemart.cleaning.responses import CleanSurvey
from wagemart.cleaning.rules import DEFAULT_RULES
from wagemart.plans.inputs import open_warehouse
from wagemart.reports.extracts import denormalize_star
from wagemart.sources.tables import Sources, create_empty_table, read_table
from wagemart.warehouse.dimensions import (
    AnswerDimensions,
    answer_columns,
    build_geography_dimension,
)
from wagemart.warehouse.published import FACT_GEO_VIEW, Warehouse, join_fact_geography
from wagemart.warehouse.schema import (
    BRIDGE,
    CATEGORY_DIMENSIONS,
    EXPERIENCE,
    FACT,
    GEOGRAPHY,
    LANGUAGE,
    Table,
)
from wagemart.warehouse.star import Star


def clean_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the responses that pass every cleaning rule, with nominal and adjusted pay."""
    survey = CleanSurvey.read(spark, folder)
    return survey.select("response_id", "country_name", "comp_usd", "comp_adjusted")


def normalize_years(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize experience to whole years and a band, flagging unparseable answers."""
    return responses.normalize_years(read_table(spark, folder, "survey_responses"))


def distinct_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate to one row per respondent, with its occurrence count in the export."""
    return responses.deduplicate_responses(
        read_table(spark, folder, "survey_responses")
    )


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return the geography dimension: the repaired master joined to the cost-of-living table."""
    if Warehouse.exists(spark, folder):
        return Warehouse(spark, folder).table(GEOGRAPHY)
    sources = Sources.read(spark, folder, create_empty_table(spark, "survey_responses"))
    countries = join_country_costs(sources, DEFAULT_RULES)
    return GEOGRAPHY.conform(build_geography_dimension(countries))


def dim_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Build the experience dimension: distinct years of experience in the facts, with bands."""
    return EXPERIENCE.conform(
        _dimensions(spark, folder, EXPERIENCE).table(EXPERIENCE).frame
    )


def dim_language(spark: SparkSession, folder: str) -> DataFrame:
    """Build the language dimension from the distinct languages in the facts."""
    return LANGUAGE.conform(_dimensions(spark, folder, LANGUAGE).table(LANGUAGE).frame)


def dim_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Return the members and keys of the seven single-attribute dimensions."""
    return _dimensions(spark, folder, *CATEGORY_DIMENSIONS).members()


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table: dense surrogate key, source id, nine foreign keys and two measures."""
    return FACT.conform(Star(CleanSurvey.read(spark, folder)).fact)


def bridge_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the many-to-many bridge table between facts and languages."""
    return BRIDGE.conform(
        Star(CleanSurvey.read(spark, folder, priced=False), [LANGUAGE]).bridge
    )


def fact_geo_view(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return a temp view of the facts that have adjusted pay, joined to geography."""
    survey = CleanSurvey.read(spark, folder)
    geography_df = GEOGRAPHY.conform(build_geography_dimension(survey.countries.frame))
    geography = replace(survey.countries, frame=geography_df)
    join_fact_geography(
        FACT.conform(Star(survey).fact), geography
    ).createOrReplaceTempView(FACT_GEO_VIEW)
    return spark.table(FACT_GEO_VIEW)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize the stored star schema into one wide row per fact."""
    return denormalize_star(open_warehouse(spark, folder))


def _dimensions(
    spark: SparkSession, folder: str, *dimensions: Table
) -> AnswerDimensions:
    answers_df = CleanSurvey.read(spark, folder, priced=False).select(
        *answer_columns(dimensions)
    )
    return AnswerDimensions(answers_df, dimensions)
