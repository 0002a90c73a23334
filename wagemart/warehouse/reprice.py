"""Apply an updated cost-of-living table to a published warehouse without rereading responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.countries import join_country_costs
from wagemart.cleaning.rules import DEFAULT_RULES, CleaningRules
from wagemart.functions.money import adjust_by_index, to_cents
from wagemart.operators.measuring import checkpoint
from wagemart.sources.tables import COST_OF_LIVING, Sources, create_empty_table
from wagemart.warehouse.dimensions import build_geography_dimension
from wagemart.warehouse.load import publish, validate, validate_countries
from wagemart.warehouse.published import Warehouse
from wagemart.warehouse.schema import FACT, GEOGRAPHY, TABLES, UNROUNDED_PAY


def reprice_warehouse(
    target: str,
    costs_df: DataFrame,
    aliases_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> Warehouse:
    """Publish and return a warehouse version equivalent to a full refresh with `costs_df`.

    Only the geography and fact tables are rewritten; the rest are shared with the previous
    version. If either violates a constraint, `LoadRejected` is raised and nothing changes.
    """
    spark = costs_df.sparkSession
    warehouse = Warehouse(spark, target)
    master_df = warehouse.table(GEOGRAPHY).select(
        "alpha3", "country_name", "sub_region", "region"
    )
    sources = Sources(
        create_empty_table(spark, "survey_responses"), master_df, costs_df, aliases_df
    )
    countries = checkpoint(join_country_costs(sources, rules))
    geography_df = build_geography_dimension(countries.frame)
    validate_countries(geography_df, aliases_df)

    pay = F.coalesce("pay", F.col("comp_usd").cast("double"))
    fact_df = (
        warehouse.table(FACT)
        .join(warehouse.measured(UNROUNDED_PAY).join_side, FACT.key, "left")
        .join(
            countries.join_side.select(GEOGRAPHY.key, COST_OF_LIVING),
            GEOGRAPHY.key,
            "left",
        )
        .withColumn(
            "comp_adjusted", to_cents(adjust_by_index(pay, F.col(COST_OF_LIVING))) / 100
        )
        .select(*FACT.columns)
    )
    updated_tables = {GEOGRAPHY.name: geography_df, FACT.name: fact_df}
    validate(
        {table.name: warehouse.table(table) for table in TABLES} | updated_tables,
        FACT.rules(),
    )
    return publish(spark, updated_tables, target, amend=True)
