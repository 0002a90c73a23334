"""Schemas and readers for the raw tables.

A source folder stores each table as `<name>.parquet`, a single file or a folder of part files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PAY = "converted_comp_yearly"
LANGUAGE_LIST = "language_have_worked_with"
COSTS = "cost_indices"

# Survey answer columns and their data types.
ANSWERS = {
    "country": "string",
    PAY: "double",
    "years_code_pro": "string",
    "dev_type": "string",
    "ed_level": "string",
    "org_size": "string",
    "remote_work": "string",
    "employment": "string",
    "industry": "string",
    "age": "string",
    LANGUAGE_LIST: "string",
    "remarks": "string",
}
ANSWER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ANSWERS.items())

# Price index columns of the cost table, mapped to their shorter warehouse names.
COST_OF_LIVING = "cost_of_living_index"
PURCHASING_POWER = "local_purchasing_power_index"
COST_INDICES = {
    COST_OF_LIVING: "col_index",
    "rent_index": "rent_index",
    "cost_of_living_plus_rent_index": "col_rent_index",
    "groceries_index": "groceries_index",
    "restaurant_price_index": "restaurant_index",
    PURCHASING_POWER: "lpp_index",
}

SCHEMAS = {
    "survey_responses": f"response_id bigint, {ANSWER_SCHEMA}, submitted_at timestamp_ntz",
    "late_responses": (
        "delivery_id bigint, response_id bigint, received_at timestamp_ntz, withdrawn boolean, "
        + ANSWER_SCHEMA
    ),
    **dict.fromkeys(
        ["source_files", "master_files", "cost_files"],
        "file_id bigint, folder string, file_name string, file_text string",
    ),
    "country_master": "alpha3 string, country_name string, sub_region string, region string",
    COSTS: "country string, " + ", ".join(f"{name} double" for name in COST_INDICES),
    "country_aliases": "raw_name string, applies_to string, canonical_name string",
}


def table_path(folder: str, table: str) -> str:
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table from a source folder using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def create_empty_table(spark: SparkSession, table: str) -> DataFrame:
    """Create an empty placeholder for an unused raw table, so the source folder can omit it."""
    columns = (column.split() for column in SCHEMAS[table].split(","))
    return (
        spark.range(1)
        .limit(0)
        .selectExpr(*[f"CAST(NULL AS {t}) AS {c}" for c, t in columns])
    )


@dataclass(frozen=True)
class Sources:
    """The input DataFrames for a load. Use `dataclasses.replace` to override an input."""

    responses: DataFrame
    master: DataFrame
    costs: DataFrame
    aliases: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        responses_df: DataFrame | None = None,
        *,
        priced: bool = True,
    ) -> "Sources":
        """Read the tables in a source folder, which can omit responses if `responses_df` is given.

        If `priced` is False, the cost table is not read and no country has a cost index.
        """
        if responses_df is None:
            responses_df = read_table(spark, folder, "survey_responses")
        costs_df = (
            read_table(spark, folder, COSTS)
            if priced
            else create_empty_table(spark, COSTS)
        )
        return cls(
            responses_df,
            master=read_table(spark, folder, "country_master"),
            costs=costs_df,
            aliases=read_table(spark, folder, "country_aliases"),
        )
