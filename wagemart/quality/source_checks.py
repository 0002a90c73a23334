"""Count source records that would violate warehouse constraints or be dropped during a load.

Each check returns one row per rule, including rules with no violations, and never raises on
invalid values.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.countries import (
    COST_ALIASES,
    SURVEY_ALIASES,
    get_valid_countries,
    patch_master,
    with_canonical_name,
)
from wagemart.cleaning.responses import HAS_PAY
from wagemart.cleaning.rules import DEFAULT_RULES, CleaningRules
from wagemart.functions.experience import whole_years
from wagemart.functions.money import CENTS_LIMIT, to_cents
from wagemart.functions.text import list_entries
from wagemart.operators.constraints import ForeignKey, RowRule, UniqueKey, check_rules
from wagemart.operators.measuring import prepare_lookup_table
from wagemart.sources.tables import (
    COST_INDICES,
    COST_OF_LIVING,
    LANGUAGE_LIST,
    PAY,
    Sources,
)
from wagemart.warehouse.published import Warehouse
from wagemart.warehouse.schema import CODE_LENGTH, INDEX_TYPE, TABLES

RESPONSES = "survey_responses"
MASTER = "country_master"
COSTS = "cost_indices"
ALIASES = "country_aliases"
DELIVERIES = "late_responses"

REQUIRED_COLUMNS = {
    RESPONSES: ("response_id", "country", PAY),
    MASTER: ("alpha3", "country_name", "sub_region", "region"),
    COSTS: ("country", COST_OF_LIVING),
}


def check_missing_values(sources: Sources) -> DataFrame:
    """Count nulls (and NaNs in doubles) in required columns. Blank strings count as present."""
    tables = {
        RESPONSES: sources.responses,
        MASTER: sources.master,
        COSTS: sources.costs,
    }
    rules = []
    for table, columns in REQUIRED_COLUMNS.items():
        dtypes = dict(tables[table].dtypes)
        for column in columns:
            value_expr = (
                f"nanvl({column}, NULL)" if dtypes[column] == "double" else column
            )
            rules.append(RowRule(table, column, f"{value_expr} IS NULL"))
    return check_rules(tables, rules).drop("surplus")


def check_value_domains(sources: Sources) -> DataFrame:
    """Count non-missing values that violate the warehouse's length, range or precision limits."""
    parsed_cols = {
        "cents": to_cents(F.col(PAY)),
        "years": whole_years(F.col("years_code_pro")),
    }
    tables = {
        RESPONSES: sources.responses.withColumns(parsed_cols),
        MASTER: sources.master,
        COSTS: sources.costs,
    }
    rules = [
        RowRule(RESPONSES, PAY, f"abs(cents) >= {CENTS_LIMIT}", HAS_PAY),
        RowRule(
            RESPONSES, "years_code_pro", "years IS NULL", "years_code_pro IS NOT NULL"
        ),
        RowRule(
            MASTER, "alpha3", f"length(alpha3) > {CODE_LENGTH}", "alpha3 IS NOT NULL"
        ),
    ]
    for index_col in COST_INDICES:
        is_invalid = (
            f"{index_col} <= 0 OR try_cast({index_col} AS {INDEX_TYPE}) IS NULL"
        )
        rules.append(
            RowRule(
                COSTS, index_col, is_invalid, f"nanvl({index_col}, NULL) IS NOT NULL"
            )
        )
    return check_rules(tables, rules).drop("surplus")


def check_duplicate_keys(
    sources: Sources, deliveries: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count duplicate values in keys that the warehouse requires to be unique."""
    languages_table = f"{RESPONSES}/languages"
    language = F.explode(list_entries(LANGUAGE_LIST)).alias("language")
    tables = {
        RESPONSES: sources.responses,
        languages_table: sources.responses.select("response_id", language),
        DELIVERIES: deliveries,
        MASTER: patch_master(sources.master, rules),
        COSTS: with_canonical_name(sources.costs, sources.aliases, COST_ALIASES),
    }
    unique_keys = [
        UniqueKey(RESPONSES, "response_id", ("response_id",)),
        UniqueKey(languages_table, "response_language", ("response_id", "language")),
        UniqueKey(DELIVERIES, "delivery_id", ("delivery_id",)),
        UniqueKey(MASTER, "alpha3", ("alpha3",)),
        UniqueKey(MASTER, "country_name", ("country_name",)),
        UniqueKey(COSTS, "country", ("country_canon",)),
    ]
    return check_rules(tables, unique_keys)


def check_referential_integrity(
    warehouse: Warehouse,
    sources: Sources,
    deliveries: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count orphaned rows for the warehouse's eleven foreign keys and for source references."""
    tables = {
        **{table.name: warehouse.table(table) for table in TABLES},
        RESPONSES: with_canonical_name(
            sources.responses, prepare_lookup_table(sources.aliases), SURVEY_ALIASES
        ),
        COSTS: with_canonical_name(sources.costs, sources.aliases, COST_ALIASES),
        ALIASES: sources.aliases,
        MASTER: get_valid_countries(sources.master, rules),
        # Check only withdrawals: any other delivery with an unknown ID is a new response.
        DELIVERIES: deliveries.where("withdrawn"),
    }
    warehouse_fks = [
        rule
        for table in TABLES
        for rule in table.rules()
        if isinstance(rule, ForeignKey)
    ]
    foreign_keys = [
        *[replace(key, name=key.column) for key in warehouse_fks],
        ForeignKey(RESPONSES, "country", "country_canon", MASTER, "country_name"),
        ForeignKey(COSTS, "country", "country_canon", MASTER, "country_name"),
        ForeignKey(ALIASES, "canonical_name", "canonical_name", MASTER, "country_name"),
        ForeignKey(DELIVERIES, "response_id", "response_id", RESPONSES, "response_id"),
    ]
    return check_rules(tables, foreign_keys).drop("surplus")
