"""Column layouts for the three types of CSV download."""

from collections.abc import Mapping
from dataclasses import dataclass

from wagemart.sources.tables import COST_INDICES

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


@dataclass(frozen=True)
class CsvLayout:
    """The fields to read from a CSV file with a header. Field order and extra fields are ignored.

    Attributes:
        hint: A lowercase file name substring that identifies the data file within its folder.
        columns: Mapping from CSV header to output column name.
        numbers: Columns parsed as doubles. All others except the identifier are strings.
        identifier: Optional ID column that must contain an integer in every record.
    """

    hint: str
    columns: Mapping[str, str]
    numbers: tuple[str, ...] = ()
    identifier: str | None = None


RESPONSES_CSV = CsvLayout(
    hint="public",
    columns={
        "ResponseId": "response_id",
        "Country": "country",
        "ConvertedCompYearly": "converted_comp_yearly",
        "YearsCodePro": "years_code_pro",
        "DevType": "dev_type",
        "EdLevel": "ed_level",
        "OrgSize": "org_size",
        "RemoteWork": "remote_work",
        "Employment": "employment",
        "Industry": "industry",
        "Age": "age",
        "LanguageHaveWorkedWith": "language_have_worked_with",
    },
    numbers=("converted_comp_yearly",),
    identifier="response_id",
)

MASTER_CSV = CsvLayout(
    hint="continent",
    columns={
        "alpha-3": "alpha3",
        "name": "country_name",
        "sub-region": "sub_region",
        "region": "region",
    },
)

COSTS_CSV = CsvLayout(
    hint="cost",
    columns={
        "Country": "country",
        "Cost of Living Index": "cost_of_living_index",
        "Rent Index": "rent_index",
        "Cost of Living Plus Rent Index": "cost_of_living_plus_rent_index",
        "Groceries Index": "groceries_index",
        "Restaurant Price Index": "restaurant_price_index",
        "Local Purchasing Power Index": "local_purchasing_power_index",
    },
    numbers=tuple(COST_INDICES),
)
