"""Default country name aliases for loads that have no `country_aliases` table."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps country names in the public survey export and the cost table to the master's canonical names.
STANDARD_ALIASES = {
    "survey": {
        "Bosnia and Herzegovina": "Bosnia And Herzegovina",
        "Cape Verde": "Cabo Verde",
        "Congo, Republic of the...": "Congo",
        "Côte d'Ivoire": "Côte D'Ivoire",
        "Democratic People's Republic of Korea": "North Korea",
        "Democratic Republic of the Congo": "Congo (Democratic Republic Of The)",
        "Hong Kong (S.A.R.)": "Hong Kong",
        "Iran, Islamic Republic of...": "Iran",
        "Lao People's Democratic Republic": "Laos",
        "Libyan Arab Jamahiriya": "Libya",
        "Palestine": "Palestine, State of",
        "Republic of Korea": "Korea, Republic of",
        "Republic of Moldova": "Moldova",
        "Republic of North Macedonia": "Macedonia",
        "Russian Federation": "Russia",
        "Syrian Arab Republic": "Syria",
        "United Kingdom of Great Britain and Northern Ireland": "United Kingdom",
        "United Republic of Tanzania": "Tanzania",
        "United States of America": "United States",
        "Venezuela, Bolivarian Republic of...": "Venezuela",
        "Viet Nam": "Vietnam",
    },
    "cost": {
        "Hong Kong (China)": "Hong Kong",
        "North Macedonia": "Macedonia",
        "Palestine": "Palestine, State of",
        "South Korea": "Korea, Republic of",
        "Trinidad And Tobago": "Trinidad and Tobago",
    },
}


def create_standard_aliases(spark: SparkSession) -> DataFrame:
    """Return `STANDARD_ALIASES` as a DataFrame with the `country_aliases` schema."""
    rows = [
        {"raw_name": raw_name, "applies_to": source, "canonical_name": canonical_name}
        for source, aliases in STANDARD_ALIASES.items()
        for raw_name, canonical_name in aliases.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
