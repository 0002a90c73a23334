"""Column expressions that convert free-text experience answers to whole years and bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagemart.functions.text import UNKNOWN, parse_number

# Numeric values for the survey's two open-ended ranges.
NAMED_YEARS = {"Less than 1 year": 0, "More than 50 years": 51}

# Experience bands and their inclusive upper bounds. The top band is unbounded.
JUNIOR = "Junior (0-2)"
MID = "Mid (3-5)"
SENIOR = "Senior (6-10)"
EXPERT = "Expert (11+)"
MAX_YEARS_BY_BAND = {JUNIOR: 2, MID: 5, SENIOR: 10}


def whole_years(answer: Column) -> Column:
    """Parse years as a smallint, truncating toward zero. Return null if missing or unparseable."""
    special_cases = [
        F.when(answer == text, years) for text, years in NAMED_YEARS.items()
    ]
    return F.coalesce(*special_cases, parse_number(answer)).try_cast("smallint")


def experience_band(years: Column) -> Column:
    """Bucket years into an experience band, mapping null to 'Unknown'."""
    band = F.when(years.isNull(), UNKNOWN)
    for name, max_years in MAX_YEARS_BY_BAND.items():
        band = band.when(years <= max_years, name)
    return band.otherwise(EXPERT)
