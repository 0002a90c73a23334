"""Column expressions for trimming free text and parsing delimited lists and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
LIST_SEPARATOR = ";"

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL_NUMBER = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def strip(text: Column | str) -> Column:
    """Trim Unicode whitespace from both ends. Spark's `trim` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def category(answer: Column | str) -> Column:
    """Trim an answer for use as a dimension value, mapping null to 'Unknown' and blank to ''."""
    return F.coalesce(strip(answer), F.lit(UNKNOWN))


def list_entries(text: Column | str) -> Column:
    """Split on ';' into trimmed, non-empty entries, keeping duplicates. Null yields `[]`."""
    entries = F.split(F.coalesce(text, F.lit("")), LIST_SEPARATOR)
    return F.array_remove(F.transform(entries, strip), "")


def entry_set(text: Column | str) -> Column:
    """Return the distinct entries of a ';'-separated list, sorted by code point."""
    return F.sort_array(F.array_distinct(list_entries(text)))


def parse_number(text: Column | str) -> Column:
    """Parse a decimal with optional sign, exponent and whitespace as a double; null if invalid.

    A plain cast would also accept 'NaN', 'Infinity', '5d' and hexadecimal floats.
    """
    return _cast_matching(strip(text), _DECIMAL_NUMBER, "double")


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer with optional sign and whitespace; null if invalid or out of range."""
    return _cast_matching(strip(text), _INTEGER, "bigint")


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(pattern), text.try_cast(data_type))
