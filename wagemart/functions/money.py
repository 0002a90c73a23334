"""Column expressions for monetary amounts.

Amounts are stored as decimal(12,2), while calculations use whole cents as doubles. The mean of two
whole numbers is exact, so median ties and rounding are deterministic across runs and engines.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(12,2)"
CENTS_LIMIT = 10**12


def nan_as_null(column: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so it would pass a `> 0` test."""
    return F.nanvl(column, F.lit(None))


def to_cents(dollars: Column) -> Column:
    """Convert dollars to whole cents as a double, rounding half to even."""
    return F.rint(dollars * 100)


def from_cents(cents: Column) -> Column:
    """Whole cents as a decimal(12,2) amount. An amount that does not fit fails the job."""
    amount = (cents.cast("bigint") * Decimal("0.01")).cast(MONEY_TYPE)
    overflow_error = F.raise_error(
        F.format_string(f"%s cents do not fit {MONEY_TYPE}", cents)
    )
    return F.when(F.abs(cents) >= CENTS_LIMIT, overflow_error).otherwise(amount)


def adjust_by_index(pay: Column, cost_index: Column) -> Column:
    """Adjust pay for cost of living (base index 100). Return null unless the index is positive."""
    return F.when(nan_as_null(cost_index) > 0, pay / (cost_index / 100))


def whole_dollars(dollars: Column | str) -> Column:
    """Round to whole dollars for reporting, with ties rounded away from zero."""
    return F.round(dollars).cast("bigint")
