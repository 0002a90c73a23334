"""Reports comparing remote and in-person pay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.facts import IN_PERSON, MIN_FACTS, REMOTE, Facts
from wagemart.operators.grouping import LEVEL
from wagemart.reports.median_pay import round_to_dollars, median_pay

_COMPARED_WORK_MODES = {"remote": REMOTE, "inperson": IN_PERSON}
_WORK_MODE_FILTER = {"work_mode": [REMOTE, IN_PERSON]}


def _pivot_work_modes(medians: DataFrame, keys: Sequence[str], min_n: int) -> DataFrame:
    """Pivot the two work modes into columns for groups where both have at least `min_n` facts."""
    count_exprs, median_exprs = [], []
    for suffix, mode in _COMPARED_WORK_MODES.items():
        is_mode = F.col("work_mode") == mode
        count_exprs.append(
            F.sum(F.when(is_mode, F.col("n")).otherwise(0)).alias(f"n_{suffix}")
        )
        median_exprs.append(
            F.max(F.when(is_mode, F.col("median_adj"))).alias(f"median_{suffix}")
        )
    pivoted = medians.groupBy(*keys).agg(*count_exprs, *median_exprs)
    return pivoted.where(F.least("n_remote", "n_inperson") >= min_n)


def remote_vs_inperson(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Return remote and in-person counts and medians for regions with at least `min_n` of each."""
    medians = median_pay(facts, ["region", "work_mode"], where=_WORK_MODE_FILTER)
    pivoted = round_to_dollars(_pivot_work_modes(medians, ["region"], min_n))
    return pivoted.orderBy(F.desc("median_remote"), "region")


def remote_vs_inperson_all(facts: Facts) -> DataFrame:
    """Return remote and in-person median pay for every region with facts.

    Regions with no remote workers sort first.
    """
    pivoted = _pivot_work_modes(
        median_pay(facts, ["region", "work_mode"]), ["region"], min_n=0
    )
    rounded = round_to_dollars(pivoted.drop("n_remote", "n_inperson"))
    return rounded.orderBy(F.desc_nulls_first("median_remote"), "region")


def compute_remote_premium(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Compute the percentage premium of remote over in-person pay, per region and per country.

    Regional premiums are confounded by which countries remote workers live in; country-level
    premiums are not.
    """
    keys = ["region", "country_name"]
    grouping_sets = [("region", "work_mode"), (*keys, "work_mode")]
    medians = median_pay(
        facts, [*keys, "work_mode"], where=_WORK_MODE_FILTER, sets=grouping_sets
    )
    premium_expr = (
        "100 * (try_divide(median_remote, median_inperson) - 1) AS premium_percent"
    )
    pivoted = _pivot_work_modes(medians, [LEVEL, *keys], min_n)
    return pivoted.selectExpr(*keys, "n_remote", "n_inperson", premium_expr)
