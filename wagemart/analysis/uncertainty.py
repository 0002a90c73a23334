"""Estimate the sampling uncertainty of each country's median pay and rank."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemart.facts import ADJUSTED_CENTS, MIN_FACTS, Facts
from wagemart.functions.money import from_cents
from wagemart.operators.measuring import checkpoint
from wagemart.operators.quantiles import rank_distinct_values, covers_position_sql
from wagemart.operators.ranking import rank_descending

COUNTRY = "country_name"


def _rank_pay_by_country(facts: Facts, condition: str, min_n: int) -> DataFrame:
    df = facts.adjusted(COUNTRY, ADJUSTED_CENTS)
    return rank_distinct_values(
        df, [COUNTRY], ADJUSTED_CENTS, condition, min_n=min_n, max_rows=facts.max_rows
    )


def median_intervals(facts: Facts, min_n: int = MIN_FACTS) -> DataFrame:
    """Compute a distribution-free ~95% confidence interval and a rank range for each median.

    The bounds are the order statistics sqrt(n) positions on either side of the median. The best and
    worst ranks come from one descending pass over the bounds, two rows per country.
    """
    offset = "greatest(floor(total / 2 - sqrt(total)), 1)"
    is_bound = f"{covers_position_sql(f'{offset} - 1')} OR {covers_position_sql(f'total - {offset}')}"
    bounds = (
        _rank_pay_by_country(facts, is_bound, min_n)
        .groupBy(COUNTRY, F.col("total").alias("n"))
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .unpivot([COUNTRY, "n"], ["low", "high"], "side", "cents")
    )
    # Upper bounds sort first on ties, so intervals that share an endpoint count as overlapping.
    descending_window = Window.orderBy(F.desc("cents"), "side")
    is_low = F.col("side") == "low"
    best_rank = F.when(~is_low, 1 + F.count_if(is_low).over(descending_window))
    worst_rank = F.when(is_low, F.count_if(~is_low).over(descending_window))
    return (
        bounds.withColumns({"best_rank": best_rank, "worst_rank": worst_rank})
        .groupBy(COUNTRY, "n")
        .agg(
            from_cents(F.min("cents")).alias("median_low"),
            from_cents(F.max("cents")).alias("median_high"),
            F.max("best_rank").alias("best_rank"),
            F.max("worst_rank").alias("worst_rank"),
        )
    )


def bootstrap_rank_stability(
    facts: Facts,
    top: int = 10,
    resamples: int = 1000,
    seed: int = 0,
    min_n: int = MIN_FACTS,
) -> DataFrame:
    """Compute the share of bootstrap resamples in which each country's median ranks within `top`.

    The facts themselves are not resampled. A resample's median is the original value at a sorted
    position with a known distribution, so positions are sampled instead. This takes the same time
    for any number of facts, and only values within eight standard deviations of the middle
    position are looked up.
    """
    min_pos = "greatest(floor(total / 2 - 4 * sqrt(total)), 0)"
    max_pos = "least(ceil(total / 2 + 4 * sqrt(total)), total - 1)"
    near_median = f"below <= {max_pos} AND below + weight > {min_pos}"
    ranked_pay = checkpoint(_rank_pay_by_country(facts, near_median, min_n)).frame
    positions = (
        f"sequence(greatest(below, {min_pos}), least(below + weight - 1, {max_pos}))"
    )
    pay_by_position = ranked_pay.selectExpr(
        COUNTRY, "value", f"explode({positions}) AS position"
    )

    draws = _sample_median_positions(
        ranked_pay.select(COUNTRY, "total").distinct(), resamples, seed
    )
    return (
        draws.withColumn(
            "position", F.expr(f"least(greatest(position, {min_pos}), {max_pos})")
        )
        .join(pay_by_position, [COUNTRY, "position"])
        .repartition("resample")
        .groupBy("resample", COUNTRY, F.col("total").alias("n"))
        .agg(F.avg("value").alias("median"))
        .withColumn("on_top", rank_descending("median", "resample") <= top)
        .groupBy(COUNTRY, "n")
        .agg((F.count_if("on_top") / resamples).alias("top_ten_chance"))
    )


def _sample_median_positions(
    countries: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """Sample the positions of the two middle draws, returning two rows per country and resample.

    The k-th smallest of n uniform draws is Beta(k, n - k + 1), a ratio of gamma variables; the next
    one is the minimum of the n - k above it. Draws are hash-based, so retries are deterministic.
    """

    def sample_uniform(stream: str) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{seed}/{stream}"), COUNTRY, "resample"), 12
        )
        return (bits + 0.5) / 2**52

    def sample_gamma(shape: Column, stream: str) -> Column:
        """Sample a gamma variate with the Wilson-Hilferty approximation, accurate for shape > 5."""
        angle = 2 * math.pi * sample_uniform(f"{stream} angle")
        normal = F.sqrt(-2 * F.log(sample_uniform(f"{stream} radius"))) * F.cos(angle)
        cube_root = 1 - 1 / (9 * shape) + normal / (3 * F.sqrt(shape))
        return shape * F.greatest(cube_root, F.lit(1e-9)) ** 3

    n, lower = F.col("total"), F.col("lower")
    k = F.ceil(n / 2)
    gap = (1 - lower) * (1 - sample_uniform("gap") ** F.try_divide(F.lit(1), n - k))
    upper = lower + F.when(n % 2 == 0, gap).otherwise(0)
    return (
        countries.withColumn(
            "resample", F.expr(f"explode(sequence(1, {int(resamples)}))")
        )
        .withColumn(
            "lower",
            1 / (1 + sample_gamma(n - k + 1, "above") / sample_gamma(k, "below")),
        )
        .withColumn(
            "position", F.explode(F.array(F.floor(n * lower), F.floor(n * upper)))
        )
    )
