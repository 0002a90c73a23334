"""Rank countries after reweighting each to the global distribution of experience and work mode.

Raking (iterative proportional fitting) assigns the same weight to all facts in a (country, band,
mode) cell. It therefore runs on the cell counts, at most fifteen per country, and the facts are
scanned only to count them and to compute the weighted median.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemart.facts import ADJUSTED_CENTS, IN_PERSON, MIN_FACTS, REMOTE, Facts
from wagemart.functions.money import from_cents
from wagemart.operators.measuring import checkpoint
from wagemart.operators.quantiles import rank_distinct_values
from wagemart.operators.ranking import rank_descending

COUNTRY = "country_name"
MARGINS = ("experience_band", "work_mode")

# Slightly below 0.5, so floating-point error in summed weights cannot affect an exact 50/50 split.
_HALF_WITH_TOLERANCE = 0.499999999


def raked_country_ranking(
    facts: Facts, sweeps: int = 20, min_n: int = MIN_FACTS
) -> DataFrame:
    """Return each country's weighted median adjusted pay, rank and Kish effective sample size."""
    mode = F.col("work_mode")
    df = facts.adjusted(COUNTRY, *MARGINS, ADJUSTED_CENTS).withColumn(
        "work_mode", F.when(mode.isin(REMOTE, IN_PERSON), mode).otherwise("Other")
    )
    cells = checkpoint(_compute_cell_weights(df, sweeps, min_n))
    sample_sizes = cells.frame.groupBy(COUNTRY).agg(
        F.expr("sum(n) AS n"),
        F.expr(
            "pow(sum(n * fact_weight), 2) / sum(n * fact_weight * fact_weight) AS effective_n"
        ),
    )

    ranked_pay = rank_distinct_values(
        df.join(cells.join_side, [COUNTRY, *MARGINS]),
        [COUNTRY],
        ADJUSTED_CENTS,
        f"below <= total / 2 AND below + weight >= {2 * _HALF_WITH_TOLERANCE - 0.5} * total",
        weight="fact_weight",
        max_rows=facts.max_rows,
    )
    median = from_cents(F.min("value")).alias("median_raked")
    medians = (
        ranked_pay.where(f"below + weight >= {_HALF_WITH_TOLERANCE} * total")
        .groupBy(COUNTRY)
        .agg(median)
    )
    return sample_sizes.join(medians, COUNTRY).withColumn(
        "rank_raked", rank_descending("median_raked")
    )


def _compute_cell_weights(df: DataFrame, sweeps: int, min_n: int) -> DataFrame:
    """Compute the fact count `n` and the `fact_weight` for each cell of each qualifying country."""
    counts = df.groupBy(COUNTRY, *MARGINS).agg(F.count("*").alias("n"))
    total_count = F.sum("n").over(Window.partitionBy())
    targets = [
        F.sum("n").over(Window.partitionBy(margin)) / total_count for margin in MARGINS
    ]
    cell = F.struct(
        F.array(*MARGINS).alias("members"), "targets", "n", F.expr("double(n) AS mass")
    )
    countries = (
        counts.withColumn("targets", F.array(*targets))
        .groupBy(COUNTRY)
        .agg(
            F.sum("n").alias("facts"), F.sort_array(F.collect_list(cell)).alias("cells")
        )
        .where(F.col("facts") >= min_n)
    )
    steps = F.flatten(F.array_repeat(F.lit([*range(len(MARGINS))]), sweeps))
    return countries.select(
        COUNTRY, F.inline(F.aggregate(steps, "cells", _fit_margin))
    ).selectExpr(
        COUNTRY,
        *[f"members[{index}] AS {margin}" for index, margin in enumerate(MARGINS)],
        "n",
        "mass / n AS fact_weight",
    )


def _fit_margin(cells: Column, margin: Column) -> Column:
    """Rescale a country's cells so that each level of one margin matches its target mass."""

    def rescale_cell(cell: Column) -> Column:
        level_cells = F.filter(
            cells, lambda x: x["members"][margin] == cell["members"][margin]
        )
        level_mass = F.aggregate(
            level_cells, F.lit(0.0), lambda acc, x: acc + x["mass"]
        )
        return cell.withField(
            "mass", cell["mass"] * cell["targets"][margin] / level_mass
        )

    return F.transform(cells, rescale_cell)
