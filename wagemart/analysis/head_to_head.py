"""Pairwise country comparisons: equivalent salaries and the probability of higher pay."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.cleaning.responses import CleanSurvey
from wagemart.facts import ADJUSTED_CENTS, MIN_FACTS
from wagemart.operators.measuring import checkpoint
from wagemart.sources.tables import COST_OF_LIVING
from wagemart.storage.scratch import spill

_PARTITION_SUMMARY_SCHEMA = (
    "cents double, counts array<struct<place: int, n: bigint>>, wins array<double>"
)


def country_head_to_head(
    survey: CleanSurvey, salary: float = 60_000, min_n: int = MIN_FACTS
) -> DataFrame:
    """Return one row per ordered pair of countries with at least `min_n` facts each.

    `equivalent_usd` has the same purchasing power in `country_b` as `salary` in `country_a`.
    `win_share` is the exact share of fact pairs, one from each country, in which `country_a` has
    the higher adjusted pay, with ties counting half. Wins are computed from cumulative counts in
    pay order, which avoids a cross join.
    """
    facts = survey.adjusted("country_name", COST_OF_LIVING, ADJUSTED_CENTS)
    pay_counts = (
        facts.groupBy(*facts.columns).count().toDF("country", "prices", "cents", "n")
    )
    pay_counts = spill(pay_counts, "pay-tally")
    country_counts = pay_counts.groupBy("country", "prices").agg(
        F.sum("n").alias("facts")
    )
    qualifying = country_counts.where(F.col("facts") >= min_n).coalesce(1)
    indexed = qualifying.selectExpr("*", "rank() OVER (ORDER BY country) - 1 AS place")
    countries = checkpoint(indexed)

    counts_by_amount = (
        pay_counts.join(countries.join_side, "country")
        .groupBy("cents")
        .agg(F.collect_list(F.struct("place", "n")).alias("counts"))
    )
    partitioned = counts_by_amount.repartitionByRange("cents")
    local_wins = spill(
        _count_partition_wins(partitioned, countries.rows, tie=0.5), "pay-stretches"
    )
    cross_wins = _count_partition_wins(
        local_wins.drop("wins").coalesce(1), countries.rows, tie=0
    )
    cells = local_wins.union(cross_wins).select(
        F.posexplode("wins").alias("cell", "wins")
    )

    def suffix_country_columns(suffix: str) -> DataFrame:
        return countries.join_side.toDF(
            *[f"{name}_{suffix}" for name in countries.frame.columns]
        )

    return (
        cells.groupBy("cell")
        .agg(F.sum("wins").alias("wins"))
        .join(
            suffix_country_columns("a"),
            F.expr(f"place_a = cell div {max(countries.rows, 1)}"),
        )
        .join(
            suffix_country_columns("b"),
            F.expr(f"place_b = cell % {max(countries.rows, 1)}"),
        )
        .where("place_a != place_b")
        .select(
            "country_a",
            "country_b",
            F.col("facts_a").alias("n_a"),
            F.col("facts_b").alias("n_b"),
            (float(salary) * F.col("prices_b") / F.col("prices_a")).alias(
                "equivalent_usd"
            ),
            F.expr("wins / (double(facts_a) * facts_b) AS win_share"),
        )
    )


def _count_partition_wins(df: DataFrame, n_countries: int, tie: float) -> DataFrame:
    """Reduce each pay range partition to one summary row with the input columns plus `wins`.

    `wins` is the flattened country-by-country matrix of win counts within the partition, where a
    pair from the same input row is weighted by `tie`. A second pass over the summary rows counts
    the wins across partitions.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cum_counts, wins, batch = (
            np.zeros(n_countries),
            np.zeros((n_countries, n_countries)),
            None,
        )
        for batch in batches:
            row_idx = np.repeat(
                np.arange(len(batch)), batch["counts"].value_lengths().to_numpy()
            )
            country_idx, sizes = (
                field.to_numpy() for field in batch["counts"].flatten().flatten()
            )
            counts = np.zeros((len(batch), n_countries))
            counts[row_idx, country_idx] = sizes
            wins += counts.T @ (
                cum_counts + np.cumsum(counts, axis=0) - (1 - tie) * counts
            )
            cum_counts += counts.sum(axis=0)
        if batch is not None:
            counts_type = pa.list_(
                pa.struct([("place", pa.int32()), ("n", pa.int64())])
            )
            totals = pa.array([list(enumerate(map(int, cum_counts)))], counts_type)
            summary = {
                "cents": batch["cents"][:1],
                "counts": totals,
                "wins": [wins.ravel()],
            }
            yield pa.record_batch(summary)

    return df.sortWithinPartitions("cents").mapInArrow(
        summarize_partition, _PARTITION_SUMMARY_SCHEMA
    )
