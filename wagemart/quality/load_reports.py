"""Metrics read from a published warehouse, used by operators to validate a load."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemart.concurrency import run_concurrently
from wagemart.facts import ADJUSTED_CENTS, MIN_FACTS, USD_CENTS
from wagemart.operators.joins import union_all
from wagemart.operators.ranking import top_k
from wagemart.reports.median_pay import (
    round_to_dollars,
    median_pay,
    compute_medians_in_dollars,
)
from wagemart.warehouse.published import Warehouse
from wagemart.warehouse.schema import BRIDGE, FACT

log = logging.getLogger(__name__)


def quality_report(warehouse: Warehouse) -> DataFrame:
    """Return a single row of data quality metrics.

    Includes counts of facts, facts without adjusted pay, countries and bridge rows, plus the
    average number of languages per fact.
    """
    counts = warehouse.table(FACT).selectExpr(
        "count(*) AS facts",
        "count_if(comp_adjusted IS NULL) AS facts_unadjusted",
        "count(DISTINCT geography_key) AS countries",
    )
    bridge_row_count = warehouse.table(BRIDGE).agg(F.count("*")).scalar()
    fan_out = F.try_divide(F.col("bridge_rows").cast("decimal(19,0)"), "facts")
    counts = counts.withColumn("bridge_rows", bridge_row_count)
    return counts.withColumn("languages_per_fact", fan_out.cast("decimal(12,2)"))


def smoke_ranking(
    warehouse: Warehouse, min_n: int = MIN_FACTS, k: int = 10
) -> DataFrame:
    """Return the top `k` countries from the fact and geography tables, bypassing the view."""
    facts = warehouse.select("country_name", ADJUSTED_CENTS).where(
        F.isnotnull(ADJUSTED_CENTS)
    )
    country_medians = compute_medians_in_dollars(
        facts, ["country_name"], min_n=min_n, max_rows=warehouse.max_rows
    )
    return top_k(round_to_dollars(country_medians), "median_adj", "country_name", k)


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Return trim, table, quality and ranking metrics as (`section`, `item`, `figure`) rows."""
    trim_metrics = {
        "rows_before": warehouse.rows_before_trim,
        "pay_low": warehouse.bounds.low,
        "pay_high": warehouse.bounds.high,
        "rows_after": warehouse.row_counts[FACT.name],
    }

    def unpivot_metrics(df: DataFrame) -> DataFrame:
        metrics_df = df.select(*[F.col(name).cast("double") for name in df.columns])
        return metrics_df.unpivot([], None, "item", "figure")

    def metrics_to_df(metrics: Mapping[str, float | None]) -> DataFrame:
        columns = [F.lit(value).alias(name) for name, value in metrics.items()]
        return unpivot_metrics(warehouse.spark.range(0, 1, 1, 1).select(*columns))

    sections = {
        "trim": metrics_to_df(trim_metrics),
        "table": metrics_to_df(warehouse.row_counts),
        "quality": unpivot_metrics(quality_report(warehouse)),
        "ranking": smoke_ranking(warehouse).selectExpr(
            "country_name item", "median_adj figure"
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' section", "*") for name, df in sections.items()
    )


def log_load_report(warehouse: Warehouse) -> None:
    """Log the post-load summary: trim bounds, row counts, quality report and smoke ranking."""
    log.info("Kept pay between %s and %s", warehouse.bounds.low, warehouse.bounds.high)
    log.info(
        "The trim kept %d of %d responses",
        warehouse.max_rows,
        warehouse.rows_before_trim,
    )
    for table, count in warehouse.row_counts.items():
        log.info("%s: %d rows", table, count)
    reports = (quality_report, smoke_ranking)
    results = run_concurrently(
        warehouse.spark, lambda fn: fn(warehouse).collect(), reports
    )
    for report, rows in results.items():
        for row in rows:
            log.info("%s: %s", report.__name__, row.asDict())


def compute_control_totals(
    warehouse: Warehouse, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-group counts and key ranges to detect lost or duplicated fact and bridge rows."""
    language_counts = (
        warehouse.table(BRIDGE).groupBy(FACT.key).agg(F.count("*").alias("listed"))
    )
    return (
        warehouse.select(*group_cols, FACT.key, "geography_key", "comp_adjusted")
        .join(language_counts, FACT.key, "left")
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS facts"),
            F.expr("count_if(comp_adjusted IS NULL) AS facts_unadjusted"),
            F.expr("count(DISTINCT geography_key) AS countries"),
            F.expr("nvl(sum(listed), 0) AS bridge_rows"),
            F.expr("min(fact_key) AS first_fact_key"),
            F.expr("max(fact_key) AS last_fact_key"),
        )
    )


def summarize_countries(warehouse: Warehouse) -> DataFrame:
    """Return row counts and nominal and adjusted median pay for each country with facts.

    The nominal median includes facts that have no adjusted pay.
    """
    keys = ["country_name"]
    counts = compute_control_totals(warehouse, keys).select(
        *keys, "facts", "facts_unadjusted", "bridge_rows"
    )
    nominal = compute_medians_in_dollars(
        warehouse.select(*keys, USD_CENTS),
        keys,
        {"median_usd": USD_CENTS},
        max_rows=warehouse.max_rows,
    )
    adjusted = median_pay(warehouse, keys)
    return round_to_dollars(
        counts.join(nominal.drop("n"), keys).join(adjusted.drop("n"), keys, "left")
    )


def compare_loads(before: Warehouse, after: Warehouse) -> DataFrame:
    """Compare fact counts and median adjusted pay for each country with facts in either load."""
    keys = ["country_name"]

    def summarize_load(warehouse: Warehouse, suffix: str) -> DataFrame:
        counts = (
            warehouse.select(*keys)
            .groupBy(*keys)
            .agg(F.count("*").alias(f"facts_{suffix}"))
        )
        medians = median_pay(warehouse, keys).selectExpr(
            *keys, f"median_adj AS median_{suffix}"
        )
        return counts.join(medians, keys, "left")

    joined = summarize_load(before, "before").join(
        summarize_load(after, "after"), keys, "full"
    )
    joined = round_to_dollars(joined).fillna(0, ["facts_before", "facts_after"])
    return joined.select(
        *keys, "facts_before", "facts_after", "median_before", "median_after"
    )


def compare_prices(before: Warehouse, after: Warehouse) -> DataFrame:
    """Summarize a repricing for each country with facts: changed facts, cost index and median."""
    keys = ["country_name"]
    before_df = before.select(FACT.key, *keys, "col_index", "comp_adjusted")
    after_df = after.select(FACT.key, "col_index", "comp_adjusted")
    after_df = after_df.toDF(FACT.key, "index_after", "restated")
    summary = (
        before_df.join(after_df, FACT.key)
        .groupBy(*keys, F.col("col_index").alias("index_before"), "index_after")
        .agg(
            F.expr("count(*) AS facts"),
            F.expr("count_if(NOT comp_adjusted <=> restated) AS facts_changed"),
        )
        .select(*keys, "facts", "facts_changed", "index_before", "index_after")
    )
    for suffix, warehouse in {"before": before, "after": after}.items():
        medians = median_pay(warehouse, keys).selectExpr(
            *keys, f"median_adj AS median_{suffix}"
        )
        summary = summary.join(medians, keys, "left")
    return round_to_dollars(summary)
