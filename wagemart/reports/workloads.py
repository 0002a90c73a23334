"""Report workloads that run together against a single published warehouse."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemart.concurrency import run_concurrently
from wagemart.operators.joins import union_all
from wagemart.reports import countries, extracts, hierarchies, languages, work_modes
from wagemart.reports.countries import CountryRanking
from wagemart.storage.scratch import write_and_reread
from wagemart.warehouse.published import Warehouse
from wagemart.warehouse.schema import GEOGRAPHY


@dataclass(frozen=True)
class Report:
    """A sorted report, with SQL expressions for each row's `label` and metrics (`figures`)."""

    run: Callable[[Warehouse], DataFrame]
    label: str
    figures: tuple[str, ...] = ("n", "median_adj")


@dataclass(frozen=True)
class RankingReport(Report):
    """A report built from the country medians, which are computed once per workload."""

    run: Callable[[CountryRanking], DataFrame]


@dataclass(frozen=True)
class Workload:
    """Named reports, plus the names and types of the metric columns in their combined summary."""

    reports: Mapping[str, Report]
    digest_types: Mapping[str, str]

    def deliver(self, warehouse: Warehouse, output_dir: str) -> dict[str, DataFrame]:
        """Run the reports concurrently and write each in full to a new table, `output_dir/<name>`.

        Row order is not preserved across files, so each row's position is stored in `line`.
        """
        warehouse.create_views()

        def write_report(source: Warehouse | CountryRanking, name: str) -> DataFrame:
            report_df = self.reports[name].run(source)
            line = (
                F.row_number()
                .over(Window.orderBy("_position"))
                .cast("bigint")
                .alias("line")
            )
            indexed_df = report_df.withColumn(
                "_position", F.monotonically_increasing_id()
            )
            return write_and_reread(
                indexed_df.select(line, *report_df.columns), f"{output_dir}/{name}"
            )

        def write_reports(report_type: type[Report]) -> dict[str, DataFrame]:
            names = [
                name
                for name, report in self.reports.items()
                if type(report) is report_type
            ]
            needs_ranking = names and report_type is RankingReport
            source = (
                CountryRanking.of(warehouse).precomputed()
                if needs_ranking
                else warehouse
            )
            return run_concurrently(
                warehouse.spark, partial(write_report, source), names
            )

        results = run_concurrently(
            warehouse.spark, write_reports, (Report, RankingReport)
        )
        return {
            name: results[type(report)][name] for name, report in self.reports.items()
        }

    def digest(self, report_dfs: Mapping[str, DataFrame]) -> DataFrame:
        """Union all report rows into a summary of `report`, `line`, `label` and the key metrics."""

        def summarize_report(name: str) -> DataFrame:
            report = self.reports[name]
            metric_exprs = [
                f"CAST({metric} AS {dtype}) AS {column}"
                for metric, (column, dtype) in zip(
                    report.figures, self.digest_types.items()
                )
            ]
            id_exprs = [
                f"'{name}' AS report",
                "line",
                f"string({report.label}) AS label",
            ]
            return report_dfs[name].selectExpr(*id_exprs, *metric_exprs)

        return union_all(map(summarize_report, report_dfs)).orderBy("report", "line")


OLAP = Workload(
    {
        "top_countries": RankingReport(CountryRanking.top, "country_name"),
        "country_rank_movers": RankingReport(CountryRanking.movers, "country_name"),
        "geography_rollup": Report(
            hierarchies.geography_rollup, "region || ' / ' || sub_region"
        ),
        "experience_by_region": Report(
            hierarchies.experience_by_region, "experience_band || ' / ' || region"
        ),
        "top_countries_for_role": Report(
            countries.top_countries_for_role, "country_name"
        ),
        "remote_vs_inperson": Report(
            work_modes.remote_vs_inperson, "region", ("n_remote", "median_remote")
        ),
        "top_languages": Report(languages.top_languages, "language_name"),
        "top_countries_full_time": Report(
            countries.top_countries_for_status, "country_name"
        ),
    },
    {"n": "bigint", "median_adj": "bigint"},
)

# A five-step demo walkthrough, plus three bonus queries.
DEMO = Workload(
    {
        "D1": Report(extracts.table_inventory, "table_name", ("row_count",)),
        "D2": Report(extracts.country_drill_through, "response_id", ("comp_adjusted",)),
        "D3": RankingReport(
            lambda ranking: ranking.top(k=10), "country_name", ("median_adj",)
        ),
        "D4": Report(hierarchies.region_rollup, "sub_region", ("median_adj",)),
        "D5": Report(
            lambda w: languages.top_languages(w, k=10), "language_name", ("median_adj",)
        ),
        "B1": Report(work_modes.remote_vs_inperson_all, "region", ("median_remote",)),
        "B2": Report(
            lambda w: extracts.geography_lookup(w.table(GEOGRAPHY)),
            "country_name",
            ("col_index",),
        ),
        "B3": RankingReport(
            lambda ranking: ranking.movers(k=8), "country_name", ("rank_gain",)
        ),
    },
    {"figure": "decimal(20,2)"},
)

WORKLOADS = {"olap": OLAP, "demo": DEMO}
