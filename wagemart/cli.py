"""Load, export and query a warehouse of developer pay."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wagemart.cleaning.deliveries import ResponseTable
from wagemart.cleaning.rules import DEFAULT_RULES, CleaningRules
from wagemart.facts import MIN_FACTS
from wagemart.plans.catalog import JOBS
from wagemart.quality.load_reports import compare_prices, log_load_report
from wagemart.reports.countries import FEATURED_COUNTRY, CountryRanking
from wagemart.reports.median_pay import (
    NOMINAL_AND_ADJUSTED,
    round_to_dollars,
    median_pay,
)
from wagemart.reports.workloads import WORKLOADS
from wagemart.session import build_session
from wagemart.sources.csv_folders import scan_folders
from wagemart.sources.csv_records import CsvScan
from wagemart.sources.csv_sources import (
    LAYOUTS,
    require_latest_edition,
    scan_sources,
    build_sources,
)
from wagemart.sources.standard_aliases import create_standard_aliases
from wagemart.sources.tables import SCHEMAS, Sources
from wagemart.storage.scratch import create_scratch_folder
from wagemart.storage.snapshots import Snapshots
from wagemart.streaming.corrections import LateUpsert
from wagemart.streaming.ingest import ResponseIngest
from wagemart.streaming.intake import DailyIntake
from wagemart.streaming.scorecard import LiveScorecard
from wagemart.warehouse.load import LoadRejected, load_warehouse
from wagemart.warehouse.published import Warehouse
from wagemart.warehouse.relational import Database, export_warehouse
from wagemart.warehouse.reprice import reprice_warehouse

log = logging.getLogger("wagemart")

STREAMS = {
    "ingest": ResponseIngest,
    "intake": DailyIntake,
    "corrections": LateUpsert,
    "scorecard": LiveScorecard,
}

MAX_DISPLAY_ROWS = 250

Arguments = argparse.Namespace


def load(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the warehouse from a folder of raw Parquet tables."""
    merged = ResponseTable(spark, args.merged).responses() if args.merged else None
    sources = Sources.read(spark, args.source, merged)
    log_load_report(load_warehouse(sources, args.target, _build_cleaning_rules(args)))


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the warehouse from download folders of CSV files."""
    folders = {"responses": args.responses, "master": args.master, "cost": args.costs}
    scans = _scan_downloads(spark, args.target, **folders)
    sources = build_sources(scans, _aliases(spark, args))
    if sources.responses.isEmpty():
        raise ValueError(f"No CSV records in {args.responses}")
    log_load_report(load_warehouse(sources, args.target, _build_cleaning_rules(args)))


def reprice(spark: SparkSession, args: Arguments) -> None:
    """Restate the warehouse's indices and adjusted pay from a newer download of the cost table."""
    before = Warehouse(spark, args.target)
    costs = require_latest_edition(
        _scan_downloads(spark, args.target, cost=args.costs), "cost"
    )
    after = reprice_warehouse(args.target, costs, _aliases(spark, args))
    _show(compare_prices(before, after).orderBy("country_name"))


def export(spark: SparkSession, args: Arguments) -> None:
    """Recreate and fill the twelve tables in a relational database."""
    database = Database(args.url, dict(args.property), args.text_type, args.connections)
    _show(export_warehouse(Warehouse(spark, args.warehouse), database))


def workload(spark: SparkSession, args: Arguments) -> None:
    """Run a set of reports against the warehouse."""
    output = args.output or create_scratch_folder(spark, "reports")
    reports = WORKLOADS[args.name].deliver(Warehouse(spark, args.warehouse), output)
    for name, report in reports.items():
        print(name)
        _show(report.orderBy("line"))


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Show the scorecard, the leading countries and one country's card at each threshold."""
    ranking = CountryRanking.of(Warehouse(spark, args.warehouse)).precomputed()
    for min_n in args.min_n:
        print(f"Countries with at least {min_n} facts")
        _show(ranking.scorecard(min_n))
        _show(ranking.nominal_vs_real(min_n))
        _show(ranking.focus(args.country, min_n))


def medians(spark: SparkSession, args: Arguments) -> None:
    """Show exact median pay by any attributes, within any slice."""
    slices = {"where": _members(args.where), "without": _members(args.without)}
    warehouse = Warehouse(spark, args.warehouse)
    groups = median_pay(
        warehouse, args.by, NOMINAL_AND_ADJUSTED, min_n=args.min_n, **slices
    )
    _write_or_show(
        round_to_dollars(groups).orderBy("median_adj", ascending=False), args
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the warehouse's tables and the view v_fact_geo."""
    values = {name: _parse_value(text) for name, text in args.bind}
    _write_or_show(Warehouse(spark, args.warehouse).sql(args.query, values), args)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[args.name](spark, args.target, _build_cleaning_rules(args))
    job.start(args.source, args.every).awaitTermination()
    _show(job.read())


def run(spark: SparkSession, args: Arguments) -> None:
    """Run any one job straight from a folder of raw Parquet tables."""
    job = JOBS[args.name]
    if args.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.name} stores nothing of its own; use --output for its result"
        )
    options = {"target": args.target} if args.target else {}
    _write_or_show(job(spark, args.source, **options), args)


def unused(spark: SparkSession, args: Arguments) -> None:
    """List the data folders that the current version of a warehouse or table does not use."""
    for path in Snapshots(spark, args.location).unused_paths():
        print(path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wagemart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *positionals: str, names: Sequence[str] = ()):
        name = handler.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        added.set_defaults(handler=handler)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for positional in positionals:
            added.add_argument(positional)
        if handler in (load, load_csv, stream):
            added.add_argument(
                "--trim",
                nargs=2,
                type=float,
                metavar=("LOW", "HIGH"),
                help="pay percentiles kept",
            )
        if handler in (load_csv, reprice):
            added.add_argument("--aliases", help="a Parquet table of spelling rules")
        if handler in (workload, medians, sql, run):
            added.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
        return added

    pairs = {"action": "append", "default": [], "type": _pair, "metavar": "NAME=VALUE"}

    added = command(load, "source", "target")
    added.add_argument(
        "--merged", help="take the responses from this merged table instead"
    )
    command(load_csv, "responses", "master", "costs", "target")
    command(reprice, "costs", "target")
    added = command(export, "warehouse", "url")
    added.add_argument("--property", **pairs, help="a JDBC connection property")
    added.add_argument("--text-type", default=Database.text_type)
    added.add_argument(
        "--connections",
        type=int,
        default=Database.max_connections,
        help="writers per table",
    )
    command(workload, "warehouse", names=[*WORKLOADS])
    added = command(dashboard, "warehouse")
    added.add_argument("--min-n", nargs="+", type=int, default=[MIN_FACTS])
    added.add_argument("--country", default=FEATURED_COUNTRY)
    added = command(medians, "warehouse")
    added.add_argument("--by", nargs="*", default=[], metavar="ATTRIBUTE")
    added.add_argument("--where", **pairs, help="keep this member of an attribute")
    added.add_argument(
        "--without", **pairs, help="leave out this member of an attribute"
    )
    added.add_argument("--min-n", type=int, default=MIN_FACTS)
    added = command(sql, "warehouse", "query")
    added.add_argument("--bind", **pairs, help="the value of the marker :NAME")
    added = command(stream, "source", "target", names=[*STREAMS])
    added.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )
    added = command(run, "source", names=[*JOBS])
    added.add_argument("--target", help="where a job that stores tables keeps them")
    command(unused, "location")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a load was rejected."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.handler(build_session(), args)
    except LoadRejected as rejection:
        log.error("%s", rejection)
        return 1
    return 0


def _build_cleaning_rules(args: Arguments) -> CleaningRules:
    return (
        replace(DEFAULT_RULES, trim_percents=tuple(args.trim))
        if args.trim
        else DEFAULT_RULES
    )


def _aliases(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.aliases:
        return spark.read.schema(SCHEMAS["country_aliases"]).parquet(args.aliases)
    return create_standard_aliases(spark)


def _scan_downloads(
    spark: SparkSession, target: str, **folders: str
) -> dict[str, CsvScan]:
    def scan(source: str) -> CsvScan:
        return scan_folders(spark, folders[source], LAYOUTS[source])

    return scan_sources(spark, scan, folders, target)


def _members(pairs: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    members: dict[str, list[str]] = {}
    for attribute, member in pairs:
        members.setdefault(attribute, []).append(member)
    return members


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_value(text: str) -> Any:
    """A number, boolean or quoted string as JSON writes it; anything else as plain text."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)
