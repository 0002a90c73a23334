"""Read a load's three sources from CSV downloads, either on a file system or in a table of files."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemart.concurrency import run_concurrently
from wagemart.sources.csv_layouts import COSTS_CSV, MASTER_CSV, RESPONSES_CSV
from wagemart.sources.csv_records import CsvScan
from wagemart.sources.tables import COST_INDICES, Sources
from wagemart.storage.scratch import new_quarantine_path

LAYOUTS = {"responses": RESPONSES_CSV, "master": MASTER_CSV, "cost": COSTS_CSV}


def scan_sources(
    spark: SparkSession,
    scan_fn: Callable[[str], CsvScan],
    sources: Iterable[str],
    target: str,
) -> dict[str, CsvScan]:
    """Scan the named sources concurrently.

    Each scan writes two tables to a new quarantine folder under `target`: `<source>/problems` with
    the rejected input, and `<source>/files` with the file selected in each folder.
    """
    quarantine_path = new_quarantine_path(target)

    def scan_and_quarantine(source: str) -> CsvScan:
        scan = scan_fn(source)
        scan.quarantine(f"{quarantine_path}/{source}/problems")
        scan.files.write.parquet(f"{quarantine_path}/{source}/files")
        return scan

    return run_concurrently(spark, scan_and_quarantine, sources)


def build_sources(scans: Mapping[str, CsvScan], aliases_df: DataFrame) -> Sources:
    """Combine the responses from all folders with the latest valid version of each country table."""
    master_df, costs_df = (
        require_latest_edition(scans, source) for source in ("master", "cost")
    )
    return Sources(scans["responses"].records(), master_df, costs_df, aliases_df)


def require_latest_edition(scans: Mapping[str, CsvScan], source: str) -> DataFrame:
    """Return a source's `latest_edition`, or raise ValueError with a sample rejection reason."""
    records_df = scans[source].latest_edition()
    if records_df is None:
        raise ValueError(
            f"No usable download of the {source}: {scans[source].problems().first()}"
        )
    return records_df.select(*LAYOUTS[source].columns.values())


def union_country_records(scans: Mapping[str, CsvScan]) -> DataFrame:
    """The records of all editions of both country tables, with nulls for the other's columns."""
    master_df, costs_df = (
        scans[source].records_by_folder().withColumn("source", F.lit(source))
        for source in ("master", "cost")
    )
    costs_df = costs_df.withColumnRenamed("country", "country_name")
    lineage_cols = ("source", "folder", "file_name", "record_no")
    return master_df.unionByName(costs_df, allowMissingColumns=True).select(
        *lineage_cols, "country_name", "alpha3", "sub_region", "region", *COST_INDICES
    )
