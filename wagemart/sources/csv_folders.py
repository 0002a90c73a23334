"""Read download folders directly from a file system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemart.operators.measuring import checkpoint
from wagemart.sources.csv_layouts import CsvLayout
from wagemart.sources.csv_ranges import build_record_lists
from wagemart.sources.csv_records import CsvScan, parse_record_lists
from wagemart.sources.downloads import choose_files
from wagemart.storage.files import Location, escape
from wagemart.storage.scratch import create_scratch_folder, spill

_LISTING_SCHEMA = "folder string, file_name string, file_id string, size_bytes bigint"


def list_downloads(spark: SparkSession, path_glob: str) -> DataFrame:
    """Recursively list the files at `path_glob` for `choose_files`, using the path as `file_id`.

    Unlike Spark's file listing, this includes empty files and names that start with `_`. An
    empty folder produces a row with null file columns.
    """
    entries = Location(spark, path_glob).walk()
    rows = [
        (folder, name, name and f"{folder}/{name}", size)
        for folder, name, size, _ in entries
    ]
    return spark.createDataFrame(rows, _LISTING_SCHEMA)


def scan_folders(
    spark: SparkSession,
    path_glob: str,
    layout: CsvLayout,
    chunk_bytes: int = 1024 * 1024,
) -> CsvScan:
    """Read the data file of every folder at or below `path_glob`, a path or glob pattern.

    Files are read in splits of `spark.sql.files.maxPartitionBytes` and parsed in chunks of about
    `chunk_bytes`. Neither size affects the parsed records.
    """
    selected_df = choose_files(list_downloads(spark, path_glob), layout.hint)
    files_df = checkpoint(selected_df.select("folder", "file_name", "file_id")).frame
    paths = [row["file_id"] for row in files_df.dropna().collect()]

    record_lists_df = build_record_lists(_read_lines(spark, paths), chunk_bytes)
    parsed_df = spill(parse_record_lists(record_lists_df, layout), "csv-records")
    empty_files_df = files_df.dropna().join(
        parsed_df.where("record_no = 0"), "file_id", "left_anti"
    )
    placeholder_exprs = (
        "array(string(NULL)) records",
        "0L first_record_no",
        "string(NULL) header",
    )
    empty_file_errors_df = parse_record_lists(
        empty_files_df.selectExpr("file_id", *placeholder_exprs), layout
    )
    return CsvScan(parsed_df.unionByName(empty_file_errors_df), files_df)


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the files' lines as `file_id`, `range_start` and `value`, without a byte-order mark."""
    original_paths = {_ensure_readable_path(spark, path): path for path in paths}
    lines_df = spark.read.text([*map(escape, original_paths)], lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_id",
        "_metadata.file_block_start AS range_start",
        "value",
    )
    path_map_args = [
        F.lit(path)
        for pair in original_paths.items()
        if pair[0] != pair[1]
        for path in pair
    ]
    if not path_map_args:
        return lines_df
    original_path = F.create_map(path_map_args)[F.col("file_id")]
    return lines_df.withColumn("file_id", F.coalesce(original_path, "file_id"))


def _ensure_readable_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or a temporary copy if the file name starts with `_`, which Spark skips."""
    if not path.rpartition("/")[2].startswith("_"):
        return path
    temp_copy = Location(spark, create_scratch_folder(spark, "download")) / "copy.csv"
    Location(spark, path).copy_to(temp_copy)
    return temp_copy.uri
