"""Parse CSV files with headers into typed records and quarantine the invalid ones.

Spark's CSV source maps fields to columns by position, so one scan cannot read files whose column
orders differ. This module resolves fields by each file's header and reads all files in one job.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemart.functions.text import parse_integer, parse_number
from wagemart.operators.measuring import checkpoint
from wagemart.sources.csv_layouts import MISSING_TOKENS, CsvLayout
from wagemart.sources.downloads import NO_CSV, choose_files, is_csv
from wagemart.storage.scratch import spill, write_and_reread

log = logging.getLogger(__name__)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# A field is an optional quoted part followed by anything up to a comma or line ending. An unclosed
# quote extends to the end of the text. The quantifiers are possessive, so matching takes linear
# time and constant stack space regardless of input length.
_OPEN_QUOTES = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
RECORD = f"{_FIELD}(?:,{_FIELD})*+"

_RECORDS_PER_BLOCK = 500


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, dropping empty lines."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(RECORD), 0), "")


def ends_inside_quotes(text: Column) -> Column:
    return text.rlike(rf"\A(?:{_FIELD}(?:,|\r?\n))*+{_OPEN_QUOTES}\z")


def split_fields(record: Column | str) -> Column:
    """Split a CSV record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), inner).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.transform(fields, unquote)


def cast_and_validate_records(records_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Cast the layout's string columns and add a rejection `reason` to each invalid record.

    `records_df` must also have `file_id`, `record_no`, the raw `record`, and `flaw` (any parse
    error found while splitting it). The raw text is retained only for invalid records.
    """
    normalized_cols = {
        name: F.when(~F.col(name).isin(*MISSING_TOKENS), F.col(name))
        for name in layout.columns.values()
    }
    typed_cols = {name: parse_number(name) for name in layout.numbers}
    reasons = [F.col("flaw")]
    if layout.identifier:
        typed_cols[layout.identifier] = parse_integer(layout.identifier)
        reasons.append(
            F.when(
                typed_cols[layout.identifier].isNull(),
                f"unreadable_{layout.identifier}",
            )
        )
    for name in layout.numbers:
        reasons.append(
            F.when(F.isnotnull(name) & typed_cols[name].isNull(), f"unreadable_{name}")
        )
    reason = F.when(F.col("record_no") > 0, F.coalesce(*reasons)).otherwise(
        F.col("flaw")
    )
    return (
        records_df.withColumns(normalized_cols)
        .withColumns({"reason": reason, **typed_cols})
        .selectExpr(
            "file_id",
            "record_no",
            *layout.columns.values(),
            "reason",
            "if(reason IS NULL, NULL, record) AS record",
        )
    )


def parse_files(
    files_df: DataFrame, layout: CsvLayout, num_partitions: int | None = None
) -> DataFrame:
    """Parse files whose full contents are in `file_text`. See `parse_record_lists`."""
    records = split_records(F.regexp_replace("file_text", f"^{BYTE_ORDER_MARK}", ""))
    record_lists_df = files_df.select("file_id", records.alias("found")).selectExpr(
        "file_id",
        "if(size(found) > 0, found, array(NULL)) AS records",
        "0L AS first_record_no",
        "get(found, 0) AS header",
    )
    return parse_record_lists(record_lists_df, layout, num_partitions)


def parse_record_lists(
    record_lists_df: DataFrame, layout: CsvLayout, num_partitions: int | None = None
) -> DataFrame:
    """Parse arrays of raw records into the format returned by `cast_and_validate_records`.

    The input has `file_id`, the file's `header`, consecutive `records` and their `first_record_no`.
    Records are numbered per file, with the header as record 0. A file that is empty or missing a
    required header produces only record 0, marked invalid.
    If `num_partitions` is set, records are repartitioned in blocks before their fields are
    parsed, so that a few large files do not leave the other cores idle.
    """
    positions = F.transform(
        F.lit([*layout.columns]), lambda name: F.array_position("header", name)
    )
    file_error = F.when(F.isnull("header"), "empty_file")
    file_error = file_error.when(F.array_contains("places", 0), "missing_header")
    records_df = (
        record_lists_df.withColumn("header", split_fields("header"))
        .withColumn("places", positions)
        .withColumns({"unusable": file_error, "width": F.size("header")})
        .selectExpr("*", "posexplode_outer(records) AS (step, record)")
        .selectExpr(
            "file_id",
            "places",
            "width",
            "unusable",
            "first_record_no + step record_no",
            "record",
        )
        .where("record_no = 0 OR record_no > 0 AND unusable IS NULL")
    )
    if num_partitions:
        block_id = F.expr(f"record_no div {_RECORDS_PER_BLOCK}")
        records_df = records_df.repartition(num_partitions, "file_id", block_id)

    parse_error = F.when(F.size("fields") > F.col("width"), "surplus_fields")
    parse_error = F.coalesce(
        "unusable",
        parse_error.when(ends_inside_quotes(F.col("record")), "unclosed_quotes"),
    )
    fields_df = records_df.withColumn("fields", split_fields("record"))
    projected_df = fields_df.withColumn("flaw", parse_error).selectExpr(
        "file_id",
        "record_no",
        "record",
        "flaw",
        *[
            f"get(fields, int(places[{index}]) - 1) AS {name}"
            for index, name in enumerate(layout.columns.values())
        ],
    )
    return cast_and_validate_records(projected_df, layout)


@dataclass(frozen=True)
class CsvScan:
    """The result of a CSV scan in which each file was parsed exactly once.

    Attributes:
        parsed: Valid and invalid records, as returned by `parse_record_lists`.
        files: `folder`, `file_name` and `file_id` of each file read. The file columns are null for
            a folder with no data file.
    """

    parsed: DataFrame
    files: DataFrame

    def records(self) -> DataFrame:
        """Return the valid records, including duplicates."""
        return self.parsed.where("reason IS NULL AND record_no > 0").drop(
            "reason", "record"
        )

    def records_by_folder(self) -> DataFrame:
        """Return the valid records with their `folder` and `file_name`. Meant for small tables."""
        return self.records().join(self.files, "file_id").drop("file_id")

    def latest_edition(self) -> DataFrame | None:
        """Return the valid records of the last folder (by name) that has any, or None."""
        valid_files_df = self.files.join(
            self.records().select("file_id").distinct(), "file_id"
        )
        latest_file = valid_files_df.orderBy(F.desc("folder")).first()
        return latest_file and self.records().where(
            F.col("file_id") == latest_file["file_id"]
        )

    def problems(self) -> DataFrame:
        """Return invalid records, invalid files (`record_no` 0) and folders with no CSV (null)."""
        invalid_df = self.parsed.where("reason IS NOT NULL")
        invalid_df = invalid_df.select("file_id", "record_no", "reason", "record").join(
            self.files, "file_id"
        )
        missing_csv_df = self.files.where("file_id IS NULL").withColumn(
            "reason", F.lit(NO_CSV)
        )
        return invalid_df.unionByName(missing_csv_df, allowMissingColumns=True).select(
            "folder", "file_name", "file_id", "record_no", "reason", "record"
        )

    def quarantine(self, path: str) -> DataFrame:
        """Write `problems()` to a new table at `path`, log counts by reason and return the table."""
        quarantined_df = write_and_reread(self.problems(), path)
        for reason, count in sorted(quarantined_df.groupBy("reason").count().collect()):
            log.warning("Set aside %d for %s; see %s", count, reason, path)
        return quarantined_df


def scan_files(files_df: DataFrame, layout: CsvLayout) -> CsvScan:
    """Read every CSV file in a table of files."""
    csv_files_df = files_df.where(is_csv())
    parsed_df = spill(
        parse_files(csv_files_df, layout, get_core_count_if_underutilized(files_df)),
        "csv-records",
    )
    return CsvScan(parsed_df, csv_files_df.select("folder", "file_name", "file_id"))


def scan_downloads(files_df: DataFrame, layout: CsvLayout) -> CsvScan:
    """Read the data file of each folder in a table of files."""
    selection = checkpoint(
        choose_files(files_df, layout.hint).select("folder", "file_name", "file_id")
    )
    data_files_df = files_df.where(is_csv()).join(
        selection.join_side, "file_id", "left_semi"
    )
    parsed_df = spill(
        parse_files(data_files_df, layout, get_core_count_if_underutilized(files_df)),
        "csv-records",
    )
    return CsvScan(parsed_df, selection.frame)


def get_core_count_if_underutilized(df: DataFrame) -> int | None:
    """Return the cluster's core count if `df` has too few partitions to saturate it, else None."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores if df.rdd.getNumPartitions() <= 2 * num_cores else None
