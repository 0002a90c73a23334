"""Test that CSV parsing matches Python's `csv` module. The malformed files here are synthetic."""

import csv
import io
import random
import re
from collections import Counter
from contextlib import suppress

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.support import (
    assert_same_rows,
    collect_rows,
    create_isolated_session,
)
from wagemart.sources.csv_folders import scan_folders
from wagemart.sources.csv_layouts import (
    COSTS_CSV,
    MASTER_CSV,
    MISSING_TOKENS,
    RESPONSES_CSV,
)
from wagemart.sources.csv_records import CsvScan, scan_downloads, scan_files
from wagemart.sources.csv_sources import LAYOUTS
from wagemart.sources.tables import SCHEMAS, read_table, table_path

HEADER = [*RESPONSES_CSV.columns]
HEADER_LINE = ",".join(HEADER)

VALID_EDGE_CASE_FILES = {
    "crlf header": f"{HEADER_LINE}\r\n1,a\n2,b\n3,c\n",
    "mark and empty line": f"\ufeff\r\n\n{HEADER_LINE}\n1,a",
    "crlf records": f"{HEADER_LINE}\n1,Go\r\n2,NA\r\n3,Go\r",
    "quoted crlf": f'{HEADER_LINE}\n1,"a\r\nb"\n2,"\n\n""\n,""\n"\n3,5" disk\n4,"\n5,x\n"',
    "header on two lines": f'"Free\ntext",{HEADER_LINE}\n,1,a\n',
    "only a header": HEADER_LINE,
}


def parse_valid_records(text):
    """Return (record_no, twelve typed fields) for each valid record in the CSV text."""
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if row
    ]
    if not rows or not set(HEADER) <= set(rows[0]):
        return []
    records = []
    for record_no, row in enumerate(rows[1:], start=1):
        non_null_fields = {
            name: text for name, text in zip(rows[0], row) if text not in MISSING_TOKENS
        }
        response_id, country, pay, *rest = map(non_null_fields.get, HEADER)
        is_pay_valid = pay is None or re.fullmatch(r"-?\d+(\.\d+)?(e\d+)?", pay)
        if len(row) <= len(rows[0]) and (response_id or "").isdigit() and is_pay_valid:
            records.append(
                (record_no, int(response_id), country, pay and float(pay), *rest)
            )
    return records


def generate_edge_case_csv(seed, records=60, line_break="\n"):
    rng = random.Random(seed)
    header = rng.sample([*HEADER, "Remarks", "Other, unused"], len(HEADER) + 2)
    alphabet = ["a", " ", ",", '"', line_break, "\\", "é", "#", "\U0001f600"]
    buffer = io.StringIO(newline="")
    line_ending = ["\n", "\r\n"][seed % 2]
    quoting = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL][seed % 3 == 2]
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(header)
    for i in range(records):
        row = {
            name: "".join(rng.choices(alphabet, k=rng.randrange(5))) for name in header
        }
        row[rng.choice(header)] = rng.choice(MISSING_TOKENS)
        row["ResponseId"] = rng.choice([str(i)] * 9 + ["R_1", "NA", "1.5"])
        row["ConvertedCompYearly"] = rng.choice(
            ["52000", "-1.25", "7e4", "NaN", "", "60k", "1,5"]
        )
        fields = [row[name] for name in header]
        writer.writerow(
            rng.choice([fields] * 8 + [fields[:-3], [*fields, "x"], [*fields, ""]])
        )
        buffer.write(line_ending * (rng.random() < 0.1))
    return "\ufeff" * (seed % 4 == 0) + buffer.getvalue().removesuffix(
        line_ending * (seed % 5 == 0)
    )


def create_source_files_df(spark, files):
    return spark.createDataFrame(files, SCHEMAS["source_files"])


def write_files(root, file_contents):
    for name, text in file_contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def test_edge_case_parsing_matches_csv_module(spark):
    files = [
        (seed, "folder", f"{seed}.csv", generate_edge_case_csv(seed))
        for seed in range(12)
    ]
    expected = [
        (file[0], *record) for file in files for record in parse_valid_records(file[3])
    ]
    assert len(expected) > 200
    assert_same_rows(
        scan_files(create_source_files_df(spark, files), RESPONSES_CSV).records(),
        expected,
    )


def test_long_quoted_field_is_not_truncated(spark):
    answer = 'line, "quoted"\r\n' * 100_000
    text = f'{HEADER_LINE}\n1,"' + answer.replace('"', '""') + '",5\n'
    scan = scan_files(
        create_source_files_df(spark, [(1, "f", "a.csv", text)]), RESPONSES_CSV
    )
    assert collect_rows(scan.records().select("country", "converted_comp_yearly")) == [
        (answer, 5.0)
    ]


def test_rejected_input_is_quarantined_with_file_and_reason(spark, tmp_path):
    bad_records = ["x,Georgia,1", "2,Georgia,a lot", "3" + "," * 12]
    files = [
        (
            1,
            "a",
            "public.csv",
            "\n".join(["", HEADER_LINE, "1,Georgia,1", "", *bad_records]),
        ),
        (2, "a", "not chosen.csv", f"{HEADER_LINE}\nx"),
        (3, "b", "questions.csv", "Field,Wording\nAge,How old are you?"),
        (4, "c", "blank.csv", ""),
        (5, "d", "notes.txt", "nothing"),
    ]
    scan = scan_downloads(create_source_files_df(spark, files), RESPONSES_CSV)
    expected = [
        ("a", "public.csv", 1, 2, "unreadable_response_id", bad_records[0]),
        ("a", "public.csv", 1, 3, "unreadable_converted_comp_yearly", bad_records[1]),
        ("a", "public.csv", 1, 4, "surplus_fields", bad_records[2]),
        ("b", "questions.csv", 3, 0, "missing_header", "Field,Wording"),
        ("c", "blank.csv", 4, 0, "empty_file", None),
        ("d", None, None, None, "no_csv", None),
    ]
    assert_same_rows(scan.quarantine(str(tmp_path / "quarantine")), expected)
    assert collect_rows(scan.records().select("file_id", "response_id")) == [(1, 1)]


@pytest.mark.parametrize(
    "range_bytes, chunk_bytes", [(10**6, 10**6), (700, 150), (10**6, 1)]
)
def test_scan_folders_returns_same_records_for_any_split_or_chunk_size(
    spark, tmp_path, range_bytes, chunk_bytes
):
    spark = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(range_bytes)}
    )
    names = [
        "one/a_public.csv",
        "two 50%+/réponses [2].csv",
        "three/x.csv",
        "four/x.csv",
    ]
    file_contents = {
        name: generate_edge_case_csv(seed % 3) for seed, name in enumerate(names)
    }
    file_contents |= {
        f"{name}/x.csv": text for name, text in VALID_EDGE_CASE_FILES.items()
    }
    skipped_files = {
        "one/larger.csv": generate_edge_case_csv(9, 200),
        "five/q.csv": "Field,Wording\na,b",
    }
    for name, text in {
        **file_contents,
        **skipped_files,
        "six/notes.txt": "nothing",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())

    scan = scan_folders(spark, str(tmp_path), RESPONSES_CSV, chunk_bytes)
    expected = [
        (f"file:{tmp_path / name}", *record)
        for name, text in file_contents.items()
        for record in parse_valid_records(text)
    ]
    assert_same_rows(scan.records(), expected)
    reason_counts = Counter(row["reason"] for row in scan.problems().collect())
    assert (reason_counts.pop("missing_header"), reason_counts.pop("no_csv")) == (1, 1)
    assert reason_counts.total() == sum(
        60 - len(parse_valid_records(file_contents[name])) for name in names
    )


def test_single_multiline_csv_is_parsed_by_multiple_tasks(spark, tmp_path):
    text = generate_edge_case_csv(4, records=400)
    (tmp_path / "public.csv").write_bytes(text.encode())
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": str(len(text) // 7)}
    )
    scan = scan_folders(session, str(tmp_path), RESPONSES_CSV)
    assert len(scan.parsed.inputFiles()) >= 7
    assert_same_rows(scan.records().drop("file_id"), parse_valid_records(text))


def test_listing_includes_empty_folders_and_empty_or_underscore_files(spark, tmp_path):
    file_contents = {
        "failed/public.csv": "",
        "failed/draft.csv": f"{HEADER_LINE}\n1",
        "underscore/_public.csv": f'{HEADER_LINE}\n2\n3,"never closed\n4',
    }
    (tmp_path / "nothing").mkdir()
    scan = scan_folders(spark, write_files(tmp_path, file_contents), RESPONSES_CSV)
    assert collect_rows(scan.records().select("file_id", "response_id")) == [
        (f"file:{tmp_path}/underscore/_public.csv", 2)
    ]
    expected = [
        (None, "no_csv"),
        ("public.csv", "empty_file"),
        ("_public.csv", "unclosed_quotes"),
    ]
    assert_same_rows(scan.problems().select("file_name", "reason"), expected)
    assert (
        scan_folders(spark, str(tmp_path / "nothing"), RESPONSES_CSV)
        .records()
        .isEmpty()
    )


@pytest.mark.parametrize(
    "table, source", [("source_files", "responses"), ("cost_files", "cost")]
)
def test_disk_scan_matches_table_scan(spark, sample_folder, tmp_path, table, source):
    files_df = read_table(spark, sample_folder, table)
    file_contents = {
        f"{file.folder}/{file.file_name}": file.file_text for file in files_df.collect()
    }
    disk_scan = scan_folders(
        spark, write_files(tmp_path, file_contents), LAYOUTS[source]
    )
    table_scan = scan_downloads(files_df, LAYOUTS[source])
    relative_folder = F.replace("folder", F.lit(f"file:{tmp_path}/"))
    for get_output in (
        lambda scan: scan.files,
        CsvScan.records_by_folder,
        CsvScan.problems,
    ):
        actual_df = (
            get_output(disk_scan).withColumn("folder", relative_folder).drop("file_id")
        )
        assert_same_rows(actual_df, get_output(table_scan).drop("file_id"))


def read_country_editions(folder, table, layout):
    """Yield (download folder, selected file name, valid numbered records) in folder order."""
    files_pdf = (
        pq.read_table(table_path(folder, table)).to_pandas().sort_values("file_name")
    )
    candidates = files_pdf[files_pdf["file_name"].str.fullmatch(r"[^.].*\.csv")]
    for download_folder, group in candidates.groupby("folder"):
        hint_matches = [
            file for file in group.itertuples() if layout.hint in file.file_name.lower()
        ]
        file = (
            hint_matches
            or [max(group.itertuples(), key=lambda file: len(file.file_text.encode()))]
        )[0]
        lines = io.StringIO(file.file_text.removeprefix("\ufeff"), newline="")
        header, *rows = [row for row in csv.reader(lines) if row] or [[]]
        records = []
        for record_no, row in enumerate(
            rows if set(layout.columns) <= set(header) else [], start=1
        ):
            non_null_fields = {
                name: text
                for name, text in zip(header, row)
                if text not in MISSING_TOKENS
            }
            fields = {
                target_col: non_null_fields.get(name)
                for name, target_col in layout.columns.items()
            }
            with suppress(ValueError):
                fields |= {
                    name: fields[name] and float(fields[name])
                    for name in layout.numbers
                }
                records += [{**fields, "record_no": record_no}] * (
                    len(row) <= len(header)
                )
        if records:
            yield download_folder, file.file_name, records


def with_latest_editions(sample_folder, tmp_path, tables_to_replace, **tables):
    """A copy of the sample whose `replaced` country tables come from their latest downloads."""
    downloads = {
        "country_master": ("master_files", MASTER_CSV),
        "cost_indices": ("cost_files", COSTS_CSV),
    }
    for name in tables_to_replace:
        *_, (_, _, tables[name]) = read_country_editions(
            sample_folder, *downloads[name]
        )
    for name in {"survey_responses", "country_aliases", *downloads} - set(tables):
        tables[name] = pq.read_table(table_path(sample_folder, name)).to_pylist()
    return made_up.write_sources(tmp_path, **tables)
