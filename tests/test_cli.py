"""End-to-end tests for the command-line interface."""

import csv
from decimal import Decimal

import pytest

from tests import made_up
from tests.support import assert_same_rows
from wagemart.cli import main
from wagemart.sources.csv_layouts import COSTS_CSV, MASTER_CSV, RESPONSES_CSV
from wagemart.warehouse.published import Warehouse

pytestmark = pytest.mark.usefixtures("spark")


def write_download(folder, file_name, layout, rows):
    folder.mkdir()
    with open(folder / file_name, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([layout.columns, *rows])
    return str(folder)


@pytest.fixture
def downloads(tmp_path):
    # Use real country names to exercise the standard aliases. The figures are synthetic.
    responses = [
        (1, "Viet Nam", 30_000),
        (2, "Republic of Korea", 60_000),
        (3, "Nomadic", 1),
    ]
    master = [
        ("VNM", "Vietnam", "South-eastern Asia", "Asia"),
        ("KOR", "Korea, Republic of", "Eastern Asia", "Asia"),
        ("PRK", "South Korea", "Eastern Asia", "Asia"),
    ]
    costs = [
        made_up.make_cost_row("Vietnam", 25.0),
        made_up.make_cost_row("South Korea", 60.0),
    ]
    return [
        write_download(
            tmp_path / "responses", "results_public.csv", RESPONSES_CSV, responses
        ),
        write_download(tmp_path / "master", "continents.csv", MASTER_CSV, master),
        write_download(tmp_path / "costs", "Cost_of_Living.csv", COSTS_CSV, costs),
    ]


def test_load_csv_builds_warehouse_from_downloads(spark, downloads, tmp_path, caplog):
    target = str(tmp_path / "warehouse")
    assert main(["load-csv", *downloads, target, "--trim", "0", "100"]) == 0
    facts_df = Warehouse(spark, target).select("response_id", "alpha3", "comp_adjusted")
    assert_same_rows(
        facts_df, [(1, "VNM", Decimal(120_000)), (2, "KOR", Decimal(100_000))]
    )
    assert "Kept pay between 30000.0 and 60000.0" in caplog.text
    assert "'facts': 2" in caplog.text


def test_load_csv_raises_on_wrong_layout(downloads, tmp_path):
    responses_dir, master_dir, costs_dir = downloads
    with pytest.raises(ValueError, match="missing_header"):
        main(
            [
                "load-csv",
                responses_dir,
                costs_dir,
                master_dir,
                str(tmp_path / "warehouse"),
            ]
        )


def test_rejected_load_exits_nonzero_and_logs_violations(tmp_path, caplog):
    folder = made_up.write_sources(tmp_path, country_master=made_up.COUNTRY_MASTER * 2)
    assert main(["load", folder, str(tmp_path / "warehouse")]) == 1
    assert "dim_geography: alpha3 is unique" in caplog.text
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize(
    ("command", "options", "shown"),
    [
        (["workload", "demo"], [], "** TOTALE EUROPA **"),
        (["dashboard"], ["--min-n", "10", "200", "--country", "Land B"], "rank_gain"),
        (["medians"], ["--by", "language_name", "--where", "region=Europe"], "C++"),
        (
            ["sql"],
            ["SELECT :n + 1 AS n FROM dim_age WHERE age_key = 0", "--bind", "n=41"],
            "|42 |",
        ),
    ],
)
def test_query_commands_print_results(
    warehouse_location, capsys, command, options, shown
):
    assert main([*command, warehouse_location, *options]) == 0
    assert shown in capsys.readouterr().out


def test_job_writes_output_and_fails_if_path_exists(spark, awkward_folder, tmp_path):
    command = [
        "run",
        "check_not_null",
        awkward_folder,
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(command) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 9
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)


def test_stream_processes_available_data_and_prints_output(
    awkward_folder, tmp_path, capsys
):
    assert main(["stream", "scorecard", awkward_folder, str(tmp_path)]) == 0
    assert "Georgia" in capsys.readouterr().out


def test_unused_folders_are_listed_but_not_deleted(tmp_path, capsys):
    orphaned_dir = tmp_path / "data" / "abandoned"
    orphaned_dir.mkdir(parents=True)
    assert main(["unused", str(tmp_path)]) == 0
    assert capsys.readouterr().out.splitlines() == [str(orphaned_dir)]
    assert orphaned_dir.exists()
