"""Tests for warehouse publishing, load validation, restarts, reads and exports."""

import re
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HUGE_DATA_CONF,
    LARGE_DATA_CONF,
    NO_AUTO_BROADCAST_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    create_isolated_session,
)
from wagemart.operators.grouping import cube
from wagemart.reports.countries import CountryRanking
from wagemart.reports.hierarchies import region_rollup
from wagemart.reports.median_pay import median_pay
from wagemart.sources.tables import PAY, Sources
from wagemart.warehouse.load import LoadCancelled, LoadRejected, load_warehouse
from wagemart.warehouse.published import Warehouse
from wagemart.warehouse.reprice import reprice_warehouse
from wagemart.warehouse.schema import CATEGORY_ATTRIBUTES, FACT, GEOGRAPHY, TABLES


@pytest.fixture(scope="module")
def warehouse(spark, warehouse_location):
    return Warehouse(spark, warehouse_location)


@pytest.fixture
def published(warehouse_location, tmp_path):
    """Return the path to a per-test copy of the shared warehouse."""
    return shutil.copytree(warehouse_location, tmp_path / "warehouse")


def collect_tables(warehouse):
    return {
        table.name: sorted(collect_rows(warehouse.table(table))) for table in TABLES
    }


def test_interrupted_load_is_not_published_and_rerun_writes_same_tables(
    spark, warehouse, awkward_folder, published
):
    session = create_isolated_session(spark, HUGE_DATA_CONF)
    target = str(published)
    sources = Sources.read(session, awkward_folder)
    repartitioned = replace(
        sources, responses=sources.responses.repartition(7, "age", PAY)
    )
    (published / "someone_elses_table").write_text("stays")
    written_tables = []

    def cancel_after_geography(table):
        written_tables.append(table)
        if table is GEOGRAPHY:
            raise LoadCancelled

    with pytest.raises(LoadCancelled):
        load_warehouse(
            Sources.read(spark, awkward_folder),
            target,
            on_written=cancel_after_geography,
        )
    assert 0 < len(written_tables) < len(TABLES)
    assert Warehouse(spark, target).version == 1

    reloaded = load_warehouse(repartitioned, target)
    assert reloaded.version == 2
    assert collect_tables(reloaded) == collect_tables(warehouse)
    assert (published / "someone_elses_table").read_text() == "stays"


def test_reload_replaces_all_data_while_open_readers_keep_their_snapshot(
    spark, empty_folder, published
):
    previous = Warehouse(spark, str(published))
    reloaded = load_warehouse(Sources.read(spark, empty_folder), str(published))
    tables = collect_tables(reloaded)
    assert reloaded.row_counts == {name: len(rows) for name, rows in tables.items()}
    assert (tables["dim_age"], tables["dim_language"]) == ([(0, "Unknown")], [])
    assert previous.select("response_id").count() == previous.max_rows > 0


def duplicate_rows(df, condition):
    return df.unionAll(df.where(condition))


def replace_column(df, column, expression):
    return df.withColumn(column, F.expr(expression))


FAULTS = {
    "country tables": (
        lambda s: replace(
            s,
            costs=duplicate_rows(
                replace_column(s.costs, "rent_index", "1e5D"), "country = 'Georgia'"
            ).where("country = 'Georgia'"),
            master=replace_column(
                s.master, "alpha3", "if(alpha3 = 'ICE', 'ICEX', alpha3)"
            ),
            aliases=duplicate_rows(s.aliases, "raw_name = 'Kartli'"),
        ),
        {
            "country_name is unique": 1,
            "alpha3 is unique": 1,
            "alpha3 has at most 3 characters": 1,
            "rent_index fits decimal(6,1)": 2,
            "raw_name is unique per source": 1,
        },
        {"dim_geography": 3, "country_aliases": 2},
    ),
    "responses": (
        lambda s: replace(
            s,
            responses=replace_column(
                replace_column(
                    s.responses.where("country = 'Georgia'").limit(5), PAY, "5e9D"
                ),
                "response_id",
                "bigint(NULL)",
            ),
        ),
        {"response_id is present": 5, "comp_adjusted fits decimal(12,2)": 5},
        {"fact_survey_response": 5},
    ),
}


@pytest.mark.parametrize("fault", FAULTS)
def test_rejected_load_reports_violations_and_writes_nothing(survey, published, fault):
    inject_fault, expected_violations, expected_row_counts = FAULTS[fault]
    files_before = set(published.rglob("*"))
    with pytest.raises(LoadRejected) as exc_info:
        load_warehouse(inject_fault(survey.sources), str(published))

    assert {v.rule: v.count for v in exc_info.value.violations} == expected_violations
    invalid_dfs = exc_info.value.offending_rows()
    assert {
        table: df.count() for table, df in invalid_dfs.items()
    } == expected_row_counts
    assert set(published.rglob("*")) == files_before


def test_opening_unpublished_warehouse_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path))


@pytest.mark.parametrize("languages", ["languages", "language_name"])
def test_warehouse_facts_match_cleaned_survey(warehouse, survey, languages):
    columns = [
        *("response_id", "country_name", "alpha3", "sub_region", "region", "col_index"),
        *("years_code_pro", "experience_band", *CATEGORY_ATTRIBUTES, languages),
        *("comp_usd", "comp_adjusted", "usd_cents", "adjusted_cents"),
    ]
    assert_same_rows(warehouse.select(*columns), survey.select(*columns))
    assert_same_rows(warehouse.adjusted(*columns), survey.adjusted(*columns))


def test_report_joins_only_required_dimensions(spark, warehouse_location):
    warehouse = Warehouse(
        create_isolated_session(spark, NO_AUTO_BROADCAST_CONF), warehouse_location
    )
    plan = get_executed_plan(warehouse.adjusted("region", "work_mode"))
    assert plan.count("FileScan") == 3
    assert "Exchange hashpartitioning" not in plan


def test_dimension_filter_is_pushed_down_to_fact_table(warehouse):
    plan = get_executed_plan(
        median_pay(warehouse, ["region"], where={"work_mode": "Remote"})
    )
    assert plan.count("FileScan") == 2
    assert re.search(r"remotework_key#\d+ = \d+", plan)


@pytest.mark.parametrize(
    "by, options",
    [
        (
            ["language_name", "region"],
            {"without": {"work_mode": ["Remote", "no such mode"]}},
        ),
        (["work_mode", "devtype_name"], {"sets": cube("work_mode", "devtype_name")}),
        (["work_mode"], {"where": {"work_mode": "no such mode"}}),
    ],
)
def test_grouping_by_surrogate_key_matches_grouping_by_name(
    any_scale, survey, warehouse_location, by, options
):
    actual_df = median_pay(Warehouse(any_scale, warehouse_location), by, **options)
    expected_df = median_pay(survey, by, **options)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


def test_raising_threshold_filters_countries_without_rescanning_facts(warehouse):
    ranking = CountryRanking.of(warehouse).precomputed()
    lenient, strict = (
        {
            row["country_name"]: row["median_adj"]
            for row in ranking.scorecard(min_n).collect()
        }
        for min_n in (5, 200)
    )
    assert strict == {"Georgia": lenient["Georgia"]}
    assert len(lenient) > 10
    assert "FileScan" not in get_executed_plan(ranking.scorecard(50))


def test_rollup_of_empty_region_returns_only_total_row(warehouse):
    assert collect_rows(region_rollup(warehouse, "Mars")) == [
        ("** TOTALE MARS **", 0, None)
    ]


def test_bound_parameters_prevent_sql_injection(warehouse):
    query = "SELECT count(*) FROM v_fact_geo WHERE country_name = :name"
    assert warehouse.sql(query, {"name": "Georgia"}).first()[0] > 0
    assert warehouse.sql(query, {"name": "x' OR 'a' = 'a"}).first()[0] == 0


@pytest.mark.parametrize("languages", ["languages", "language_name"])
def test_shuffles_on_dimension_keys_are_salted(
    spark, warehouse, warehouse_location, languages
):
    columns = ("response_id", "country_name", "devtype_name", languages)
    df = Warehouse(
        create_isolated_session(spark, HUGE_DATA_CONF), warehouse_location
    ).select(*columns)
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", get_executed_plan(df))
    dimension_shuffles = [keys for keys in shuffles if not keys.startswith("fact_key")]
    assert dimension_shuffles and all("_salt" in keys for keys in dimension_shuffles)
    assert_same_rows(df, warehouse.select(*columns))


def test_repricing_rejects_invalid_costs_and_preserves_data_with_same_costs(
    spark, survey, warehouse, warehouse_location, tmp_path
):
    target = str(shutil.copytree(warehouse_location, tmp_path / "copy"))
    costs_df = survey.sources.costs
    aliases_df = survey.sources.aliases
    for invalid_df in (
        costs_df.union(costs_df),
        costs_df.withColumn("cost_of_living_index", F.lit(1e-9)),
    ):
        with pytest.raises(LoadRejected):
            reprice_warehouse(target, invalid_df, aliases_df)
    repriced = reprice_warehouse(target, costs_df, aliases_df)
    assert repriced.version == warehouse.version + 1
    for table in (FACT, GEOGRAPHY):
        assert_same_rows(repriced.table(table), warehouse.table(table))


def test_large_warehouse_joins_fact_and_bridge_tables_without_shuffle(
    spark, awkward_folder, warehouse, tmp_path
):
    session = create_isolated_session(
        spark, {**LARGE_DATA_CONF, **NO_AUTO_BROADCAST_CONF}
    )
    large_warehouse = load_warehouse(
        Sources.read(session, awkward_folder), str(tmp_path)
    )
    assert large_warehouse.row_counts == warehouse.row_counts
    columns = ("response_id", "region", "devtype_name", "languages", "language_name")
    assert "Exchange hashpartitioning" not in get_executed_plan(
        large_warehouse.adjusted(*columns)
    )
    assert_same_rows(large_warehouse.adjusted(*columns), warehouse.adjusted(*columns))
