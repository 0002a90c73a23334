"""Test the cleaning rules on rows whose expected results can be verified by hand."""

import math
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.made_up import make_delivery, make_response
from tests.support import (
    NO_AUTO_BROADCAST_CONF,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    create_isolated_session,
)
from wagemart.cleaning.deliveries import ResponseTable
from wagemart.cleaning.responses import CleanSurvey
from wagemart.cleaning.rules import CleaningRules
from wagemart.plans import reports
from wagemart.sources.tables import ANSWERS, read_table

NO_TRIM = CleaningRules(trim_percents=(0, 100))


def test_country_is_stripped_aliased_once_and_matched_exactly(spark, tmp_path):
    expected = {
        "\u00a0Georgia ": "Georgia",
        " Sakartvelo": "Georgia",
        "Old Name": "Land A",
        "North Korea": "North Korea",
        "Kosovo ": "Kosovo",
        "Kosovo": "excluded_place",
        "Nomadic": "excluded_place",
        **dict.fromkeys(
            ["Kartli", "georgia", "South Korea", "No Region", " Nomadic", None],
            "unmatched_country",
        ),
    }
    rows = [
        make_response(response_id, country)
        for response_id, country in enumerate(expected)
    ]
    survey = CleanSurvey.read(
        spark, made_up.write_sources(tmp_path, survey_responses=rows)
    )
    outcomes_df = survey.screened().selectExpr(
        "country", "coalesce(reason, country_name)"
    )
    assert dict(collect_rows(outcomes_df)) == expected


def test_trim_bounds_are_inclusive_and_computed_from_valid_responses(spark, tmp_path):
    rows = [make_response(pay, pay=float(pay)) for pay in range(1, 102)]
    rows += [
        make_response(200, "Atlantis", 1e9),
        make_response(201, pay=math.nan),
        make_response(202, None, None),
    ]
    survey = CleanSurvey.read(
        spark, made_up.write_sources(tmp_path, survey_responses=rows)
    )
    rejected_df = (
        survey.screened().where("reason IS NOT NULL").select("response_id", "reason")
    )
    assert (survey.bounds.low, survey.bounds.high, survey.kept.count()) == (2, 100, 99)
    assert dict(collect_rows(rejected_df)) == {
        1: "below_trim",
        101: "above_trim",
        200: "unmatched_country",
        201: "no_pay",
        202: "no_pay",
    }


def test_adjusted_pay_uses_unrounded_index_and_is_null_without_valid_index(
    spark, tmp_path
):
    expected = {
        "Georgia": "150000.00",
        "Île Padée": "293398.53",
        "Zeroland": None,
        "Nanland": None,
    }
    rows = [make_response(1, country, 60_000.0) for country in expected]
    folder = made_up.write_sources(tmp_path, survey_responses=rows)
    facts_df = CleanSurvey.read(spark, folder, NO_TRIM).select(
        "country_name", "comp_adjusted"
    )
    assert dict(collect_rows(facts_df)) == {
        name: pay and Decimal(pay) for name, pay in expected.items()
    }


def test_mislabelled_master_row_matches_no_cost_index(spark, empty_folder):
    countries_df = reports.geography_lookup(spark, empty_folder)
    assert collect_rows(countries_df.select("country_name", "alpha3", "col_index")) == [
        ("Georgia", "GEO", Decimal("40.0")),
        ("Korea, Republic of", "KOR", Decimal("60.3")),
        ("North Korea", "PRK", None),
    ]


def test_duplicate_cost_rows_do_not_fan_out_facts(survey):
    costs_df = survey.sources.costs
    ambiguous_survey = CleanSurvey(
        replace(survey.sources, costs=costs_df.unionAll(costs_df))
    )
    assert ambiguous_survey.select("comp_usd").count() == survey.kept.count()
    with pytest.raises(Exception, match="More than one cost row"):
        ambiguous_survey.select("comp_adjusted").collect()


def test_trim_percents_must_be_ascending():
    with pytest.raises(ValueError, match="must rise"):
        CleaningRules(trim_percents=(99, 1))


def test_facts_plan_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, awkward_folder
):
    survey = CleanSurvey.read(
        create_isolated_session(spark, NO_AUTO_BROADCAST_CONF), awkward_folder
    )
    plan = get_executed_plan(survey.select("country_name", "comp_adjusted"))
    assert "ReadSchema: struct<country:string,converted_comp_yearly:double>" in plan
    assert "GreaterThanOrEqual(converted_comp_yearly" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "Python" not in plan


def test_merge_applies_upserts_and_withdrawals_idempotently(spark, tmp_path):
    export_rows = [
        make_response(response_id, remarks="first") for response_id in (1, 1, 2, 3, 4)
    ]
    deliveries = [
        make_delivery(11, 2, hour=1, remarks="wins the tie"),
        make_delivery(10, 2, hour=1, remarks="loses the tie"),
        make_delivery(12, 3, hour=2, withdrawn=True, remarks="erased"),
        make_delivery(13, 3, hour=1, remarks="too old to revive it"),
        make_delivery(14, 4, hour=1, withdrawn=True),
        make_delivery(15, 4, hour=2),
        make_delivery(16, 5, hour=1, remarks="new"),
        make_delivery(17, 6, hour=1, withdrawn=True),
    ]
    folder = made_up.write_sources(
        tmp_path, survey_responses=export_rows, late_responses=deliveries
    )
    late_df = read_table(spark, folder, "late_responses")
    table = ResponseTable(spark, str(tmp_path / "merged"))
    table.merge(late_df, export=read_table(spark, folder, "survey_responses"))

    expected = [
        (1, "kept", "first"),
        (2, "updated", "wins the tie"),
        (4, "updated", None),
        (5, "inserted", "new"),
    ]
    assert_same_rows(
        table.responses().select("response_id", "origin", "remarks"), expected
    )
    assert (
        table.versions().where("withdrawn").select(*ANSWERS).dropna(how="all").isEmpty()
    )
    versions_before = collect_rows(table.versions())
    table.merge(late_df)
    assert_same_rows(table.versions(), versions_before)
