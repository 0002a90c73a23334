"""Test that invalid IDs or pay reject the entire load before any table is built."""

import math

import pytest

from tests import made_up
from tests.made_up import make_response
from tests.support import assert_same_rows
from wagemart.cleaning.rules import CleaningRules
from wagemart.sources.tables import Sources
from wagemart.warehouse import star
from wagemart.warehouse.load import LoadRejected, Violation, load_warehouse
from wagemart.warehouse.schema import FACT, Field


def test_invalid_responses_are_reported_before_staging(spark, tmp_path, monkeypatch):
    rows = [make_response(1), make_response(None), make_response(3, pay=1e10)]
    sources = Sources.read(
        spark, made_up.write_sources(tmp_path, survey_responses=rows)
    )
    monkeypatch.setattr(
        star, "spill", lambda *_: pytest.fail("The responses were staged")
    )
    with pytest.raises(LoadRejected) as exc_info:
        load_warehouse(
            sources, str(tmp_path / "target"), CleaningRules(trim_percents=(0, 100))
        )

    overflow_rules = ["comp_adjusted fits decimal(12,2)", "comp_usd fits decimal(12,2)"]
    violated_rules = [*overflow_rules, "response_id is present"]
    assert exc_info.value.violations == [
        Violation(FACT.name, rule, 1) for rule in violated_rules
    ]
    invalid_df = exc_info.value.offending_rows()[FACT.name]
    assert_same_rows(
        invalid_df.select("response_id", "country_name", "comp_usd", "broken_rules"),
        [
            (None, "Georgia", 50_000.0, ["response_id is present"]),
            (3, "Georgia", 1e10, overflow_rules),
        ],
    )


@pytest.mark.parametrize(
    "kind, limit", [("decimal(12,2)", 1e10), ("decimal(6,1)", 1e5)]
)
def test_decimal_overflow_check_matches_try_cast(spark, kind, limit):
    boundary_values = [
        limit - offset for offset in (2, 1, 0.5, 0.06, 0.04, 0.006, 0.004, 0, -1)
    ]
    amounts = [
        (sign * value,)
        for value in (0.0, *boundary_values, math.inf, math.nan)
        for sign in (1, -1)
    ]
    df = spark.createDataFrame(amounts, "amount double")
    assert_same_rows(
        df.selectExpr("amount", Field("amount", kind).misfit),
        df.selectExpr("amount", f"try_cast(amount AS {kind}) IS NULL"),
    )
