"""Shared Spark session and source data fixtures."""

import os
from pathlib import Path

import pytest

from tests import made_up
from tests.support import HUGE_DATA_CONF, create_isolated_session
from wagemart.cleaning.responses import CleanSurvey
from wagemart.session import build_session
from wagemart.sources.tables import Sources
from wagemart.warehouse.load import load_warehouse


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["small", "as if huge"])
def any_scale(spark, request):
    """Parametrize the session to cover both small-scale and large-scale query plans."""
    return (
        spark
        if request.param == "small"
        else create_isolated_session(spark, HUGE_DATA_CONF)
    )


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    responses = made_up.generate_edge_case_responses()
    return made_up.write_sources(
        tmp_path_factory.mktemp("awkward"),
        survey_responses=responses,
        late_responses=made_up.generate_edge_case_deliveries(responses),
        source_files=made_up.FILES,
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return made_up.write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def survey(spark, awkward_folder):
    return CleanSurvey.read(spark, awkward_folder)


@pytest.fixture(scope="session")
def survey_at_any_scale(any_scale, awkward_folder):
    return CleanSurvey.read(any_scale, awkward_folder)


@pytest.fixture(scope="session")
def warehouse_location(spark, awkward_folder, tmp_path_factory):
    """Build a shared warehouse from the edge-case sources. Tests must not publish loads to it."""
    location = str(tmp_path_factory.mktemp("warehouse"))
    load_warehouse(Sources.read(spark, awkward_folder), location)
    return location
