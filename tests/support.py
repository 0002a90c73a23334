"""Test helpers for computing expected results and comparing DataFrames against them."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from wagemart.plans.statements import with_shared_tables
from wagemart.settings import MAX_BROADCAST_BYTES_KEY, MAX_TASK_ROWS_KEY
from wagemart.sources.tables import SCHEMAS

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark picks join strategies as usual, but any broadcast fails the query.
FAIL_ON_BROADCAST_CONF = {"spark.sql.maxBroadcastTableSize": "1b"}

# Low thresholds let a few hundred rows exercise the code paths meant for billions.
LARGE_DATA_CONF = {MAX_TASK_ROWS_KEY: "60"}
HUGE_DATA_CONF = {
    MAX_TASK_ROWS_KEY: "10",
    MAX_BROADCAST_BYTES_KEY: "0",
    **NO_AUTO_BROADCAST_CONF,
}

_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def create_isolated_session(spark, conf):
    """Create a session with its own config and temp views on the same SparkContext."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        path_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(path_glob)).create_view(table)
    return connection


def run_reference_query(folder: str, query: str) -> pd.DataFrame:
    """Run a DuckDB query against the SQL statements' shared tables, such as `facts`."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_shared_tables(query)).df()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected, ordered=False):
    """Assert rows are equal, comparing doubles to nine digits. Either side may be a DataFrame."""
    sides = [
        collect_rows(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    actual, expected = (
        sides if ordered else [sorted(side, key=_sort_key) for side in sides]
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_with_tolerance, expected_row))


def assert_matches_sql(df: DataFrame, folder: str, sql: str):
    """Assert the schema and rows match the DuckDB query, including row order if it is sorted."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        ordered = sql.splitlines()[-2].startswith("ORDER BY")
        assert_same_rows(df, expected.fetchall(), ordered)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _with_tolerance(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
    return value


def _sort_key(row):
    def to_comparable(value):
        if value is None or (isinstance(value, float) and math.isnan(value)):
            return (0 if value is None else 2, 0)
        return (1, float(f"{value:.7g}") if isinstance(value, float) else value)

    return tuple(map(to_comparable, row))
