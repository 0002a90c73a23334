"""Tests that training partitions respect the per-task row limit, regardless of compression."""

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests import made_up
from tests.support import collect_rows, create_isolated_session
from wagemart.plans import analysis
from wagemart.settings import MAX_TASK_ROWS_KEY
from wagemart.storage import scratch

ROW_LIMIT = 200
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Stop AQE from coalescing tiny partitions, so they behave like large ones.
NO_COALESCE_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


@pytest.fixture
def folder(tmp_path):
    rows = [
        made_up.make_response(i, pay=40_000.0 * (1 + i % 2), dev_type=f"Role {i % 2}")
        for i in range(1000)
    ]
    return made_up.write_sources(tmp_path, survey_responses=rows)


@pytest.fixture
def partition_sizes(monkeypatch):
    """Record the row count of each input partition for every regression fit."""
    sizes, original_fit = [], LinearRegression.fit

    def recording_fit(regression, df):
        sizes.append(
            [
                size
                for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
            ]
        )
        return original_fit(regression, df)

    monkeypatch.setattr(LinearRegression, "fit", recording_fit)
    return sizes


@pytest.fixture
def file_sizes(monkeypatch):
    """Record the row count of each task's output file for every table written to scratch."""
    sizes = []
    original_write = scratch.write_and_reread

    def recording_write(*args):
        stored_df = original_write(*args)
        sizes.append(
            [
                size
                for _, size in collect_rows(
                    stored_df.groupBy("_metadata.file_path").count()
                )
            ]
        )
        return stored_df

    monkeypatch.setattr(scratch, "write_and_reread", recording_write)
    return sizes


def test_pay_model_trains_on_all_rows_in_bounded_partitions(
    spark, folder, partition_sizes
):
    result_df = analysis.pay_model(
        create_isolated_session(spark, {MAX_TASK_ROWS_KEY: str(ROW_LIMIT)}), folder
    )
    assert [sum(sizes) for sizes in partition_sizes] == [800, 800]
    assert max(map(max, partition_sizes)) <= ROW_LIMIT
    assert result_df.where("abs(predicted_usd / comp_usd - 1) < 0.01").count() == 200


def test_plausibility_model_trains_on_all_rows_in_bounded_partitions(
    spark, folder, partition_sizes
):
    session = create_isolated_session(spark, {MAX_TASK_ROWS_KEY: str(ROW_LIMIT)})
    result_df = analysis.implausible_response_scores(session, folder)
    assert [sum(sizes) for sizes in partition_sizes] == [1000, 1000]
    assert max(map(max, partition_sizes)) <= ROW_LIMIT
    assert (
        result_df.where(
            "abs(expected_pay / pay - 1) < 0.01 AND NOT implausible"
        ).count()
        == 1000
    )


@pytest.mark.parametrize(
    ("job", "setting"),
    [
        (analysis.pay_model, SHUFFLE_PARTITIONS),
        (analysis.pay_model, INITIAL_PARTITIONS),
        (analysis.implausible_response_scores, SHUFFLE_PARTITIONS),
    ],
)
def test_deduplication_uses_bounded_partitions(
    spark, tmp_path, file_sizes, job, setting
):
    rows = [made_up.make_response(i, pay=40_000.0) for i in [*range(1000), *[7] * 500]]
    session = create_isolated_session(
        spark, {MAX_TASK_ROWS_KEY: str(ROW_LIMIT), setting: "2", **NO_COALESCE_CONF}
    )
    job(session, made_up.write_sources(tmp_path, survey_responses=rows))
    assert sum(file_sizes[0]) == 1000
    assert max(file_sizes[0]) <= ROW_LIMIT
    assert session.conf.get(setting) == "2"
