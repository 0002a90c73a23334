"""Tests that jobs with exact results match their reference SQL, run in DuckDB."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, create_isolated_session
from wagemart.plans import statements
from wagemart.plans.catalog import JOBS

# One example of each type of job that can also read from a published warehouse.
WAREHOUSE_JOBS = [
    "country_scorecard",
    "dimension_pay_profile",
    "geography_lookup",
    "language_pair_pay",
    "parameterized_query",
    "respondent_pay_standing",
    "smoke_ranking",
    "table_inventory",
]

# For each source table, the jobs that must still run when it is missing.
JOBS_BY_EMPTY_TABLE = {
    "survey_responses": ["dim_geography", "geography_lookup"],
    "cost_indices": [
        "alias_suggestions",
        "approx_distinct_stacks",
        "approx_trim_bounds",
        "bridge_table",
        "country_pay_outliers",
        "dim_categorical",
        "dim_experience",
        "dim_language",
        "implausible_response_scores",
        "language_share_by_country",
        "pay_model",
        "rejected_responses",
        "stage_audit",
        "stratified_sample",
        "stream_daily_intake",
    ],
}


def assert_job_matches_sql(spark, job, folder, raw_folder, conf):
    result_df = JOBS[job](create_isolated_session(spark, conf), folder)
    assert_matches_sql(result_df, raw_folder, statements.statement(job))


@pytest.mark.parametrize("table", JOBS_BY_EMPTY_TABLE)
def test_jobs_read_only_required_tables(spark, awkward_folder, tmp_path, table):
    ignore_table = shutil.ignore_patterns(f"{table}.*")
    folder = str(
        shutil.copytree(awkward_folder, tmp_path / "sources", ignore=ignore_table)
    )
    with ThreadPoolExecutor(6) as pool:
        assert all(
            pool.map(
                lambda job: JOBS[job](spark, folder).count(), JOBS_BY_EMPTY_TABLE[table]
            )
        )


def test_head_to_head_sums_wins_across_pay_range_partitions(spark, awkward_folder):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    assert_job_matches_sql(
        spark, "country_head_to_head", awkward_folder, awkward_folder, no_coalesce_conf
    )
