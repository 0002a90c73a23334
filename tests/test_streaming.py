"""Tests that streams match batch results regardless of micro-batch boundaries or restarts."""

import os
import random

import pytest

from tests import made_up
from tests.support import assert_matches_sql, get_executed_plan, create_isolated_session
from wagemart.plans import statements
from wagemart.plans.catalog import JOBS
from wagemart.streaming.corrections import LateUpsert
from wagemart.streaming.ingest import ResponseIngest
from wagemart.streaming.intake import DailyIntake
from wagemart.streaming.scorecard import LiveScorecard

STREAMS = {
    "stream_response_ingest": ResponseIngest,
    "stream_daily_intake": DailyIntake,
    "stream_late_upsert": LateUpsert,
    "stream_country_scorecard": LiveScorecard,
}

YEARS_AGO = 1_000_000_000


def delete_last_commit(target):
    """Simulate a crash after the last batch was written but before Spark committed it."""
    commits_dir = target / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_restarts_replays_and_late_duplicates(spark, tmp_path, name):
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})
    table = STREAMS[name].source_table
    target = tmp_path / "target"
    rows = made_up.generate_edge_case_responses()
    if table == "late_responses":
        rows = made_up.generate_edge_case_deliveries(rows)
    parts = [rows[i::4] for i in range(4)] + [[], rows[:50]]
    folder = made_up.write_sources(tmp_path, **{table: parts[0]})

    def write_part_files(*indices):
        for i in indices:
            path = tmp_path / f"{table}.parquet" / f"part-{i}.parquet"
            made_up.write_table(path, table, parts[i])

    def assert_matches_batch():
        result_df = JOBS[name](session, folder, str(target))
        assert_matches_sql(result_df, folder, statements.statement(name))

    assert_matches_batch()
    write_part_files(1, 2)
    STREAMS[name](session, str(target)).catch_up(folder, files_per_batch=1)
    delete_last_commit(target)
    write_part_files(4)
    assert_matches_batch()
    write_part_files(3, 5)
    os.utime(tmp_path / f"{table}.parquet" / "part-3.parquet", (YEARS_AGO, YEARS_AGO))
    assert_matches_batch()


def test_starting_stream_preserves_session_conf(spark, empty_folder, tmp_path):
    session = create_isolated_session(spark, {})
    original_conf = session.conf.getAll
    assert ResponseIngest(session, str(tmp_path)).catch_up(empty_folder).isEmpty()
    assert session.conf.getAll == original_conf


def test_small_batch_reads_small_fraction_of_pay_history(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    history = [
        made_up.make_response(
            i, rng.choice(made_up.GENERIC_COUNTRIES), rng.lognormvariate(11, 0.1)
        )
        for i in range(30_000)
    ]
    folder = made_up.write_sources(tmp_path, survey_responses=history[10:])
    job = LiveScorecard(spark, str(tmp_path / "target"))
    job.catch_up(folder)

    scanned_dfs, original_read = [], job.read_cells
    monkeypatch.setattr(
        job,
        "read_cells",
        lambda cells: scanned_dfs.append(original_read(cells)) or scanned_dfs[-1],
    )
    late_path = tmp_path / "survey_responses.parquet" / "part-1.parquet"
    made_up.write_table(late_path, "survey_responses", history[:10])
    reference_sql = statements.statement("stream_country_scorecard")
    assert_matches_sql(job.catch_up(folder), folder, reference_sql)
    assert 0 < sum(df.count() for df in scanned_dfs) < 0.02 * len(history)
    assert all("PushedFilters: [In(cell" in get_executed_plan(df) for df in scanned_dfs)
