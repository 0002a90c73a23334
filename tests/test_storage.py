"""Tests for scratch storage, snapshots and incremental tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows
from wagemart.storage.files import Location
from wagemart.storage.incremental import IncrementalTable
from wagemart.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    create_scratch_folder,
    ensure_shared_root,
)
from wagemart.storage.snapshots import Snapshots


def make_stub_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    assert ensure_shared_root(session) == "hdfs:///shared"
    assert session.sparkContext.chosen == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        ensure_shared_root(make_stub_session(master, {}))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        Path(ensure_shared_root(make_stub_session("local[2]", {}))).parent == tmp_path
    )


def test_scratch_folders_are_unique_and_under_shared_root(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(ensure_shared_root(spark))


def test_make_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Location(spark, str(tmp_path)).make_temporary_folder()


def test_discard_requires_folder_created_by_same_instance(spark, tmp_path):
    location = Location(spark, str(tmp_path / "own"))
    location.make_folder()
    with pytest.raises(PermissionError):
        Location(spark, location.path).discard()
    location.discard()
    assert not location.exists()


def test_latest_returns_most_recent_version(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    for version in range(1, 19):
        snapshots.commit([])
        assert snapshots.latest()["version"] == version


def test_only_commits_change_current_version(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    assert snapshots.latest() is None
    for folder in ("first", "second", "abandoned"):
        Path(snapshots.path(folder)).mkdir(parents=True)
    snapshots.commit(["first"])
    snapshots.commit(["second"], note="é")
    (tmp_path / "commits" / "unfinished.draft").write_text("{")

    assert snapshots.latest() == {"version": 2, "folders": ["second"], "note": "é"}
    assert snapshots.unused_paths() == [
        snapshots.path("abandoned"),
        snapshots.path("first"),
    ]


def test_small_upserts_are_stored_as_deltas_until_compaction(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = IncrementalTable(spark, str(tmp_path), "id long, n long", sum_by_id)
    assert table.read().isEmpty()
    path_counts = []
    for batch_id, size in [(0, 20), (1, 3), (1, 3), (2, 3), (3, 1)]:
        table.upsert(spark.range(size).selectExpr("id", "1L AS n"), batch_id)
        path_counts.append(len(Snapshots(spark, str(tmp_path)).current_paths()))
        assert table.read().count() == 20

    assert path_counts == [1, 2, 2, 3, 1]
    assert sorted(collect_rows(table.read()))[:4] == [(0, 4), (1, 3), (2, 3), (3, 1)]
