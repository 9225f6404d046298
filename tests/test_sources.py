"""Tests for the table store, scratch tables and JDBC access."""

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, when

from linernotes import schemas
from linernotes.queries import loading
from linernotes.sources import scratch
from linernotes.sources.jdbc import configured_database
from linernotes.sources.store import TableStore
from tests.support.frames import assert_rows, collect_column

ID_SCHEMA = schemas.table(id=schemas.LONG)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(
        spark, str(tmp_path / "with space"), {"one": ID_SCHEMA, "other": ID_SCHEMA}
    )


def test_replace_append_and_clear(spark, store):
    assert store.current().read("one").collect() == []
    with store.publish() as draft:
        draft.replace_all(one=spark.range(2), other=spark.range(1))
    first_snapshot = store.current()
    with store.publish() as draft:
        draft.append("one", spark.range(5, 6))
    assert collect_column(store.current().read("one"), "id") == [0, 1, 5]
    assert collect_column(store.current().read("other"), "id") == [0]
    with store.publish() as draft:
        draft.clear("other")
    assert store.current().read("other").collect() == []
    assert collect_column(first_snapshot.read("one"), "id") == [0, 1]
    assert store.unused_folders() == first_snapshot.paths("other")


def test_single_write_replaces_two_tables(spark, store):
    target_table = when(col("id") < 3, "one").otherwise("other")
    for count, expected_other_ids in [(5, [3, 4]), (3, [])]:
        with store.publish() as draft:
            draft.replace_divided(["one", "other"], spark.range(count), target_table)
        assert collect_column(store.current().read("one"), "id") == [0, 1, 2]
        assert collect_column(store.current().read("other"), "id") == expected_other_ids
        assert len(store.unused_folders()) == draft.version - 1


def test_interrupted_run_publishes_nothing(spark, store):
    with pytest.raises(InterruptedError), store.publish() as draft:
        draft.replace("one", spark.range(3))
        raise InterruptedError
    assert store.current().version == 0
    assert store.unused_folders() == draft.paths("one")


def test_second_concurrent_commit_fails(spark, store):
    with pytest.raises(
        FileExistsError
    ), store.publish(), store.publish() as first_committer:
        first_committer.replace("one", spark.range(1))
    assert collect_column(store.current().read("one"), "id") == [0]


def test_scope_removes_only_its_own_scratch_tables(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    outer_paths = get_input_paths(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        scoped_paths = get_input_paths(scratch.materialize(spark.range(3)))
    assert outer_paths[0].is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert all(path.exists() for path in outer_paths)
    assert not any(path.exists() for path in scoped_paths)


def test_local_session_temp_dir_is_removed_at_exit():
    program = """
from types import SimpleNamespace
from linernotes.sources.scratch import shared_folder
context = SimpleNamespace(master="local", getCheckpointDir=lambda: None, setCheckpointDir=print)
shared_folder(SimpleNamespace(sparkContext=context, conf={}))
"""
    repo_root = Path(__file__).parent.parent
    stdout = subprocess.check_output(
        [sys.executable, "-c", program], cwd=repo_root, timeout=120
    )
    temp_dir = Path(stdout.decode().strip())
    assert temp_dir.name.startswith("linernotes-") and not temp_dir.exists()


def test_cluster_never_falls_back_to_local_storage():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
    with pytest.raises(ValueError, match="jdbc.url"):
        configured_database(cluster_session)


@pytest.mark.parametrize("scheme", ["", "file:", "file://", "file://localhost"])
def test_embedded_database_accepts_local_paths_and_file_uris(
    spark, tmp_path, monkeypatch, scheme
):
    folder = tmp_path / "with space"
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{scheme}{folder}")
    database = configured_database(spark)
    database.replace("one", spark.range(3))
    assert collect_column(database.read("one", "id"), "id") == [0, 1, 2]
    assert len(list(folder.glob("*/derby-*"))) == 1


def test_database_round_trip_preserves_staging_tables(spark, awkward_catalogue):
    row_counts = {
        row[0]: row[1] for row in awkward_catalogue.expected("stage_catalog").fetchall()
    }
    expected = [(name, row_counts[name], 0, 0) for name in schemas.STAGING_TABLES]
    assert_rows(loading.database_round_trip(spark, awkward_catalogue.folder), expected)


def test_compaction_skips_folder_until_newer_folders_exceed_its_size(spark, store):
    oldest_paths = []
    for batch in range(9):
        with store.publish() as draft:
            draft.append("one", spark.range(batch, batch + 1, numPartitions=1))
            if len(draft.paths("one")) > 3:
                draft.compact("one")
        assert len(draft.paths("one")) <= 3
        oldest_paths.append(draft.paths("one")[0])
    assert [oldest_paths.index(path) for path in oldest_paths] == [
        0,
        0,
        0,
        3,
        3,
        3,
        3,
        3,
        3,
    ]
    assert collect_column(store.current().read("one"), "id") == list(range(9))
