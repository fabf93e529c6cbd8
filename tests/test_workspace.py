"""Tests that intermediate results use the shared folder, and never local disk on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from beatbook.sources.folders import FolderManager
from beatbook.workspace import (
    SHARED_FOLDER_KEY,
    materialize_lookup,
    materialize,
    resolve_output_folder,
    get_shared_folder,
    store,
    temporary_tables,
)


def mock_session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_are_written_to_configured_folder(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_KEY))
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert (
        set(shared_dir.glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 5
    )
    assert all(
        str(shared_dir) in path
        for path in materialize_lookup(materialized_df).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://host"])
def test_cluster_requires_shared_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_KEY):
        get_shared_folder(mock_session_without_shared_folder(master))


def test_local_mode_defaults_to_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_shared_folder("local[8]")
    folder = get_shared_folder(session)
    assert folder.startswith(f"file:{tmp_path}")
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)


def test_release_deletes_only_reserved_paths(spark, tmp_path):
    folder_manager = FolderManager(spark)
    reserved_path = Path(folder_manager.reserve(f"{tmp_path}/own-"))
    reserved_path.mkdir()
    folder_manager.release(str(tmp_path))
    assert reserved_path.exists()
    folder_manager.release(str(reserved_path))
    assert tmp_path.exists() and not reserved_path.exists()


def test_temporary_tables_context_removes_only_its_own_tables_on_error(spark):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_KEY))
    output_dir = resolve_output_folder(spark, None)
    existing_df = store(spark.range(3))
    tables_before = set(shared_dir.glob("table-*"))
    with pytest.raises(InterruptedError), temporary_tables(spark):
        store(existing_df.filter("id > 0")).write.parquet(output_dir)
        assert len(set(shared_dir.glob("table-*")) - tables_before) == 1
        raise InterruptedError
    assert set(shared_dir.glob("table-*")) == tables_before
    assert existing_df.count() == 3 and spark.read.parquet(output_dir).count() == 2
