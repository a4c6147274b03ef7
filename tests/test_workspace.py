from pathlib import Path
from unittest.mock import Mock

import pytest

from ledgerward import workspace
from ledgerward.session import map_concurrently, create_local_df
from tests.helpers import session_settings


def mock_session_without_checkpoints(master: str, configured_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_session_without_checkpoints("yarn", "hdfs:///shared")
    assert workspace.get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_CONF_KEY):
        workspace.get_checkpoint_dir(mock_session_without_checkpoints("yarn", None))


def test_local_session_defaults_to_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dir = workspace.get_checkpoint_dir(
        mock_session_without_checkpoints("local[2]", None)
    )
    assert Path(checkpoint_dir).parent == tmp_path


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "other").write_text("kept")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(
            spark, {workspace.CHECKPOINT_DIR_CONF_KEY: str(tmp_path)}
        ):
            with workspace.temporary_folder(spark, "test") as temp_dir:
                assert Path(temp_dir).parent == tmp_path
                Path(temp_dir, "file").write_text("gone")
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_store_reports_row_count_size_and_nullable_columns(spark):
    stored = workspace.store(
        create_local_df(spark, [(1, "\u00e9" * 500), (2, None)], "n int, text string")
    )
    assert (stored.n_rows, stored.nullable) == (2, {"text"})
    assert 1000 < stored.n_bytes < 1100
    assert stored.renamed("a", "b").nullable == {"b"}


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2], 2) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0], 2)
