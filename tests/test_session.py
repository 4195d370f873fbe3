"""Tests for checkpoint directory handling and Spark session defaults."""

from unittest.mock import Mock

import pytest

from pixledger.session import checkpoint_as_table, get_shared_folder


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_are_written_to_configured_dir(spark):
    files = checkpoint_as_table(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn", None))


def test_defaults_apply_only_to_unset_configs(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
