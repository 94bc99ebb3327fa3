"""Tests for resolving the checkpoint directory that stores intermediate results."""

from unittest import mock

import pytest

from pricemill.session import CHECKPOINT_DIR_KEY, get_shared_dir


def make_mock_session(master, conf):
    """Return a mock SparkSession with no checkpoint directory set on its context."""
    spark = mock.Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_configured_checkpoint_dir_is_used(master):
    spark = make_mock_session(master, {CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_session_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_session("yarn", {}))


def test_local_session_falls_back_to_default_checkpoint_dir():
    spark = make_mock_session("local[2]", {})
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()
