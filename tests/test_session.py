"""Tests for Spark session settings and shared scratch directories."""

from unittest.mock import Mock

import pytest

from floorwise.errors import UsageError
from floorwise.session import (
    TUNING_CONF,
    new_scratch_folder,
    get_shared_folder,
    apply_tuning_defaults,
)


def make_mock_session(master: str, settings: dict) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get = settings.get
    spark.conf.set = settings.__setitem__
    return spark


def test_tuning_defaults_do_not_override_user_settings():
    settings = {"spark.sql.files.maxPartitionBytes": "1g"}
    apply_tuning_defaults(make_mock_session("yarn", settings))
    assert settings == TUNING_CONF | {"spark.sql.files.maxPartitionBytes": "1g"}


def test_shared_folder_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(UsageError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session(master, {}))


def test_scratch_folders_are_unique(spark):
    first, second = (new_scratch_folder(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(get_shared_folder(spark))
