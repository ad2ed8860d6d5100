"""Tests for resolving working directories from the cluster configuration."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from landfall.runtime.folders import HadoopFolder
from landfall.runtime.workspace import new_folder_path, get_shared_root, staging_folder
from landfall.tasks.files import FileOpener


def session_without_setting(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session_without_setting("yarn")
    spark.conf.get.return_value = "hdfs:///shared"
    assert new_folder_path(spark, "run").startswith("hdfs:///shared/")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session_without_setting(master))


def test_staging_removes_only_its_own_folder(spark):
    with staging_folder(spark) as outer:
        with staging_folder(spark) as inner:
            spark.range(1).write.parquet(f"{inner}/rows")
        assert not Path(inner.removeprefix("file:")).exists()
        assert Path(outer.removeprefix("file:")).exists()


def test_unqualified_path_resolves_to_filesystem_uri_for_tasks(spark, tmp_path):
    path = str(tmp_path / "a b%20c")
    uri = HadoopFolder(spark, path).uri()
    assert uri == f"file:{path}" and FileOpener().locate(uri)[1] == path
