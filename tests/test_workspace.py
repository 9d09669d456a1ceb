"""Tests that intermediate results use the shared checkpoint directory and jobs delete only their own scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from remitlake.sources.workspace import scratch_dir, get_checkpoint_dir


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master and the given configuration."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_scratch_dir_is_removed_on_failure_without_affecting_others(spark):
    with scratch_dir(spark, "trial") as other_dir:
        with pytest.raises(ZeroDivisionError), scratch_dir(
            spark, "trial"
        ) as failed_dir:
            Path(failed_dir.removeprefix("file:"), "half-written").touch()
            raise ZeroDivisionError
        assert not Path(failed_dir.removeprefix("file:")).exists()
        assert Path(other_dir.removeprefix("file:")).is_dir()
