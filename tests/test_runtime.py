"""Tests for storing intermediate data where all executors can access it, and for running parallel actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tillhouse import runtime


def test_checkpoints_and_scratch_folders_use_configured_directory(spark):
    shared_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    runtime.checkpoint_rows(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) > existing_checkpoints
    assert runtime.new_scratch_folder(spark, "label").startswith(f"{shared_dir}/label-")


def test_cluster_requires_configured_checkpoint_directory():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(cluster_session)


def test_parallel_actions_preserve_order_and_propagate_errors(spark):
    assert runtime.run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_in_parallel(spark, lambda x: 1 / x, [1, 0])
