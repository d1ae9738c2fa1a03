"""Tests for the shared checkpoint directory, temporary session settings and concurrent actions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tillwatch import runtime


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = runtime.checkpoint(spark.range(10))
    assert list(Path(checkpoint_dir).glob("*/rdd-*/part-*"))
    assert all(
        checkpoint_dir in path for path in runtime.written(checkpointed_df).inputFiles()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(session)


def test_session_setting_is_restored_after_failure(spark):
    config_key = "spark.sql.shuffle.partitions"
    with pytest.raises(KeyError), runtime.session_setting(spark, config_key, "3"):
        raise KeyError(config_key)
    assert spark.conf.get(config_key) == "8"


def test_all_concurrent_actions_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark,
            lambda divisor: results.append(12 // divisor),
            [0, 1, 2, 3],
            workers=1,
        )
    assert results == [12, 6, 4]
