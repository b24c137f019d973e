"""Tests that scratch tables use the shared checkpoint directory and are deleted on scope exit."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tabflow.execution import run_concurrently
from tabflow.sources.files import exists
from tabflow.sources.scratch import (
    CHECKPOINT_DIR,
    new_scratch_path,
    scratch_scope,
    stored,
)


def test_scope_deletes_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    outer_df = stored(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(KeyError), scratch_scope(spark):
        run_concurrently(
            spark, lambda: stored(spark.range(1)), lambda: stored(spark.range(2))
        )
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        raise KeyError
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_outlive_scope_defers_cleanup_to_parent_scope(spark):
    with scratch_scope(spark):
        with scratch_scope(spark):
            result = stored(stored(spark.range(3)), outlive_scope=True)
        file, *_ = result.inputFiles()
        assert result.count() == 3
    assert not exists(spark, file)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
