"""Tests for the storage location and cleanup of intermediate results."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from quillrank.workspace import (
    checkpoint,
    derive_session,
    materialize,
    shared_root,
    temporary_results,
)
from tests.support.shuffles import shuffle_file_sizes


def make_session_stub(master, **settings):
    """Create a minimal SparkSession stub that simulates a cluster session."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_root_uses_configured_checkpoint_dir():
    assert (
        shared_root(
            make_session_stub("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "spark://example.invalid:7077"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_session_stub(master))


def test_only_temporary_results_are_removed(spark):
    retained_df = materialize(spark.range(3))
    with temporary_results(spark):
        temporary_files = materialize(spark.range(5)).inputFiles()
    assert shared_root(spark).removeprefix("file:") in temporary_files[0]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(*temporary_files)
    assert retained_df.count() == 3


@pytest.mark.parametrize("store", [materialize, checkpoint])
def test_storing_result_removes_shuffle_files_and_preserves_config(spark, store):
    initial_files = shuffle_file_sizes(spark)
    initial_conf = spark.conf.getAll
    stored_df = store(spark.range(1000).selectExpr("id % 100 AS id").distinct())
    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 5
    while (
        remaining_files := shuffle_file_sizes(spark).keys() - initial_files
    ) and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not remaining_files
    assert stored_df.count() == 100 and spark.conf.getAll == initial_conf


def test_derived_session_inherits_config_without_modifying_parent(spark):
    parent = derive_session(spark, {"spark.sql.files.maxPartitionBytes": "1234"})
    child = derive_session(parent, {"spark.sql.adaptive.enabled": False})
    assert child.conf.get("spark.sql.files.maxPartitionBytes") == "1234"
    assert [
        session.conf.get("spark.sql.adaptive.enabled") for session in (parent, child)
    ] == ["true", "false"]
