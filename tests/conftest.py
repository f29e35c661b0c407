"""Shared fixtures, including a session-scoped SparkSession and small edge-case tables."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from quillrank import workspace
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import assert_equi_joins
from tests.support.plain import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder of tables instead of the built-in odd rows",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Tables:
    """Generate small tables covering every kind of edge-case row."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tables_dir)
    return Tables(str(tables_dir))


@pytest.fixture(scope="session", autouse=True)
def keyed_joins_in_stored_steps():
    """Fail any test that materializes or checkpoints a DataFrame whose plan contains a cross join."""

    def with_join_check(store):
        def wrapper(frame, *args, **kwargs):
            assert_equi_joins(frame)
            return store(frame, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "_store", with_join_check(workspace._store))
        patch.setattr(DataFrame, "checkpoint", with_join_check(DataFrame.checkpoint))
        yield


@pytest.fixture
def stored_steps(monkeypatch):
    """Record the columns and row count of every DataFrame materialized or checkpointed during the test."""
    steps = []

    def with_recording(store):
        def wrapper(*args, **kwargs):
            stored_df = store(*args, **kwargs)
            steps.append((stored_df.columns, stored_df.count()))
            return stored_df

        return wrapper

    monkeypatch.setattr(workspace, "_store", with_recording(workspace._store))
    monkeypatch.setattr(DataFrame, "checkpoint", with_recording(DataFrame.checkpoint))
    return steps
