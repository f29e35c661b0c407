"""Measure a job's shuffle output from the shuffle files of a local Spark session."""

import re
from contextlib import suppress
from pathlib import Path

from quillrank import workspace
from quillrank.workspace import derive_session


def shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle data file on disk."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def shuffle_retaining_session(spark):
    """Return a session that disables automatic broadcast joins and retains shuffle files for measurement."""
    conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": False}
    return derive_session(spark, {**conf, "spark.sql.autoBroadcastJoinThreshold": -1})


def measure_shuffle_bytes(spark, job):
    existing_files = shuffle_file_sizes(spark)
    job()
    return sum(
        size
        for file, size in shuffle_file_sizes(spark).items()
        if file not in existing_files
    )


def track_broadcast_columns(monkeypatch):
    """Return a set that collects the columns Spark plans to broadcast for subsequently materialized DataFrames."""
    columns, original_store = set(), workspace._store

    def store_spy(df, *args):
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for column_list in re.findall(
            r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan
        ):
            columns.update(re.findall(r"(\w+)#", column_list))
        return original_store(df, *args)

    monkeypatch.setattr(workspace, "_store", store_spy)
    return columns


def track_stored_types(monkeypatch):
    """Return a set that collects the ``(name, type)`` of every column in subsequently materialized DataFrames."""
    dtypes, original_store = set(), workspace._store

    def store_spy(df, *args):
        dtypes.update(df.dtypes)
        return original_store(df, *args)

    monkeypatch.setattr(workspace, "_store", store_spy)
    return dtypes
