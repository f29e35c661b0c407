"""Durable storage for intermediate results under ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import inspect
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from quillrank.filesystem import FileSystemClient

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="quillrank-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, grouped by application to simplify cleanup."""
    return f"{_temporary_folder.get() or _application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results materialized in this context on exit. They must not be read afterwards."""
    parent = _application_folder(spark)
    with FileSystemClient(spark, parent).temporary_folder(parent) as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(frame: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to the shared directory and read it back, optionally into another session.

    The copy survives executor loss and has accurate size statistics. Spark therefore broadcasts it
    only when it really is small, and otherwise uses a shuffle join whose skewed partitions adaptive
    query execution (AQE) can split.
    """
    return _store(
        frame, new_folder(frame.sparkSession, "table"), session or frame.sparkSession
    )


def run_with_cleanup(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run ``job``, materialize its output and delete its intermediate results."""
    path = new_folder(spark, "table")
    with temporary_results(spark):
        return _store(job(), path, spark)


def leaves_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function whose first argument is a DataFrame or graph to run under :func:`run_with_cleanup`."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        return run_with_cleanup(
            get_session_from_args(job, args, kwargs), lambda: job(*args, **kwargs)
        )

    return wrapper


def get_session_from_args(job: Callable, args: tuple, kwargs: dict) -> SparkSession:
    """Return the SparkSession of a call's first argument, whether passed by position or by keyword."""
    return inspect.signature(job).bind(*args, **kwargs).args[0].sparkSession


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint. Unlike :func:`materialize`, this preserves partitioning."""
    shared_root(frame.sparkSession)
    with _shuffle_cleanup(frame.sparkSession):
        # Spark reads the shuffle cleanup setting at DataFrame creation, so create a new DataFrame.
        return frame.select("*").checkpoint()


def derive_session(
    spark: SparkSession, overrides: Mapping[str, object]
) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus ``overrides``, without modifying ``spark``."""
    session = spark.newSession()
    inherited = session.conf.getAll
    changed = {
        key: value
        for key, value in spark.conf.getAll.items()
        if inherited.get(key) != value
    }
    for key, value in {**changed, **overrides}.items():
        session.conf.set(key, value)
    return session


def bind_to_session(frame: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``frame`` to ``session`` so that it is planned with that session's configuration."""
    if frame.sparkSession is session:
        return frame
    view = f"quillrank_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles AQE does not resize: the session setting or the default parallelism."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def _store(frame: DataFrame, path: str, session: SparkSession) -> DataFrame:
    with _shuffle_cleanup(frame.sparkSession):
        frame.write.parquet(path)
    return session.read.schema(frame.schema).parquet(path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in this context, unless the session already configures it.

    A materialized result no longer needs its shuffle files, which would otherwise fill the disks until GC runs.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _application_folder(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/quillrank-{spark.sparkContext.applicationId}"
