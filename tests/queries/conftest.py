"""Fixtures that run queries concurrently, once per dataset.

On small tables, Spark planning and scheduling dominate the runtime, so queries are submitted ahead
of the selected tests. Each test is matched to its query by name.
"""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quillrank.plans import (
    dumps,
    graphs,
    rankings,
    records,
    rosters,
    sql,
    streams,
    venues,
)
from tests.support.compare import assert_equi_joins, assert_same, collect_rows, run_sql
from tests.support.plain import Tables

QUERIES = {
    name: query
    for module in (dumps, graphs, rankings, records, rosters, streams, venues)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


class QueriedTables(Tables):
    """Pure-Python reference tables, with helpers to run and verify the library's queries on the same data."""

    def __init__(
        self,
        data_dir: str,
        spark: SparkSession,
        output_root: Path,
        thread_pool: ThreadPoolExecutor,
    ) -> None:
        super().__init__(data_dir)
        self._spark = spark
        self._outputs = output_root
        self._threads = thread_pool
        self._runs: dict[Callable, Future] = {}

    def start(self, query: Callable) -> Future:
        if query not in self._runs:
            self._runs[query] = self._threads.submit(self._run, query)
        return self._runs[query]

    def result_of(self, query: Callable, schema: str) -> list[tuple]:
        actual_schema, rows = self.start(query).result()
        assert actual_schema == schema
        return rows

    def output_of(self, query: Callable) -> Path:
        """Return the query's output directory."""
        return self._outputs / query.__name__

    def check(self, query: Callable, schema: str, expected: Iterable[tuple]) -> None:
        """Assert that the query's full result matches ``expected`` and its SQL equivalent, if any."""
        rows = self.result_of(query, schema)
        assert_same(rows, expected)
        if statement := sql.statements().get(query.__name__):
            sql_columns, sql_rows = run_sql(statement, self.folder)
            assert sql_columns == [column.split()[0] for column in schema.split(", ")]
            assert_same(rows, sql_rows)

    def _run(self, query: Callable) -> tuple[str, list[tuple]]:
        options = (
            {"output": str(self.output_of(query))}
            if "output" in inspect.signature(query).parameters
            else {}
        )
        result_df = query(self._spark, self.folder, **options)
        assert_equi_joins(result_df)
        return ", ".join(
            f"{name} {dtype}" for name, dtype in result_df.dtypes
        ), collect_rows(result_df)


@pytest.fixture(scope="package")
def open_tables(request, spark, tmp_path_factory):
    thread_pool = ThreadPoolExecutor(max_workers=5)

    def create_harness(fixture_name: str, default_dir: str) -> QueriedTables:
        data_dir = request.config.getoption("--tables", None) or default_dir
        harness = QueriedTables(
            data_dir, spark, tmp_path_factory.mktemp(fixture_name), thread_pool
        )
        for test in request.session.items:
            matching_names = [
                name for name in QUERIES if test.name.startswith(f"test_{name}")
            ]
            if matching_names and fixture_name in test.fixturenames:
                harness.start(QUERIES[max(matching_names, key=len)])
        return harness

    yield create_harness
    thread_pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="package")
def tables(open_tables, awkward) -> QueriedTables:
    """Return a harness for the ``--tables`` dataset, defaulting to the edge-case tables."""
    return open_tables("tables", awkward.folder)


@pytest.fixture(scope="package")
def sample(open_tables) -> QueriedTables:
    """Return a harness for a sample bibliography with enough structure to evaluate models and estimates."""
    return open_tables("sample", f"{os.environ['TEST_DATA_DIR']}/sf0.01")
