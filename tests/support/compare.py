"""Helpers for comparing full result sets, ignoring row order and floating-point rounding error."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert_same(collect_rows(df), expected)


def assert_equi_joins(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert (
        "NestedLoop" not in plan and "Cartesian" not in plan
    ), "every join must have a key"


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(query)
        return result.columns, [tuple(map(_in_utc, row)) for row in result.fetchall()]


def assert_same(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_exact_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row!r:.400} is not {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def read_report_lines(report_dir: Path) -> list[tuple[str, float]]:
    """Read a report as (node, rank) pairs, checking that it is a single file sorted by descending rank."""
    (report_file,) = (
        entry
        for entry in Path(report_dir).iterdir()
        if not entry.name.startswith((".", "_"))
    )
    split_lines = (
        line.rpartition("\t")
        for line in report_file.read_bytes().decode().split("\n")[:-1]
    )
    lines = [(node, float(rank)) for node, _, rank in split_lines]
    assert lines == sorted(
        lines, key=lambda line: -line[1]
    ), f"{report_file} is not sorted"
    return lines


def _in_utc(value: object) -> object:
    return value.replace(tzinfo=timezone.utc) if isinstance(value, datetime) else value


def _exact_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float | datetime)])


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted
