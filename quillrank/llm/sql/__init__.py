"""DuckDB SQL reference implementations of the exact corpus queries, written for readability rather than scale."""

from __future__ import annotations

from importlib.resources import files


def get_statement(query_name: str) -> str:
    """Return the SQL statement for the named query function."""
    return (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")
