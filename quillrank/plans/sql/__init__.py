"""DuckDB SQL reference implementations of the exact queries, over tables of the same names.

The statements favour readability over scalability; the tests compare each query with its reference.
``_terms.sql`` defines the shared CTEs for records, roster, edges and ranks.
"""

from __future__ import annotations

from importlib.resources import files


def statements() -> dict[str, str]:
    """Return self-contained SQL statements keyed by query name."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    queries = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
    shared_ctes = queries.pop("_terms")
    return {
        name: f"{shared_ctes}SELECT * FROM (\n{query})"
        for name, query in sorted(queries.items())
    }
