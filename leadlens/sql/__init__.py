"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file here computes the query of that name straight from
the raw extracts registered as views under their table names.  The tests
compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every statement in this folder."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql") and not f.name.startswith("_"):
            out[f.name[:-4]] = _expand(f.read_text())
    return out


def _expand(sql: str) -> str:
    """Inline the shared warehouse CTEs where a statement asks for them."""
    marker = "-- @warehouse"
    if marker not in sql:
        return sql
    shared = resources.files(__name__).joinpath("_warehouse.sql").read_text()
    return sql.replace(marker, shared.rstrip())
