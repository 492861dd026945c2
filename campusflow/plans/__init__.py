"""Batch jobs over the campus tables.

Queries that can be stated in plain SQL also ship that SQL (``sql/<name>.sql``),
written for DuckDB over the same input tables; the test-suite runs both and
compares them row for row.
"""

from __future__ import annotations

from importlib import resources


def query_sql(name: str) -> str:
    """The plain-SQL statement of what query ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def query_sql_names() -> list[str]:
    """Names of the queries that have a plain-SQL statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
