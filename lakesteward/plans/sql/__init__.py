"""Reference SQL of the queries, written independently for DuckDB over the same tables.

Each file states what one query returns, with the tables registered as views under their
names. The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference statement of query ``name``, or None when it has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None
