"""DuckDB statements that state the results of the named queries over the source tables.

Each ``<name>.sql`` file reads the source tables as views under their own names and
returns what the query of the same name returns; the test suite compares both.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
