"""Domain models built from the generic operators: music listening and US arrivals."""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """Text of the SQL statement ``name`` kept beside the code of ``package``.

    These statements restate, in plain SQL over the raw tables, what a model
    computes; the test suite runs them on DuckDB and compares."""
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
