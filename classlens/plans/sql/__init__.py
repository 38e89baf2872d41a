"""Independent SQL statements of what several reports compute.

Each ``<report>.sql`` file states the report as plain SQL over the input
tables (DuckDB dialect), written the direct way: joins of every pair and
window ranks, no bucketing. The tests run them with DuckDB and compare the
results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of one report."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reports that have SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
