"""Reference SQL (DuckDB dialect) stating what some jobs return. Each file
is named for the job it describes and reads tables registered as views
under their own names; tests compare the Spark job with it."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}
