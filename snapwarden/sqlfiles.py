"""DuckDB SQL that states, query by query, what a job returns.

Each ``<name>.sql`` file sits beside the code of the job it describes and reads the input
tables as views named after them. The test suite runs it over the same Parquet files as
the Spark job and compares the two results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every statement file in the package, by name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def query_sql(name: str) -> str:
    """The SQL stating what job ``name`` returns."""
    files = sql_files()
    if name not in files:
        raise KeyError(f"no statement file for {name!r}")
    return files[name].read_text()
