"""Plain DuckDB SQL stating what each query returns, for checking the Spark
operators against an independent engine over the same raw tables.

Each statement is the shared prelude of cleaned and current tables
(``sql/current_tables.sql``) followed by the query's own SQL file.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

PRELUDE = "current_tables"


@cache
def _read(name: str) -> str:
    return resources.files("orderlake.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("orderlake.operators").joinpath("sql")
    names = sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n != PRELUDE]


def duckdb_statement(name: str) -> str:
    """The full DuckDB statement for query ``name``."""
    return _read(PRELUDE) + "\n" + _read(name)
