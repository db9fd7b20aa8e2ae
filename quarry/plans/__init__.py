"""The analyses: retail revenue and data quality, incident reports, word statistics.

Each function takes DataFrames and returns a DataFrame and reads no paths. Most run no
Spark job until the result is used; a few run small jobs while building their plan (the
row-count check before a broadcast, the rounds of the customer linking, the first phase of
the frequent-words search).
Some analyses have a DuckDB statement of the same result next to them (``<name>.sql``),
used by the tests as an independent check; ``duckdb_sql`` loads one.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def duckdb_sql(name: str) -> str | None:
    """The DuckDB statement stating the result of analysis ``name``, if one exists.

    A statement that names ``{_part}`` has the text of ``_part.sql`` put in there.
    """
    path = _HERE / f"{name}.sql"
    if not path.exists():
        return None
    sql = path.read_text()
    for part in _HERE.glob("_*.sql"):
        sql = sql.replace(f"{{{part.stem}}}", part.read_text())
    return sql


def duckdb_sql_names() -> list[str]:
    """Names of the analyses that have a DuckDB statement."""
    return sorted(p.stem for p in _HERE.glob("[!_]*.sql"))
