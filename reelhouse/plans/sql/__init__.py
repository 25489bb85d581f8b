"""Reference SQL (DuckDB dialect) stating what some jobs compute, over the raw tables as views.

Each file is a standalone query over views named like the raw tables. The test suite runs them
in DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
