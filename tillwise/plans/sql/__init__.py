"""Reference SQL (DuckDB dialect) stating what some catalog queries return.

Each ``<query>.sql`` file reads the input tables as views named after them
(``invoice_lines``, ``stream_records``, ``stock_levels``, ``holiday_dates``).
The test-suite runs them with DuckDB and compares the results with the Spark
queries of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {n: load(n) for n in names()}
