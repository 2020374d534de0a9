"""SQL statements of the queries whose result SQL can state exactly.

Each ``<query>.sql`` file in this folder computes the same rows as the query
of that name, over views named after the store's tables.  They serve as
independent checks of the DataFrame plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def sql_text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
