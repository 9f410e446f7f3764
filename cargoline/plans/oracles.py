"""Reference SQL for the reports, written for DuckDB.

Each ``sql/<query>.sql`` file states what one query returns, independently of
the Spark plan that computes it. ``sql/clean_lines.sql`` holds the cleaning rules
they share. Most start from the raw source tables; reports over the warehouse
start from its tables, ``fact`` and ``dim_*``. Tests run both and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
SHARED = "clean_lines"
_WAREHOUSE = re.compile(r"\b(fact|dim_[a-z]+)\b")


def _statements(over_warehouse: bool) -> dict[str, str]:
    shared = (SQL_DIR / f"{SHARED}.sql").read_text().strip()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        body = path.read_text().strip()
        if path.stem == SHARED or bool(_WAREHOUSE.search(body)) != over_warehouse:
            continue
        if body.upper().startswith("WITH "):
            out[path.stem] = f"WITH {shared},\n{body[5:]}"
        else:
            out[path.stem] = f"WITH {shared}\n{body}"
    return out


def oracle_statements() -> dict[str, str]:
    """Query name to a DuckDB statement over views order_export, order_updates, ..."""
    return _statements(over_warehouse=False)


def warehouse_statements() -> dict[str, str]:
    """Query name to a DuckDB statement that also reads views fact and dim_*."""
    return _statements(over_warehouse=True)
