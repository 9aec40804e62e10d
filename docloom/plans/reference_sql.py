"""DuckDB reference SQL for jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes, over the store's tables registered as
views under their own names, exactly what the job of that name returns. The
tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
