"""DuckDB reference SQL for the jobs, used as an independent check.

Each query body lives in ``sql/<query>.sql``; the shared fragments
(``cleaned_tables``, ``core_tables``, ``marts``, ``balances``) define the cleaned
rows, the row-by-row validated core tables with their quarantine, the star schema
and the core balance history as common table expressions over the raw tables.  A body is
either a bare ``SELECT`` or further CTE definitions ending in one.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

FRAGMENTS = ("cleaned_tables", "core_tables", "marts", "balances")


@cache
def _read(name: str) -> str:
    return resources.files("ledgerflow.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files("ledgerflow.plans").joinpath("sql").iterdir()
             if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in FRAGMENTS)


def reference_sql(name: str) -> str:
    """Full SQL text for query ``name`` over views named after the raw tables."""
    body = _read(name).strip()
    head = "WITH\n" + ",\n".join(_read(f).strip() for f in FRAGMENTS)
    if body.upper().startswith("SELECT"):
        return f"{head}\n{body}\n"
    return f"{head},\n{body}\n"
