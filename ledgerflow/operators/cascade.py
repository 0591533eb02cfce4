"""Cascading deletes over the foreign-key graph.

Deleting a parent row deletes every row that references it, level by level
(category, subcategory, product, transaction; or customer, account,
transaction).  Each level is a ``left_semi`` join against the keys deleted
one level up, and survivors are a ``left_anti`` join, so nothing is
collected and the work stays distributed.  Storage files cannot be changed
in place, so surviving rows are returned for writing to a new location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import KEY_COLUMNS
from ledgerflow.operators.rules import PARENTS

# parent table -> [(child table, child column, parent key)]
CHILDREN: dict[str, list[tuple[str, str, str]]] = {}
for _child, _rels in PARENTS.items():
    for _col, _parent, _key in _rels:
        CHILDREN.setdefault(_parent, []).append((_child, _col, _key))


def cascade_delete(tables: dict[str, DataFrame], table: str,
                   predicate: Column) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Delete rows of ``table`` matching ``predicate`` and all their descendants.

    Returns ``(survivors, deleted)``, each a dict of DataFrames for the
    affected tables (the root and every descendant present in ``tables``).
    """
    deleted = {table: tables[table].where(predicate)}
    survivors = {table: tables[table].where(~F.coalesce(predicate, F.lit(False)))}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        parent_key = KEY_COLUMNS[parent]
        gone = deleted[parent].select(F.col(parent_key).alias("_gone")).distinct()
        for child, column, _ in CHILDREN.get(parent, []):
            if child not in tables:
                continue
            base = survivors.get(child, tables[child])
            cond = base[column] == gone["_gone"]
            hit = base.join(gone, cond, "left_semi")
            deleted[child] = hit if child not in deleted else deleted[child].unionByName(hit)
            survivors[child] = base.join(gone, cond, "left_anti")
            if child not in frontier:
                frontier.append(child)
    return survivors, deleted
