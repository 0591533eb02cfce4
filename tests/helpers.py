"""Comparison helpers for the tests."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

from ledgerflow.sources.raw import RAW_SCHEMAS


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return None
    if hasattr(value, "to_pydatetime"):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in r) for r in df.collect())


def duckdb_rows(raw_dir: str, sql: str) -> tuple[list[str], collections.Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = collections.Counter(tuple(normalise(v) for v in r) for r in rel.fetchall())
    con.close()
    return cols, rows


def multiset_diff(a: collections.Counter, b: collections.Counter, n: int = 5):
    return list((a - b).elements())[:n], list((b - a).elements())[:n]
