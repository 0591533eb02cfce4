"""The CSV export reader."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ledgerflow.sources.csv import TRANSACTION_EXPORT_COLUMNS, read_csv_export


def write(path, text):
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)


def test_crlf_quotes_and_empty_fields(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    path = f"{scratch}/export.csv"
    header = ",".join(TRANSACTION_EXPORT_COLUMNS)
    # Made-up export rows: a quoted comma, doubled quotes, a line break inside quotes, empty fields.
    lines = [header,
             '1,10,2024-01-01 10:00:00,"1,250.00",Purchase,Web,1000,Completed,2024-01-01 10:05:00.000000',
             '2,10,,12.50,"Pur""chase",,1001,"Com\npleted",2024-01-01 10:06:00.000000']
    write(path, "\r\n".join(lines))
    rows = {r.transactionid: r for r in read_csv_export(spark, path).collect()}
    assert rows["1"].transactionamount == "1,250.00"
    assert rows["1"].received_at == "2024-01-01 10:05:00.000000"
    assert rows["2"].transactiondate is None and rows["2"].transactionchannel is None
    assert rows["2"].transactiontype == 'Pur"chase' and rows["2"].status == "Com\npleted"
    assert all(not (v or "").endswith("\r") for r in rows.values() for v in r)


def test_quoted_empty_fields_are_texts(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    path = f"{scratch}/empty.csv"
    write(path, ",".join(TRANSACTION_EXPORT_COLUMNS) + '\r\n1,10,,"",Purchase,,"",Completed,')  # made-up row
    (row,) = read_csv_export(spark, path).collect()
    assert (row.transactiondate, row.transactionamount, row.transactionchannel, row.productid, row.received_at) == (
        None, "", None, "", None)


def test_header_mismatch_fails(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    path = f"{scratch}/bad.csv"
    cols = TRANSACTION_EXPORT_COLUMNS[:]
    cols[0], cols[1] = cols[1], cols[0]
    write(path, ",".join(cols) + "\r\n10,1,x,1,a,b,1,c,d")
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)header"):
        read_csv_export(spark, path).collect()
    missing = f"{scratch}/missing.csv"
    write(missing, ",".join(TRANSACTION_EXPORT_COLUMNS[:-1]) + "\r\n1,10,x,1,a,b,1,c")
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)header"):
        read_csv_export(spark, missing).collect()
