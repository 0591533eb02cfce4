"""Ingest from headered CSV exports, the form the raw files first arrive in."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerflow.plans import analyses
from ledgerflow.plans.ingest import ingest
from ledgerflow.plans.marts import register_staging_views
from ledgerflow.sources.raw import TABLES
from ledgerflow.sources.warehouse import Warehouse

# Made-up export files with the exporter's CamelCase headers, CRLF line ends
# and no final line end.
EXPORTS = {
    "product_categories": ["ProductCategoryID,ProductCategoryName", "1,Cards", "2, Loans", "2, Loans"],
    "product_subcategories": ["ProductSubCategoryID,ProductCategoryID,ProductSubCategoryName",
                              "100,1,Cards Plus", "200,2,Loans Plus", "300,,Orphan"],
    "products": ["ProductID,ProductSubcategoryID,ProductName", "1000,100,Card A", "2000,200,Loan A",
                 "2001.0,200,Loan B"],
    "customers": ["CustomerID,FullName,DOB,Gender,Region,Email,Status,JoinDate",
                  '1,Ada,03/08/1990,Female,East,A@X.test ,Active,2020-01-01',
                  '2,"Bo, Jr",,Male,,b@x.test,Churned,15/06/2021',
                  ',Nobody,,,,,,'],
    "accounts": ["AccountID,CustomerID,AccountType,OpenDate,ClosedDate,Status,RegistrationID,Balance",
                 "10,1,Checking,2020-01-01,,Open,1,12.50",
                 "11,2,Savings,2024-05-01,2024-01-01,Closed,,n/a"],
    "account_transactions": ["TransactionID,AccountID,TransactionDate,TransactionAmount,TransactionType,"
                             "TransactionChannel,ProductID,Status,received_at",
                             "1,10,2024-01-01 10:00:00,5.00,Purchase,Web,1000,Completed,2024-01-01 10:05:00",
                             "2,11,03/02/2024 09:30,1e3,Deposit,Branch,2001.0,Completed,2024-02-03 10:00:00",
                             "3,10,junk,1.00,Purchase,Web,1000,Completed,2024-01-01 10:05:00"],
}


def test_csv_exports_load_like_parquet(spark, scratch):
    csv_dir = f"{scratch}-csv"
    os.makedirs(csv_dir, exist_ok=True)
    for table, lines in EXPORTS.items():
        with open(f"{csv_dir}/{table}.csv", "w", newline="", encoding="utf-8") as f:
            f.write("\r\n".join(lines))
    loads = {x.table_name: x.inserted_rows for x in ingest(spark, csv_dir, scratch, source="csv", fresh=True)}
    assert loads == {"product_categories": 2, "product_subcategories": 2, "products": 3, "customers": 2,
                     "accounts": 2, "account_transactions": 2}
    wh = Warehouse(spark, scratch)
    accounts = {r.accountid: r for r in wh.read_core("accounts").collect()}
    assert (accounts[11].opendate, accounts[11].closeddate) == (dt.date(2024, 1, 1), dt.date(2024, 5, 1))
    assert str(accounts[11].balance) == "0.00" and accounts[11].registrationid is None
    customers = {r.customerid: r for r in wh.read_core("customers").collect()}
    assert customers[1].email == "a@x.test" and customers[2].fullname == "Bo, Jr"
    txn = {r.transactionid: r for r in wh.read_core("account_transactions").collect()}
    assert txn[2].productid == 2001 and str(txn[2].transactionamount) == "1000.00"
    assert txn[2].transactiondate == dt.datetime(2024, 2, 3, 9, 30)
    views = register_staging_views({t: wh.read_core(t) for t in TABLES})
    assert spark.table("stg_customers").where(F.col("customer_id") == 1).count() == 1
    assert len(views) == 6


def test_ordered_puts_nulls_last(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", 3)], "region string, n int")
    assert [r.region for r in analyses.ordered(df, ["region"]).collect()] == ["a", "b", None]
