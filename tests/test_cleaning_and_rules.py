"""Cleaners and the load rules on small rows the tests build, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerflow.operators.cleaning import clean
from ledgerflow.operators.validation import quarantine_rows, tag_violations
from ledgerflow.plans.ingest import ingest
from ledgerflow.session import store
from ledgerflow.sources.warehouse import Warehouse

CUSTOMER_SCHEMA = ("customerid long, fullname string, dob string, gender string, region string, "
                   "email string, status string, joindate string")


def test_exact_repeats_count_once_but_padded_versions_survive(spark):
    raw = spark.createDataFrame([
        (1, "Ada", "03/08/1990", "Female", "East", "a@x.test", "Active", "2020-01-01"),
        (1, "Ada", "03/08/1990", "Female", "East", "a@x.test", "Active", "2020-01-01"),
        (1, "Ada ", "03/08/1990", "Female", "East", "a@x.test", "Active", "2020-01-01"),
        (None, "Nobody", None, None, None, None, None, None),
    ], CUSTOMER_SCHEMA)
    out = clean(raw, "customers").collect()
    assert len(out) == 2
    assert {r.fullname for r in out} == {"Ada"}
    assert {r.dob for r in out} == {dt.date(1990, 8, 3)}


def test_null_parent_id_fails_the_job(spark):
    raw = spark.createDataFrame([(1, None, "X")], "productid long, productsubcategoryid long, productname string")
    with pytest.raises(PySparkException):
        clean(raw, "products").collect()


def test_subcategory_without_parent_is_dropped_silently(spark):
    raw = spark.createDataFrame([(100, None, "A"), (101, 1, " B\t")],
                                "productsubcategoryid long, productcategoryid long, productsubcategoryname string")
    assert [tuple(r) for r in clean(raw, "product_subcategories").collect()] == [(101, 1, "B")]


def test_inverted_account_dates_are_swapped(spark):
    raw = spark.createDataFrame([
        (1, 9, "Checking", "2024-05-01", "2024-01-01", "Closed", 1, "10.005"),
        (2, 9, " Credit", "2024-05-01", None, "Open", None, "n/a"),
        (3, 9, "Savings", "tbd", "01/01/2024", "Closed", 2, None),
    ], "accountid long, customerid long, accounttype string, opendate string, closeddate string, "
       "status string, registrationid int, balance string")
    got = {r.accountid: r for r in clean(raw, "accounts").collect()}
    assert (got[1].opendate, got[1].closeddate, got[1].balance) == (dt.date(2024, 1, 1), dt.date(2024, 5, 1),
                                                                    Decimal("10.01"))
    assert (got[2].accounttype, got[2].closeddate, got[2].balance) == ("Credit", None, Decimal("0.00"))
    assert (got[3].opendate, got[3].closeddate) == (None, dt.date(2024, 1, 1))


def test_every_rule_is_found(spark):
    customers = spark.createDataFrame([
        (1, "Ada", None, "X", "East", "a@x.test", "Active", dt.date(2020, 1, 1)),
        (2, "Ben", None, "Male", "R" * 101, "b@x.test", "Active", dt.date(2020, 1, 1)),
        (3, "Cy", None, "Male", "West", "same@x.test", "Active", dt.date(2020, 1, 1)),
        (4, "Di", None, "Male", "West", "same@x.test", "Active", dt.date(2020, 1, 1)),
        (5, None, None, None, None, "e@x.test", "Active", dt.date(2020, 1, 1)),
        (6, "Fay", None, "Other", None, "f@x.test", "Active", dt.date(2020, 1, 1)),
        (6, "Fay", None, "Other", None, "f2@x.test", "Active", dt.date(2020, 1, 1)),
        (7, "Gus", None, None, None, "g@x.test", "Active", dt.date(2020, 1, 1)),
    ], "customerid long, fullname string, dob date, gender string, region string, email string, "
       "status string, joindate date")
    tagged = tag_violations(customers, "customers")
    got = {(r.row_key, r.rule, r.column_name) for r in quarantine_rows(tagged, "customers").collect()}
    assert got == {(1, "accepted_values", "gender"), (2, "length", "region"), (3, "unique", "email"),
                   (4, "unique", "email"), (5, "not_null", "fullname"), (6, "unique", "customerid")}


def test_rejected_parent_cascades_and_rerun_inserts_nothing(spark, scratch, tmp_path):
    raw_dir = str(tmp_path)
    # Made-up raw rows: category 2 has two versions, so it and everything under it is rejected.
    spark.createDataFrame([(1, "Cards"), (2, "Loans"), (2, "Loans 2")],
                          "productcategoryid long, productcategoryname string") \
        .write.parquet(f"{raw_dir}/product_categories.parquet")
    spark.createDataFrame([(100, 1, "Cards Plus"), (200, 2, "Loans Plus")],
                          "productsubcategoryid long, productcategoryid long, productsubcategoryname string") \
        .write.parquet(f"{raw_dir}/product_subcategories.parquet")
    spark.createDataFrame([(1000, 100, "Card A"), (2000, 200, "Loan A")],
                          "productid long, productsubcategoryid long, productname string") \
        .write.parquet(f"{raw_dir}/products.parquet")
    spark.createDataFrame([(1, "Ada", "01/02/1990", "Female", "East", "a@x.test", "Active", "2020-01-01")],
                          CUSTOMER_SCHEMA).write.parquet(f"{raw_dir}/customers.parquet")
    spark.createDataFrame([(10, 1, "Checking", "2020-01-01", None, "Open", 1, "5.00"),
                           (11, 99, "Checking", "2020-01-01", None, "Open", 1, "5.00")],
                          "accountid long, customerid long, accounttype string, opendate string, "
                          "closeddate string, status string, registrationid int, balance string") \
        .write.parquet(f"{raw_dir}/accounts.parquet")
    spark.createDataFrame([(1, 10, "2024-01-01 10:00:00", "5.00", "Purchase", "Web", "1000", "Completed",
                            dt.datetime(2024, 1, 1, 11)),
                           (2, 10, "2024-01-01 10:00:00", "5.00", "Purchase", "Web", "2000", "Completed",
                            dt.datetime(2024, 1, 1, 11)),
                           (3, 11, "2024-01-01 10:00:00", "5.00", "Purchase", "Web", "abc", "Completed",
                            dt.datetime(2024, 1, 1, 11))],
                          "transactionid long, accountid long, transactiondate string, transactionamount string, "
                          "transactiontype string, transactionchannel string, productid string, status string, "
                          "received_at timestamp").write.parquet(f"{raw_dir}/account_transactions.parquet")
    first = {x.table_name: x.inserted_rows for x in ingest(spark, raw_dir, scratch)}
    assert first == {"product_categories": 1, "product_subcategories": 1, "products": 1, "customers": 1,
                     "accounts": 1, "account_transactions": 1}
    wh = Warehouse(spark, scratch)
    reasons = {(r.table_name, r.row_key, r.rule, r.column_name) for r in wh.read_quarantine().collect()}
    assert ("product_subcategories", 200, "relationship", "productcategoryid") in reasons
    assert ("products", 2000, "relationship", "productsubcategoryid") in reasons
    assert ("account_transactions", 2, "relationship", "productid") in reasons
    assert ("account_transactions", 3, "relationship", "accountid") in reasons
    assert ("account_transactions", 3, "relationship", "productid") in reasons
    second = {x.table_name: x.inserted_rows for x in ingest(spark, raw_dir, scratch)}
    assert set(second.values()) == {0}
    assert wh.read_core("account_transactions").count() == 1


def test_written_rows_break_the_same_rules_and_stay_where_they_are(spark):
    rows = [(1, 10, 100), (1, 11, 100), (2, 10, 101), (3, 12, 100), (4, None, None), (None, 10, 100), (None, 11, 100)]
    columns = ["transactionid", "accountid", "transactiondate", "transactionamount", "transactiontype",
               "transactionchannel", "productid", "status"]
    made = spark.createDataFrame(rows, "transactionid long, accountid long, productid long").selectExpr(
        "transactionid", "accountid", "timestamp'2024-01-01' transactiondate", "1.00 transactionamount",
        "'Purchase' transactiontype", "'Web' transactionchannel", "productid", "'Completed' status").select(*columns)
    table = store(made, "rules")
    parents = {"accounts": spark.createDataFrame([(10,), (11,)], "accountid long"),
               "products": spark.createDataFrame([(100,)], "productid long")}

    def broken(tagged):
        return sorted((str(r.transactionid), str(r.accountid), sorted((v.rule, v.column_name) for v in r.violations))
                      for r in tagged.collect())

    written = tag_violations(table, "account_transactions", parents, written=True)
    assert broken(written) == broken(tag_violations(table, "account_transactions", parents))
    plan = written._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
