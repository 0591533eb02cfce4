"""A hand-worked case for the three headline reports.

Four customers (one without a region), five accounts, eight transactions
over two product categories: a skipped month, a zero previous month, tied
spenders, a mean of exactly 40.005, a customer who is never active and
activity before joining.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerflow.plans import analyses
from ledgerflow.plans.marts import dim_customer, dim_product, fact_transactions

from tests.helpers import rows_of


@pytest.fixture(scope="module")
def marts(spark):
    customers = spark.createDataFrame([
        (1, "Ada", None, None, "East", "ada@example.com", "Active", dt.date(2024, 1, 15)),
        (2, "Ben", None, None, "East", "ben@example.com", "Active", dt.date(2024, 1, 31)),
        (3, "Cy", None, None, "West", "cy@example.com", "Active", dt.date(2024, 3, 1)),
        (4, "Di", None, None, None, "di@example.com", "Active", dt.date(2024, 1, 2)),
    ], "customerid long, fullname string, dob date, gender string, region string, email string, "
       "status string, joindate date")
    accounts = spark.createDataFrame([
        (10, 1, "Checking"), (11, 1, "Savings"), (20, 2, "Checking"), (30, 3, "Credit"), (40, 4, "Checking"),
    ], "accountid long, customerid long, accounttype string").selectExpr(
        "accountid", "customerid", "accounttype", "date'2020-01-01' AS opendate", "CAST(NULL AS date) AS closeddate",
        "'Open' AS status", "1 AS registrationid", "CAST(0 AS decimal(15,2)) AS balance")
    txn = spark.createDataFrame([
        (1, 10, dt.datetime(2024, 1, 20), D("100.00"), 1000, "Completed"),
        (2, 20, dt.datetime(2024, 1, 31, 23, 59, 59), D("100.00"), 1000, "Completed"),
        (3, 11, dt.datetime(2024, 2, 4), D("50.00"), 1009, "Completed"),
        (4, 20, dt.datetime(2024, 2, 10), D("-50.00"), 1009, "Completed"),
        (5, 10, dt.datetime(2024, 4, 1), D("30.01"), 1009, "Completed"),
        (6, 30, dt.datetime(2024, 2, 29), D("80.00"), 1000, "Completed"),
        (7, 30, dt.datetime(2024, 4, 15), D("103.00"), 1009, "Completed"),
        (8, 40, dt.datetime(2024, 2, 1), D("999.00"), 1000, "Failed"),
    ], "transactionid long, accountid long, transactiondate timestamp, transactionamount decimal(15,2), "
       "productid long, status string").selectExpr(
        "transactionid", "accountid", "transactiondate", "transactionamount", "'Purchase' AS transactiontype",
        "'Web' AS transactionchannel", "productid", "status")
    categories = spark.createDataFrame([(1, "A"), (2, "B")], "productcategoryid long, productcategoryname string")
    subcategories = spark.createDataFrame([(100, 1, "A1"), (200, 2, "B1")],
                                          "productsubcategoryid long, productcategoryid long, productsubcategoryname string")
    products = spark.createDataFrame([(1000, 100, "P1000"), (1009, 200, "P1009")],
                                     "productid long, productsubcategoryid long, productname string")
    return {
        "dim_customer": dim_customer(customers),
        "dim_product": dim_product(products, subcategories, categories),
        "fact": fact_transactions(txn, accounts),
    }


def test_monthly_regional_revenue(marts):
    got = rows_of(analyses.monthly_regional_revenue(marts["fact"], marts["dim_customer"]))
    assert got == rows_of_literal([
        ("East", "2024-01-01", "200.00", 2, "200.00", None, None),
        ("East", "2024-02-01", "0.00", 2, "200.00", "200.00", "-100.00"),
        ("East", "2024-04-01", "30.01", 1, "230.01", "0.00", None),
        ("West", "2024-02-01", "80.00", 1, "80.00", None, None),
        ("West", "2024-04-01", "103.00", 1, "183.00", "80.00", "28.75"),
    ])


def test_top_customers_by_category(marts):
    df = analyses.top_customers_by_category(marts["fact"], marts["dim_customer"], marts["dim_product"])
    expected = [
        ("A", 1, "Ada", "East", "100.00", 1, "100.00", "50.0"),
        ("A", 1, "Ben", "East", "100.00", 1, "100.00", "50.0"),
        ("A", 3, "Cy", "West", "80.00", 1, "80.00", "0.0"),
        ("B", 1, "Cy", "West", "103.00", 1, "103.00", "100.0"),
        ("B", 2, "Ada", "East", "80.01", 2, "40.01", "50.0"),
        ("B", 3, "Ben", "East", "-50.00", 1, "-50.00", "0.0"),
    ]
    assert rows_of(df) == rows_of_literal(expected)
    top1 = analyses.top_customers_by_category(marts["fact"], marts["dim_customer"], marts["dim_product"], k=1)
    assert rows_of(top1) == rows_of_literal([r for r in expected if r[1] == 1])


def test_cohort_retention(marts):
    got = rows_of(analyses.cohort_retention(marts["fact"], marts["dim_customer"]))
    assert got == rows_of_literal([
        ("2024-01-01", 3, "2024-01-01", 0, 2, "66.7"),
        ("2024-01-01", 3, "2024-02-01", 1, 2, "66.7"),
        ("2024-01-01", 3, "2024-04-01", 3, 1, "33.3"),
        ("2024-03-01", 1, "2024-02-01", -1, 1, "100.0"),
        ("2024-03-01", 1, "2024-04-01", 1, 1, "100.0"),
    ])


def test_fact_keeps_every_status_and_orphans(spark, marts):
    fact = marts["fact"]
    assert fact.count() == 8
    assert fact.where("transaction_status = 'Failed'").count() == 1
    row = fact.where("transaction_id = 2").first()
    assert (row.transaction_day_of_week, row.transaction_month_start) == (3, dt.date(2024, 1, 1))


def rows_of_literal(rows):
    import collections
    return collections.Counter(tuple(rows))
