"""Deliveries with a quarantine, table history, fact refresh, status corrections and reported balances."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.rules import CORE_SCHEMAS
from ledgerflow.plans import analyses, balances, corrections, history, jobs, marts, refresh
from ledgerflow.sources.raw import RAW_SCHEMAS

from tests.helpers import rows_of


def day(text):
    return dt.date.fromisoformat(text)


# ---------------------------------------------------------------- deliveries


# ------------------------------------------------------------------- history

def test_history_keeps_every_version_once(spark, scratch):
    schema = "id long, name string, town string"

    def apply(date, *rows):
        history.apply_export(spark, scratch, spark.createDataFrame(rows, schema), "id", day(date))

    apply("2025-01-31", (1, "Ada", None), (2, "Bo", "X"), (3, "Cy", "X"))
    apply("2025-02-28", (1, "Ada", None), (3, "Cy", ""), (4, "Di", None))
    apply("2025-03-31", (1, "Ada", "Y"), (2, "Bo", "X"), (3, "Cy", "X"), (4, "Di", None))
    expected = {
        (1, "Ada", None, "2025-01-31", "2025-03-31"): 1, (1, "Ada", "Y", "2025-03-31", None): 1,
        (2, "Bo", "X", "2025-01-31", "2025-02-28"): 1, (2, "Bo", "X", "2025-03-31", None): 1,
        (3, "Cy", "X", "2025-01-31", "2025-02-28"): 1, (3, "Cy", "", "2025-02-28", "2025-03-31"): 1,
        (3, "Cy", "X", "2025-03-31", None): 1, (4, "Di", None, "2025-02-28", None): 1}
    columns = spark.createDataFrame([], schema).schema
    assert rows_of(history.read_history(spark, scratch, columns)) == expected
    apply("2025-03-31", (1, "Ada", "Y"), (2, "Bo", "X"), (3, "Cy", "X"), (4, "Di", None))
    assert rows_of(history.read_history(spark, scratch, columns)) == expected
    with pytest.raises(ValueError):
        apply("2025-02-28", (1, "Ada", None))
    apply("2025-04-30")
    assert history.read_history(spark, scratch, columns).where("valid_to IS NULL").count() == 0


# -------------------------------------------------------------- fact refresh

def test_refresh_leaves_other_months_alone(spark, scratch):
    accounts = spark.createDataFrame([(5, 1, "Checking", day("2020-01-01"), None, "Open", 1, D("1.00"))],
                                     CORE_SCHEMAS["accounts"])

    def transactions(*rows):
        return spark.createDataFrame([(i, 5, dt.datetime.fromisoformat(t), D(a), "Purchase", "Web", 100, "Completed")
                                      for i, t, a in rows], CORE_SCHEMAS["account_transactions"])

    first = transactions((1, "2024-01-31T23:59:59", "1.00"), (2, "2024-02-01", "2.00"), (3, "2024-03-05", "-4.00"))
    later = transactions((4, "2024-02-29", "8.00"), (5, "2024-04-01", "16.00"), (2, "2024-02-01", "2.00"))
    refresh.refresh_fact(spark, scratch, first, accounts)
    files = {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}
    assert rows_of(refresh.refresh_fact(spark, scratch, later, accounts)) == {
        ("2024-01-01", 1, 0, "1.00"): 1, ("2024-02-01", 1, 1, "10.00"): 1,
        ("2024-03-01", 1, 0, "-4.00"): 1, ("2024-04-01", 0, 1, "16.00"): 1}
    now = {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}
    assert files.items() <= now.items()
    assert {p.parent.name for p in now.keys() - files.keys()} == {
        "transaction_month_start=2024-02-01", "transaction_month_start=2024-04-01"}
    full = marts.fact_transactions(first.union(later).dropDuplicates(["transactionid"]), accounts)
    assert rows_of(refresh.read_fact(spark, scratch)) == rows_of(full)
    assert all(r.rows_added == 0 for r in refresh.refresh_fact(spark, scratch, later, accounts).collect())


# ---------------------------------------------------------------- corrections

def test_latest_valid_version_corrects_the_status(spark, scratch):
    def at(hour):
        return dt.datetime(2024, 5, 1, hour)

    def raw(i, status, hour, date="2024-04-30"):
        return (i, 5, date, "1.00", "Purchase", "Web", "100", status, at(hour))

    rows = [raw(1, "Pending", 1), raw(1, "Completed", 2), raw(1, "Pending", 3),  # the last is a replay
            raw(2, "Pending", 1), raw(2, "Failed", 2), raw(2, "Completed", 2),  # two at once
            raw(3, "Pending", 1), raw(3, "Completed", 2, "someday"),  # not valid
            raw(4, "Completed", 1), raw(4, "completed ", 2), (None, *raw(4, "Failed", 3)[1:])]
    raws = spark.createDataFrame(rows, RAW_SCHEMAS["account_transactions"])
    accounts, products = spark.createDataFrame([(5,)], "accountid long"), spark.createDataFrame([(100,)], "productid long")
    loaded = spark.createDataFrame([(i, 5, dt.datetime(2024, 4, 30), D("1.00"), "Purchase", "Web", 100, s) for i, s in (
        (1, "Pending"), (2, "Pending"), (3, "Pending"), (4, "Completed"))], CORE_SCHEMAS["account_transactions"])
    changes = corrections.correct_statuses(loaded, raws, accounts, products, f"{scratch}/one")
    assert rows_of(changes) == {(1, "Pending", "Completed", "2024-05-01T02:00:00"): 1,
                                (4, "Completed", "completed", "2024-05-01T02:00:00"): 1}
    corrected = spark.read.parquet(f"{scratch}/one")
    assert {r.transactionid: r.status for r in corrected.collect()} == {
        1: "Completed", 2: "Pending", 3: "Pending", 4: "completed"}
    assert rows_of(corrected.drop("status")) == rows_of(loaded.drop("status"))
    assert corrections.correct_statuses(corrected, raws, accounts, products, f"{scratch}/two").count() == 0


# ------------------------------------------------------------------- balances


def reports(spark, *rows):
    return spark.createDataFrame([(a, day(d), D(b)) for a, d, b in rows], balances.SCHEMA)


def test_balances_are_carried_to_later_month_ends(spark):
    accounts = spark.createDataFrame([(1, "Savings", None), (2, "Savings", day("2024-03-31")), (3, "Credit", None),
                                      (4, "Credit", day("2024-01-05"))],
                                     "account_id long, account_type string, closed_date date")
    history_rows = reports(spark, (1, "2024-01-31", "1.00"), (2, "2024-01-02", "2.00"), (2, "2024-01-20", "4.00"),
                           (1, "2024-03-01", "8.00"), (3, "2024-04-30", "-5.00"), (4, "2024-01-05", "99.00"))
    assert rows_of(balances.monthly_balance_by_account_type(history_rows, accounts)) == {
        ("Savings", "2024-01-31", 2, "5.00"): 1, ("Savings", "2024-02-29", 2, "5.00"): 1,
        ("Savings", "2024-03-31", 1, "8.00"): 1, ("Savings", "2024-04-30", 1, "8.00"): 1,
        ("Credit", "2024-04-30", 1, "-5.00"): 1}
    assert balances.monthly_balance_by_account_type(reports(spark), accounts).count() == 0


def test_ledger_covers_the_days_after_a_report(spark):
    moves = spark.createDataFrame([(a, dt.datetime.fromisoformat(t), D(x)) for a, t, x in (
        (1, "2024-01-01T12:00:00", "100.00"), (1, "2024-01-02", "1.00"), (1, "2024-01-05T23:59:59", "2.00"),
        (1, "2024-01-06", "4.00"), (2, "2024-01-03", "50.00"))],
        "account_id long, transaction_date timestamp, transaction_amount decimal(15,2)")
    told = reports(spark, (1, "2024-01-01", "10.00"), (1, "2024-01-05", "13.00"), (1, "2024-01-09", "20.00"),
                   (2, "2024-01-02", "1.00"), (3, "2024-01-01", "1.00"), (3, "2024-02-01", "0.00"))
    assert rows_of(balances.ledger_differences(told, moves)) == {
        (1, "2024-01-05", "2024-01-09", "7.00", "4.00", "3.00"): 1,
        (3, "2024-01-01", "2024-02-01", "-1.00", "0.00", "-1.00"): 1}


def test_affinity_counts_busy_customers_whole(spark):
    uses = [(c, p) for c, ps in ((1, range(1, 8)), (2, (1, 2)), (3, (2,)), (4, (1, 2))) for p in ps] * 2
    fact = spark.createDataFrame([*uses, (None, 3)], "customer_id long, product_id long").withColumn(
        "transaction_status", F.lit("Completed"))
    got = {(r.product_a, r.product_b): (r.common_customers, r.lift) for r in
           analyses.product_affinity(fact, run=3).collect()}
    assert set(got) == {(a, b) for a in range(1, 8) for b in range(a + 1, 8)}
    assert got[1, 2] == (3, pytest.approx(3 * 4 / (3 * 4))) and got[6, 7] == (1, pytest.approx(4.0))


def test_jobs_share_the_core_accounts(spark, sample_dir):
    loaded = jobs.ingest_balance_history(spark, sample_dir)
    known = jobs.shared_warehouse(spark, sample_dir).read_core("accounts")
    assert loaded.join(known, "accountid", "left_anti").count() == 0


def test_versions_are_not_moved_to_their_accounts(spark):
    raw = spark.createDataFrame([(1, 10, "2024-03-01", "1.00", "Fee", "Web", "7", "Pending", dt.datetime(2024, 3, 1))],
                                RAW_SCHEMAS["account_transactions"])
    accounts = spark.createDataFrame([(10, 1, "Checking", None, None, "Open", 1, None)], CORE_SCHEMAS["accounts"])
    products = spark.createDataFrame([(7, 100, "Card")], CORE_SCHEMAS["products"])
    latest = corrections.latest_statuses(raw, accounts, products)
    assert "hashpartitioning(accountid" not in latest._jdf.queryExecution().executedPlan().toString()
    assert [r.corrected_status for r in latest.collect()] == ["Pending"]
