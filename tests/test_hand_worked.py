"""Small cases worked out by hand for checks, reports and stored layouts.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import quality, scoring
from ledgerflow.operators.cascade import cascade_delete
from ledgerflow.operators.layout import busy_keys
from ledgerflow.operators.rules import CORE_SCHEMAS
from ledgerflow.plans import analyses, jobs, loads, marts, reports
from ledgerflow.session import store
from ledgerflow.sources.raw import RAW_SCHEMAS, TABLES, raw_path
from ledgerflow.sources.warehouse import Warehouse
from tests.helpers import rows_of

DAY = dt.date(2024, 1, 1)


def fact_of(spark, rows):
    """Fact rows from (transaction_id, account_id, customer_id, time, amount, status)."""
    known = ["transaction_id", "account_id", "customer_id", "transaction_date", "transaction_amount",
             "transaction_status"]
    schema = marts.MART_SCHEMAS["fact_transactions"]
    return spark.createDataFrame([tuple(dict(zip(known, r, strict=True)).get(f.name) for f in schema) for r in rows],
                                 schema)


def core_tables(spark) -> dict:
    """One sound chain from category to transaction."""
    rows = {
        "product_categories": [(1, "Cards")],
        "product_subcategories": [(10, 1, "Debit")],
        "products": [(100, 10, "Basic card")],
        "customers": [(1, "Ada", None, "Female", "East", "ada@example.com", "Active", DAY)],
        "accounts": [(5, 1, "Checking", DAY, None, "Open", 1, D("1.00"))],
        "account_transactions": [(7, 5, dt.datetime(2024, 1, 2), D("3.00"), "Purchase", "Web", 100, "Completed")],
    }
    return {t: spark.createDataFrame(rows[t], CORE_SCHEMAS[t]).coalesce(1) for t in TABLES}


def changed(tables: dict, table: str, **values) -> dict:
    """The tables with some columns of one table overwritten."""
    typed = {c: F.lit(v).cast(tables[table].schema[c].dataType) for c, v in values.items()}
    return tables | {table: tables[table].withColumns(typed)}


def twice(tables: dict, table: str) -> dict:
    return tables | {table: tables[table].unionAll(tables[table])}


def test_rolling_spend_covers_thirty_days(spark):
    fact = fact_of(spark, [
        (1, 1, 1, dt.datetime(2024, 1, 1, 9), D("10.00"), "Completed"),
        (2, 1, 1, dt.datetime(2024, 1, 1, 23, 59), D("5.00"), "Completed"),
        (3, 1, 1, dt.datetime(2024, 1, 30), D("1.00"), "Completed"),
        (4, 1, 1, dt.datetime(2024, 1, 31), D("2.00"), "Completed"),
        (5, 1, 1, dt.datetime(2024, 1, 31), D("99.00"), "Failed"),
        (6, 2, None, dt.datetime(2024, 1, 31), D("99.00"), "Completed"),
    ])
    assert rows_of(analyses.rolling_30_day_spend(fact)) == {
        (1, "2024-01-01", "15.00", 2, "15.00"): 1,
        (1, "2024-01-30", "1.00", 1, "16.00"): 1,
        (1, "2024-01-31", "2.00", 1, "3.00"): 1,
    }


def test_dormant_accounts_at_the_edges_of_the_window(spark):
    accounts = spark.createDataFrame(
        [(i, 1, "Checking", D("0.00"), DAY if i == 6 else None) for i in range(1, 7)],
        "account_id long, customer_id long, account_type string, balance decimal(15,2), closed_date date")
    fact = fact_of(spark, [
        (1, 1, 1, dt.datetime(2025, 2, 1), D("1.00"), "Completed"),               # first moment: active
        (2, 2, 1, dt.datetime(2025, 1, 31, 23, 59, 59), D("1.00"), "Completed"),  # just before: dormant
        (3, 3, 1, dt.datetime(2025, 8, 1), D("1.00"), "Completed"),               # just after: dormant
        (4, 4, 1, dt.datetime(2025, 5, 1), D("1.00"), "Failed"),                  # not completed: dormant
    ])
    got = {r.account_id: r.last_completed_at for r in analyses.dormant_accounts(accounts, fact).collect()}
    assert set(got) == {2, 3, 4, 5} and got[4] is None and got[5] is None
    assert got[2] is not None and got[3] is not None


def test_duplicate_deliveries(spark):
    def row(key, amount, day):
        return key, 1, "2024-01-01", amount, "Purchase", "Web", "100", "Completed", dt.datetime(2024, 1, day, 8)

    raw = spark.createDataFrame([row(1, "1", 1), row(1, "1", 1), row(1, "2", 1), row(None, "1", 1),
                                 row(1, "1", 2), row(2, "1", 2)], RAW_SCHEMAS["account_transactions"])
    got = {r.arrival_date.day: tuple(r)[1:] for r in reports.duplicate_delivery_report(raw).collect()}
    assert got == {1: (4, 3, 1, 1, 0), 2: (2, 2, 0, 1, 1)}


def test_sound_tables_pass_every_check(spark):
    core = core_tables(spark)
    for check in (quality.check_primary_keys, quality.check_unique_values, quality.check_foreign_keys,
                  quality.check_text_lengths):
        assert check(core).count() == 0
    assert quality.check_required_columns(core).where("NOT passed OR null_rows > 0").count() == 0
    assert quality.check_accepted_values(core["customers"]).count() == 0
    assert quality.check_date_order(core["accounts"]).count() == 0


def test_each_check_reports_its_fault(spark):
    core = core_tables(spark)
    assert rows_of(quality.check_primary_keys(twice(core, "accounts"))) == {("accounts", 5, 2): 1}
    assert rows_of(quality.check_unique_values(twice(core, "customers"))) == {
        ("customers", "email", "ada@example.com", 2): 1}
    missing = quality.check_required_columns(changed(core, "accounts", opendate=None)).where("NOT passed")
    assert rows_of(missing) == {("accounts", "opendate", 1, False): 1}
    assert rows_of(quality.check_foreign_keys(changed(core, "accounts", customerid=9))) == {
        ("accounts", "customerid", 9, 1): 1}
    assert rows_of(quality.check_accepted_values(changed(core, "customers", status="Gone")["customers"])) == {
        ("status", "Gone", 1): 1}
    long_name = changed(core, "products", productname="é" * 101)
    assert rows_of(quality.check_text_lengths(long_name)) == {("products", "productname", 100, 101): 1}
    early = changed(core, "accounts", closeddate=dt.date(2023, 12, 31))["accounts"]
    assert rows_of(quality.check_date_order(early)) == {(5, "2024-01-01", "2023-12-31"): 1}


@pytest.mark.parametrize("fault, failing", [
    (lambda c: c, set()),
    (lambda c: changed(c, "accounts", balance=None),
     {("accounts", "balance", "not_null"), ("dim_account", "balance", "not_null")}),
    (lambda c: twice(c, "product_categories"),
     {("product_categories", "productcategoryid", "unique"), ("product_categories", "productcategoryname", "unique"),
      ("stg_product_categories", "product_category_id", "unique")}),
    (lambda c: changed(c, "customers", gender="Unknown"), {("dim_customer", "gender", "accepted_values")}),
    (lambda c: changed(c, "account_transactions", productid=9),
     {("account_transactions", "productid", "relationships"), ("fact_transactions", "product_id", "relationships")}),
], ids=["sound", "not_null", "unique", "accepted", "relationship"])
def test_suite_fails_exactly_where_a_fault_is(spark, fault, failing):
    sound = core_tables(spark)
    core = fault(sound)
    frames = marts.build_mart_frames(core)
    if core["product_categories"] is not sound["product_categories"]:
        frames["dim_product"] = marts.build_mart_frames(sound)["dim_product"]  # built before the repeat arrived
    results = reports.test_suite(core, frames)
    failed = results.where("NOT passed").select("table_name", "column_name", "test_name").collect()
    assert {tuple(r) for r in failed} == failing


@pytest.mark.parametrize("table, key", [("customers", "customerid"), ("product_categories", "productcategoryid")])
def test_cascades_leave_no_orphans(spark, table, key):
    core = core_tables(spark)
    other = {t: df.select(*[(F.col(c) + 1000).cast(df.schema[c].dataType).alias(c)
                            if c.endswith("id") and c != "registrationid" else F.col(c) for c in df.columns])
             for t, df in core.items()}
    both = {t: store(core[t].unionAll(other[t]), "cascade-test") for t in TABLES}
    left, _ = cascade_delete(both, table, F.col(key) == 1)
    left = {t: store(df, "cascade-test") for t, df in left.items()}
    assert quality.check_foreign_keys(both | left).count() == 0
    assert all(df.count() == 1 for df in left.values())


def test_blank_status_is_kept_by_the_stored_fact(spark, scratch):
    fact = fact_of(spark, [(1, 1, 1, dt.datetime(2024, 1, 1), D("1.00"), ""),
                           (2, 1, 1, dt.datetime(2024, 1, 1), D("1.00"), "Completed")])
    fact = fact.withColumn("transaction_month_start", F.lit(DAY))
    wh = Warehouse(spark, scratch)
    marts.write_mart(fact, wh.mart_path("fact_transactions"), "fact_transactions")
    assert rows_of(marts.read_mart(wh, "fact_transactions")) == rows_of(fact)
    groups = loads.layout_fact_by_status_month(spark, fact, f"{scratch}/layout")
    assert rows_of(groups) == {("", "2024-01-01", 1): 1, ("Completed", "2024-01-01", 1): 1}


def test_busy_accounts_are_stored_apart_and_still_counted(spark, sample_dir, scratch):
    wh = jobs.shared_warehouse(spark, sample_dir)
    txns, accounts = wh.read_core("account_transactions"), wh.read_core("accounts")
    busy = busy_keys(txns, "accountid", 16)
    assert 0 < len(busy) < 32
    got = loads.bucket_accounts_and_transactions(spark, wh.root, scratch, 16, "b" + scratch.rsplit("-", 1)[-1])
    apart = spark.read.parquet(f"{scratch}/transactions_of_busy_accounts")
    rest = spark.read.parquet(f"{scratch}/transactions_by_account")
    assert {r[0] for r in apart.select("accountid").distinct().collect()} == set(busy)
    assert apart.count() + rest.count() == txns.count()
    plain = txns.where("status = 'Completed'").join(accounts.select("accountid", "accounttype"), "accountid")
    assert rows_of(got) == rows_of(plain.groupBy("accounttype").agg(
        F.count(F.lit(1)), F.sum("transactionamount").cast("decimal(25,2)")))


def test_segments_tell_spending_apart_beside_one_huge_customer(spark):
    spend = {i: 10.0 ** (1 + 2 * (i % 3)) for i in range(90)} | {90: 1e13}
    rows = spark.createDataFrame(list(spend.items()), "customer_id long, completed_total double").coalesce(1)
    rows = rows.withColumns({c: F.lit(1.0) for c in scoring.SEGMENT_FEATURES if c != "completed_total"})
    segment = {r.customer_id: r.segment for r in scoring.customer_segments(rows, k=4).collect()}
    assert len({segment[i] for i in range(3)}) >= 2
    assert all(segment[i] == segment[i % 3] for i in range(90))


def test_shared_warehouse_follows_changed_files(spark, sample_dir, scratch):
    for table in TABLES:
        spark.read.parquet(raw_path(sample_dir, table)).write.parquet(raw_path(scratch, table))
    before = jobs.dim_product(spark, scratch).count()
    assert jobs.shared_warehouse(spark, scratch).root == jobs.shared_warehouse(spark, scratch).root
    product = spark.read.parquet(raw_path(scratch, "products")).limit(1)
    product.withColumns({"productid": F.lit(987654).cast("long"), "productname": F.lit("Brand-new product")}) \
        .write.mode("append").parquet(raw_path(scratch, "products"))
    assert jobs.dim_product(spark, scratch).count() == before + 1
