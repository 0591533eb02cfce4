"""Restart, cascades, layouts and daily batches."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from ledgerflow.operators.layout import blank_folders
from ledgerflow.operators.rules import CORE_SCHEMAS
from ledgerflow.plans import jobs, loads
from ledgerflow.plans.ingest import ingest
from ledgerflow.sources.raw import RAW_SCHEMAS, TABLES, raw_path
from ledgerflow.sources.warehouse import Warehouse
from tests.helpers import rows_of


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_restart_matches_one_run_and_third_run_inserts_nothing(spark, sample_dir, scratch):
    restarted = {r.table_name: (r.loaded_rows, r.inserted_on_restart)
                 for r in loads.interrupted_then_restarted(spark, sample_dir, scratch).collect()}
    one_run = jobs.shared_warehouse(spark, sample_dir)
    for table, (loaded, inserted) in restarted.items():
        assert loaded == one_run.read_core(table).count()
        first_three = table in ("product_categories", "product_subcategories", "products")
        assert inserted == (0 if first_three else loaded)
    third = ingest(spark, sample_dir, scratch)
    assert {x.inserted_rows for x in third} == {0}


def test_cascades_leave_no_orphans(spark, sample_dir):
    report = {r.table_name: r for r in jobs.cascade_delete_churned_customers(spark, sample_dir).collect()}
    assert all(r.rows_before - r.rows_deleted == r.rows_after for r in report.values())
    assert report["customers"].rows_deleted > 0


def test_cascade_survivors_are_closed_under_the_keys(spark, scratch):
    from ledgerflow.operators.cascade import cascade_delete
    cats = spark.createDataFrame([(1, "A"), (3, "C")], CORE_SCHEMAS["product_categories"])
    subs = spark.createDataFrame([(10, 1, "A1"), (30, 3, "C1"), (31, 3, "C2")], CORE_SCHEMAS["product_subcategories"])
    prods = spark.createDataFrame([(100, 10, "p"), (300, 30, "q"), (310, 31, "r")], CORE_SCHEMAS["products"])
    txns = spark.createDataFrame([(1, 5, None, None, "x", "y", 100, "Completed"),
                                  (2, 5, None, None, "x", "y", 300, "Completed"),
                                  (3, 5, None, None, "x", "y", 310, "Failed")], CORE_SCHEMAS["account_transactions"])
    tables = {"product_categories": cats, "product_subcategories": subs, "products": prods,
              "account_transactions": txns}
    survivors, deleted = cascade_delete(tables, "product_categories", F.col("productcategoryid") == 3)
    assert [r[0] for r in survivors["products"].collect()] == [100]
    assert [r[0] for r in survivors["account_transactions"].collect()] == [1]
    assert sorted(r[0] for r in deleted["account_transactions"].collect()) == [2, 3]


def test_layout_reads_back_the_fact_and_prunes(spark, sample_dir, scratch):
    fact = jobs.fact_transactions(spark, sample_dir)
    path = f"{scratch}/fact_by_status_month"
    loads.layout_fact_by_status_month(spark, fact, path).collect()
    back = blank_folders(spark.read.schema(fact.schema).parquet(path), "transaction_status").select(*fact.columns)
    assert back.exceptAll(fact).count() == 0 and fact.exceptAll(back).count() == 0
    pruned = back.where((F.col("transaction_status") == "Completed")
                        & (F.col("transaction_month_start") == F.lit(dt.date(2024, 1, 1))))
    assert re.search(
        r"PartitionFilters: \[.*coalesce\(transaction_status#\d+, \) = Completed", plan_text(pruned))


def test_bucketed_join_needs_no_shuffle(spark, sample_dir, scratch):
    wh = jobs.shared_warehouse(spark, sample_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # force the sort-merge join
    try:
        out = loads.bucket_accounts_and_transactions(spark, wh.root, scratch, 4,
                                                     "t" + scratch.rsplit("-", 1)[-1])
        text = plan_text(out)
        assert "SortMergeJoin" in text
        assert "Exchange hashpartitioning(accountid" not in text
        assert out.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_daily_replay_equals_loading_day_by_day(spark, scratch):
    t = dt.datetime
    # Made-up feed: a key whose first batch has two versions, a replay, a late
    # correction and a row whose account is unknown until never.
    rows = [
        (1, 10, "2024-01-01 10:00:00", "5.00", "Purchase", "Web", "1000", "Completed", t(2024, 1, 1, 11)),
        (1, 10, "2024-01-01 10:00:00", "6.00", "Purchase", "Web", "1000", "Completed", t(2024, 1, 1, 12)),
        (1, 10, "2024-01-01 10:00:00", "7.00", "Purchase", "Web", "1000", "Completed", t(2024, 1, 2, 9)),
        (2, 10, "2024-01-01 10:00:00", "1.00", "Purchase", "Web", "1000", "Completed", t(2024, 1, 1, 11)),
        (2, 10, "2024-01-01 10:00:00", "9.00", "Purchase", "Web", "1000", "Reversed", t(2024, 1, 3, 9)),
        (3, 99, "2024-01-01 10:00:00", "1.00", "Purchase", "Web", "1000", "Completed", t(2024, 1, 1, 11)),
        (4, 10, "junk", "1.00", "Purchase", "Web", "1000", "Completed", t(2024, 1, 1, 11)),
        (4, 10, "2024-01-02 10:00:00", "1.00", "Purchase", "Web", "1000", "Completed", t(2024, 1, 2, 11)),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["account_transactions"])
    accounts = spark.createDataFrame([(10, 1, "Checking", None, None, "Open", 1, None)], CORE_SCHEMAS["accounts"])
    products = spark.createDataFrame([(1000, 100, "Card")], CORE_SCHEMAS["products"])
    replay, _ = loads.replay_daily_batches(raw, accounts, products)
    got = {r.transactionid: (str(r.transactionamount), r.batch_date) for r in replay.collect()}

    loaded = None
    for day in sorted({r[8].date() for r in rows}):
        batch = raw.where(F.to_date("received_at") == F.lit(day))
        new, _ = loads.replay_daily_batches(batch, accounts, products, loaded)
        loaded = new if loaded is None else loaded.unionByName(new)
    step = {r.transactionid: (str(r.transactionamount), r.batch_date) for r in loaded.collect()}
    assert got == step == {1: ("7.00", dt.date(2024, 1, 2)), 2: ("1.00", dt.date(2024, 1, 1)),
                           4: ("1.00", dt.date(2024, 1, 2))}
    for _ in range(2):  # the second run changes neither the core table nor the quarantine
        assert loads.load_daily_batches(spark, raw, accounts, products, scratch).count() == 3
        assert spark.read.parquet(f"{scratch}/quarantine_by_batch").count() == 4


def test_only_rows_of_repeated_keys_are_compared(spark):
    at = dt.datetime(2024, 1, 1, 12)
    rows = [(i, 10, "2024-01-01 10:00:00", amount, "Purchase", "Web", "1000", "Completed", at)
            for i, amount in ((1, "1.00"), (2, "1.00"), (2, " 1.00"), (3, "1.00"), (3, "2.00"))]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["account_transactions"])
    accounts = spark.createDataFrame([(10, 1, "Checking", None, None, "Open", 1, None)], CORE_SCHEMAS["accounts"])
    products = spark.createDataFrame([(1000, 100, "Card")], CORE_SCHEMAS["products"])
    found = loads.batch_candidates(raw, accounts, products).select("transactionid", "again", F.size("violations")).collect()
    assert sorted(map(tuple, found)) == [(1, None, 0), (2, True, 0), (3, True, 1), (3, True, 1)]


def test_jobs_on_parents_load_no_transactions(spark, sample_dir, scratch):
    import pytest
    from pyspark.errors import AnalysisException
    for table in TABLES:
        spark.read.parquet(raw_path(sample_dir, table)).write.parquet(raw_path(scratch, table))
    assert jobs.incremental_transaction_load(spark, scratch).count() > 0
    parents = jobs.shared_parents(spark, scratch)
    with pytest.raises(AnalysisException):
        parents.read_core("account_transactions")
    whole = jobs.shared_warehouse(spark, scratch)
    assert whole.root == parents.root == jobs.shared_parents(spark, scratch).root
    for table in TABLES:
        assert rows_of(whole.read_core(table)) == rows_of(jobs.shared_warehouse(spark, sample_dir).read_core(table))
    assert rows_of(whole.read_quarantine()) == rows_of(jobs.shared_warehouse(spark, sample_dir).read_quarantine())


def test_warehouse_readers_never_create_tables(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException):
        Warehouse(spark, scratch).read_core("customers").collect()


def test_reruns_leave_core_and_quarantine_unchanged(spark, odd_dir, scratch):
    def state():
        wh = Warehouse(spark, scratch)
        return [rows_of(wh.read_quarantine()), *[rows_of(wh.read_core(t)) for t in TABLES]]

    ingest(spark, odd_dir, scratch, fresh=True)
    first = state()
    assert first[0]
    for _ in range(2):
        assert all(load.inserted_rows == 0 for load in ingest(spark, odd_dir, scratch))
        assert state() == first


def test_rejected_first_batches_leave_empty_tables(spark, odd_dir, scratch):
    loads = ingest(spark, odd_dir, scratch, policy="batch", fresh=True)
    rejected = [load.table_name for load in loads if load.violating_rows]
    assert rejected
    assert all(Warehouse(spark, scratch).read_core(t).isEmpty() for t in rejected)
