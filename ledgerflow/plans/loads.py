"""Load variants: restarting an interrupted ingest, daily incremental loads of
transactions, cascading deletes and storage layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.cascade import cascade_delete
from ledgerflow.operators.cleaning import DEDUP_COLUMNS, typed_transactions
from ledgerflow.operators.layout import blank_folders, busy_keys, write_bucketed, write_by_status_month
from ledgerflow.operators.rules import CORE_COLUMNS, CORE_SCHEMAS
from ledgerflow.operators.validation import (
    QUARANTINE_SCHEMA,
    broken_rules,
    flag_few,
    skip_loaded_keys,
    tag_violations,
    violation,
)
from ledgerflow.plans.ingest import TableLoad, ingest
from ledgerflow.session import store
from ledgerflow.sources.raw import TABLES
from ledgerflow.sources.warehouse import Warehouse, read_table

TRANSACTION_COLUMNS = CORE_COLUMNS["account_transactions"]
# Loaded rows keep their batch day; files are grouped in one folder per batch
# month, so a history of thousands of small daily batches does not become
# thousands of tiny folders.  A daily run appends its files to its month.
BATCHED_SCHEMA = T.StructType(CORE_SCHEMAS["account_transactions"].fields
                              + [T.StructField("batch_date", T.DateType()),
                                 T.StructField("batch_month", T.DateType())])
BATCH_QUARANTINE_SCHEMA = T.StructType([*QUARANTINE_SCHEMA.fields, *BATCHED_SCHEMA.fields[-2:]])


# ------------------------------------------------------------ restart

def restart_ingest(spark: SparkSession, raw_dir: str, warehouse_root: str) -> list[tuple[str, int, int]]:
    """Run the quarantine ingest again on a warehouse that may be partly loaded.

    Keys already in a core table are skipped (insert-only), so tables loaded
    before insert nothing and the rest load in full.  Returns
    ``(table, rows in the core table after the run, rows inserted by the run)``.
    """
    loads: list[TableLoad] = ingest(spark, raw_dir, warehouse_root, policy="quarantine")
    wh = Warehouse(spark, warehouse_root)
    return [(x.table_name, wh.read_core(x.table_name).count(), x.inserted_rows) for x in loads]


def interrupted_then_restarted(spark: SparkSession, raw_dir: str, warehouse_root: str,
                               loaded_first: int = 3) -> DataFrame:
    """Load the first ``loaded_first`` tables, stop, then restart the whole ingest."""
    ingest(spark, raw_dir, warehouse_root, policy="quarantine", tables=TABLES[:loaded_first], fresh=True)
    rows = restart_ingest(spark, raw_dir, warehouse_root)
    return spark.createDataFrame(rows, "table_name string, loaded_rows bigint, inserted_on_restart bigint")


# -------------------------------------------------- incremental transactions

def batch_candidates(raw: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct cleaned rows per arrival day, each with the rules it breaks.

    A batch is the raw rows received on one UTC day.  Within a batch exact
    repeats count once and a key with several distinct cleaned rows breaks
    the unique rule; the other transaction rules are checked against the
    loaded ``accounts`` and ``products``.  Nearly all keys arrive once: their
    rows equal no other, and stay where they are.  Only rows whose key came
    ``again`` (NULL for all others) are compared.
    """
    batched = (raw.withColumn("batch_date", F.to_date("received_at"))
               .select(*DEDUP_COLUMNS["account_transactions"], "batch_date")
               .where(F.col("transactionid").isNotNull()))
    keys = batched.groupBy("transactionid").count().where("count > 1").select("transactionid")
    typed = typed_transactions(flag_few(batched, ["transactionid"], keys, "again"), keep=("batch_date", "again"))
    rows = store(typed.where("again IS NULL").union(typed.where("again").dropDuplicates()), "batch-rows")
    tagged = tag_violations(rows, "account_transactions", {"accounts": accounts, "products": products},
                            check_unique_key=False, written=True)
    key = ["transactionid", "batch_date"]
    tagged = flag_few(tagged, key, rows.where("again").groupBy(*key).count().where("count > 1"), "_repeated")
    unique = broken_rules(violation(F.col("_repeated").isNotNull(), "unique", "transactionid"))
    return tagged.withColumn("violations", F.concat(unique, "violations")).drop("_repeated")


def replay_daily_batches(raw: DataFrame, accounts: DataFrame, products: DataFrame,
                         loaded: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Load daily arrival batches in date order, insert-only by transaction id.

    Equivalent to appending one batch per day: a key loads in the first batch
    where it has exactly one distinct valid cleaned row; failing rows of a
    key not yet loaded are quarantined in their batch; rows of a key loaded
    by an earlier batch (or already in ``loaded``) are skipped whatever their
    values.  All days are decided in one distributed pass instead of one job
    per day, and only keys that came more than once are grouped for it.

    Returns ``(loaded rows with batch_date, quarantine rows with batch_date)``.
    """
    cand = batch_candidates(skip_loaded_keys(raw, "account_transactions", loaded, probe=True), accounts, products)
    valid = F.size("violations") == 0
    once, again = cand.where("again IS NULL"), cand.where("again")
    first_valid = (again.where(valid).groupBy("transactionid")
                   .agg(F.min("batch_date").alias("load_date")))
    again = again.join(first_valid, "transactionid", "left")
    columns = [*TRANSACTION_COLUMNS, "batch_date"]
    new_rows = once.where(valid).select(*columns).union(
        again.where(valid & (F.col("batch_date") == F.col("load_date"))).select(*columns))
    failed = once.where(~valid).select(*columns, "violations").union(
        again.where(~valid & (F.col("load_date").isNull() | (F.col("batch_date") < F.col("load_date"))))
        .select(*columns, "violations"))
    quarantine = (failed.select(F.lit("account_transactions").alias("table_name"),
                                F.col("transactionid").alias("row_key"),
                                F.explode("violations").alias("v"), "batch_date")
                  .select("table_name", "row_key", "v.rule", "v.column_name", "batch_date"))
    return new_rows, quarantine


def load_daily_batches(spark: SparkSession, raw: DataFrame, accounts: DataFrame, products: DataFrame,
                       warehouse_root: str) -> DataFrame:
    """Append daily transaction batches to the warehouse's core transactions.

    Their parents are the loaded ``accounts`` and ``products``.  Loaded rows are
    written into ``core/account_transactions_by_batch`` with their
    ``batch_date``, one folder per batch month; failures go to
    ``quarantine_by_batch``.  Returns the loaded rows read back.
    """
    wh = Warehouse(spark, warehouse_root)
    target = f"{wh.root}/core/account_transactions_by_batch"
    loaded = read_table(spark, target, BATCHED_SCHEMA)  # created empty on the first load
    new_rows, quarantine = replay_daily_batches(raw, accounts, products, loaded)
    month = F.trunc("batch_date", "month")
    # Rebalance on the month so each folder gets few files; adaptive
    # execution splits a month that is too large for one task.
    (new_rows.withColumn("batch_month", month).hint("rebalance", "batch_month")
     .write.mode("append").partitionBy("batch_month").parquet(target))
    # A batch that is loaded again lists no failure twice.
    listed = read_table(spark, f"{wh.root}/quarantine_by_batch", BATCH_QUARANTINE_SCHEMA)
    failure = ["row_key", "rule", "column_name", "batch_date"]
    (quarantine.join(listed.select(*failure), failure, "left_anti").select(*quarantine.columns)
     .withColumn("batch_month", month).hint("rebalance", "batch_month")
     .write.mode("append").partitionBy("batch_month").parquet(f"{wh.root}/quarantine_by_batch"))
    return read_table(spark, target, BATCHED_SCHEMA).select(*TRANSACTION_COLUMNS, "batch_date")


# ----------------------------------------------------------------- cascade

def cascade_report(spark: SparkSession, warehouse_root: str, target_root: str, table: str,
                   predicate: Column, affected: list[str]) -> DataFrame:
    """Delete matching rows of ``table`` with their descendants; write survivors.

    Surviving core tables are written under ``target_root/core``; the report
    has one row per affected table: rows_before, rows_deleted, rows_after.
    """
    src, dst = Warehouse(spark, warehouse_root), Warehouse(spark, target_root)
    tables = {t: src.read_core(t) for t in affected}
    survivors, _ = cascade_delete(tables, table, predicate)
    rows = []
    for t in affected:
        survivors[t].write.mode("overwrite").parquet(dst.core_path(t))
        before = tables[t].count()
        after = dst.read_core(t).count()
        rows.append((t, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


# ------------------------------------------------------------------ layout

def layout_fact_by_status_month(spark: SparkSession, fact: DataFrame, path: str) -> DataFrame:
    """Write the fact by status and month; report rows per written group."""
    write_by_status_month(fact, path)
    back = blank_folders(spark.read.schema(fact.schema).parquet(path), "transaction_status")
    return back.groupBy("transaction_status", "transaction_month_start").agg(
        F.count(F.lit(1)).alias("row_count"))


def bucket_accounts_and_transactions(spark: SparkSession, warehouse_root: str, target_root: str,
                                     buckets: int, suffix: str) -> DataFrame:
    """Store core accounts and transactions bucketed on accountid, then join them.

    Both tables are bucketed and sorted the same way, so the join reads
    matching buckets side by side with no shuffle.  Transactions of busy
    accounts (the settlement account holds a tenth of all rows) would make one
    bucket far larger than the rest; they are stored apart, in as many files as
    they were read in, and joined to the few accounts concerned.  Returns
    completed count and amount per account type.
    """
    wh = Warehouse(spark, warehouse_root)
    accounts = write_bucketed(wh.read_core("accounts"), f"accounts_by_account_{suffix}",
                              f"{target_root}/accounts_by_account", "accountid", buckets)
    stored = wh.read_core("account_transactions")
    busy = busy_keys(stored, "accountid", buckets)
    is_busy = F.coalesce(F.col("accountid").isin(busy), F.lit(False))
    txns = write_bucketed(stored.where(~is_busy), f"transactions_by_account_{suffix}",
                          f"{target_root}/transactions_by_account", "accountid", buckets)
    busy_path = f"{target_root}/transactions_of_busy_accounts"
    stored.where(is_busy).write.parquet(busy_path)
    types = accounts.select("accountid", "accounttype")
    joined = txns.join(types, "accountid").unionByName(
        spark.read.schema(stored.schema).parquet(busy_path).join(F.broadcast(types.where(is_busy)), "accountid"))
    return (joined.where(F.col("status") == "Completed").groupBy("accounttype")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("transactionamount").cast("decimal(25,2)").alias("amount_total")))
