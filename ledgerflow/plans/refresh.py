"""Add newly loaded transactions to the stored fact, touching only the months that gain rows.

The fact is stored in one folder per month of the transaction.  Late transactions
belong to the month in which they happened, so old months can gain rows too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.marts import FACT_SCHEMA, fact_transactions
from ledgerflow.session import store, use_utc
from ledgerflow.sources.warehouse import read_table

MONTH = "transaction_month_start"


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, FACT_SCHEMA).select(*FACT_SCHEMA.names)


def _per_month(fact: DataFrame, **measures) -> DataFrame:
    return fact.groupBy(MONTH).agg(*[m.alias(name) for name, m in measures.items()])


def refresh_fact(spark: SparkSession, path: str, transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Append the fact rows of ``transactions`` that the fact at ``path`` lacks.

    New files go into the folders of the months that gain rows; existing files are
    never written again.  Rows are recognised by transaction id within their month,
    so only the months that the batch touches are read for it, and a repeated or
    interrupted refresh adds nothing twice.  Returns one row per month of the fact:
    ``transaction_month_start, rows_before, rows_added, total_amount``.
    """
    use_utc(spark)
    stored = read_fact(spark, path)
    before = store(_per_month(stored, rows_before=F.count(F.lit(1))), "fact-months")
    rows = fact_transactions(transactions, accounts)
    new = rows.join(stored.select(MONTH, "transaction_id"), [MONTH, "transaction_id"], "left_anti")
    # Each month gets few files; adaptive execution splits a month too large for one task.
    (new.select(*FACT_SCHEMA.names).hint("rebalance", MONTH)
     .write.mode("append").partitionBy(MONTH).parquet(path))
    after = _per_month(read_fact(spark, path), rows_after=F.count(F.lit(1)),
                       total_amount=F.sum("transaction_amount").cast("decimal(25,2)"))
    earlier = F.coalesce("rows_before", F.lit(0))
    return after.join(before, MONTH, "left").select(
        MONTH, earlier.alias("rows_before"), (F.col("rows_after") - earlier).alias("rows_added"), "total_amount")
