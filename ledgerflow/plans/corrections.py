"""Correct the status of loaded transactions from later deliveries.

The loads are insert-only, so a transaction keeps the status that it had when it
first arrived.  Later versions of it are still in the raw deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import DEDUP_COLUMNS, typed_transactions
from ledgerflow.operators.validation import tag_violations
from ledgerflow.session import store, use_utc

TABLE = "account_transactions"


def latest_statuses(raw: DataFrame, accounts: DataFrame, products: DataFrame) -> DataFrame:
    """``transactionid, corrected_status, corrected_at`` of each id's latest valid version.

    A version is received when its first copy is, so replays of an old version
    correct nothing.  Ids whose latest versions disagree are left out.
    """
    versions = raw.where("transactionid IS NOT NULL").groupBy(*DEDUP_COLUMNS[TABLE]).agg(
        F.min("received_at").alias("received_at"))
    typed = store(typed_transactions(versions, keep=("received_at",)), "transaction-versions")
    valid = tag_violations(typed, TABLE, {"accounts": accounts, "products": products}, check_unique_key=False,
                           written=True).where(F.size("violations") == 0)
    # Copies of one id collapse per time first, then per id, in partial aggregates.
    at_once = valid.groupBy("transactionid", "received_at").agg(F.min("status").alias("low"), F.max("status").alias("high"))
    latest = at_once.groupBy("transactionid").agg(F.max(F.struct("received_at", "low", "high")).alias("last"))
    return latest.where("last.low = last.high").select(
        "transactionid", F.col("last.high").alias("corrected_status"), F.col("last.received_at").alias("corrected_at"))


def correct_statuses(loaded: DataFrame, raw: DataFrame, accounts: DataFrame, products: DataFrame,
                     path: str) -> DataFrame:
    """Write ``loaded`` to ``path`` with corrected statuses; return one row per correction.

    All other columns keep their loaded values.  Corrections:
    ``transactionid, loaded_status, corrected_status, corrected_at``.
    """
    use_utc(loaded.sparkSession)
    latest = latest_statuses(raw, accounts, products)
    found = store(loaded.select("transactionid", F.col("status").alias("loaded_status")).join(latest, "transactionid")
                  .where("corrected_status <> loaded_status"), "status-corrections")
    corrected = loaded.join(found.select("transactionid", "corrected_status"), "transactionid", "left")
    corrected.withColumn("status", F.coalesce("corrected_status", "status")).select(*loaded.columns).write.parquet(path)
    return found.select("transactionid", "loaded_status", "corrected_status", "corrected_at")
