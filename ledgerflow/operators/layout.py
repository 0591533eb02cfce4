"""Storage layouts that let filters and joins skip work.

* ``write_by_status_month``: one folder per transaction status and month,
  newest rows first in every file, so status and date filters prune whole
  folders and read recent rows first.
* ``write_bucketed``: a catalog table bucketed and sorted on a join key;
  two tables bucketed the same way join without a shuffle.

Folder names cannot tell an empty text from a missing one.  Statuses are
required, so a folder without a value holds rows with an empty status;
``blank_folders`` gives them their status back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_by_status_month(fact: DataFrame, path: str, status: str = "transaction_status",
                          month: str = "transaction_month_start", ts: str = "transaction_date") -> None:
    """Write ``fact`` partitioned by status and month, newest first within each file.

    Rows are rebalanced on the partition columns (adaptive execution splits a
    group that is too large for one task), then sorted within each task.
    """
    (fact.hint("rebalance", status, month)
     .sortWithinPartitions(status, month, F.desc(ts))
     .write.mode("overwrite").partitionBy(status, month).parquet(path))


def blank_folders(stored: DataFrame, *columns: str) -> DataFrame:
    """``stored`` with empty text where the folder of a required text column has no value.

    Only folder columns are touched, so filters on them still prune folders.
    """
    return stored.withColumns({c: F.coalesce(c, F.lit("")) for c in columns})


def busy_keys(df: DataFrame, key: str, buckets: int) -> list:
    """Keys that alone would fill more than half a bucket; there are fewer than ``2 * buckets``."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    limit = df.count() / (2 * buckets)
    return [r[0] for r in counts.where(F.col("n") > limit).select(key).collect()]


def write_bucketed(df: DataFrame, table_name: str, path: str, key: str, buckets: int) -> DataFrame:
    """Save ``df`` as an external catalog table bucketed and sorted by ``key``, one file per bucket."""
    (df.repartition(buckets, key).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table_name))
    return df.sparkSession.table(table_name)
