"""Session settings every job relies on.

All bank timestamps are UTC, so calendar parts (day, month, day of week) must
be taken in UTC whatever the cluster default is.  Jobs also need a shared
folder for checkpoints and intermediate tables; on a cluster that is the
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
READ_SIZE_CONF = "spark.sql.files.maxPartitionBytes"
#: What one task reads of a file at most.  Bank tables take some 20 bytes a row in Parquet but 300 in a hash
#: table, so Spark's default of 128 MB would fill gigabytes of a task's memory with the rows to group, and spill.
READ_SIZE = 16 * 2**20
#: What one task reads of a shuffle at most, compressed; sorting or grouping narrow rows takes over twenty times as much.
SHUFFLE_SIZE = 16 * 2**20
#: Parts into which a shuffle is dealt before Spark joins the small ones: enough for 16 GB in parts of ``SHUFFLE_SIZE``.
SHUFFLE_PARTS = 1024


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (timestamps are stored in UTC)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def size_in_bytes(text: str) -> int:
    """A size as Spark's settings give it: ``134217728b``, ``128MB``, ``16m`` or plain bytes."""
    number, unit = re.fullmatch(r"\s*(\d+)\s*([kmgtp]?)i?b?\s*", text.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def limit_reads(spark: SparkSession) -> None:
    """Let no task of the session read more than ``READ_SIZE`` of a file; a smaller limit stays."""
    if size_in_bytes(spark.conf.get(READ_SIZE_CONF)) > READ_SIZE:
        spark.conf.set(READ_SIZE_CONF, READ_SIZE)


def limit_shuffles(spark: SparkSession) -> None:
    """Let the memory of a task that joins or groups rows not grow with the tables.

    Shuffles are dealt into at least ``SHUFFLE_PARTS`` parts, of which small ones are
    joined up to ``SHUFFLE_SIZE``.  A join splits a larger part, such as that of the
    settlement account with a tenth of all transactions.  Stricter settings stay.
    """
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    dealt = int(spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if dealt < SHUFFLE_PARTS:
        spark.conf.set(parts, SHUFFLE_PARTS)
    for size in ("spark.sql.adaptive.advisoryPartitionSizeInBytes",
                 "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"):
        if size_in_bytes(spark.conf.get(size)) > SHUFFLE_SIZE:
            spark.conf.set(size, SHUFFLE_SIZE)


def limit_tasks(spark: SparkSession) -> None:
    """Bound what one task of the session reads, of files and of shuffles."""
    limit_reads(spark)
    limit_shuffles(spark)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job scratch tables.

    The folder comes from the session (``spark.checkpoint.dir``, or a
    checkpoint directory already set on the context).  Only a local session
    without one gets a fresh temporary folder; a cluster session without one
    is a configuration error, because executors cannot share a machine-local
    folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to shared storage and return the written table.

    Cuts the lineage without depending on any executor's own disk, and gives
    later joins plain scans on both sides, which adaptive execution can split
    when a key is skewed.
    """
    path = new_run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def share_package(spark: SparkSession) -> None:
    """Put this package on the path of Python workers that see the same folder.

    Where executors do not see it, install it there or pass it with ``--py-files``.
    """
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(__file__).resolve().parents[1])


def in_python(frame: DataFrame, step, schema: str) -> DataFrame:
    """``frame.mapInArrow(step, schema)``, with this package importable in the workers."""
    share_package(frame.sparkSession)
    return frame.mapInArrow(step, schema)
