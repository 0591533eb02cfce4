"""Folder layout of a warehouse: typed core tables, quarantine and marts.

A warehouse is a root folder on storage every executor can reach::

    <root>/core/<table>         insert-only typed core tables (Parquet)
    <root>/quarantine           rejected rows with the rule each breaks
    <root>/marts/<mart>         star-schema tables, rebuilt in full

Tables are addressed by path, so the layout works on any Hadoop-compatible
file system without a metastore.  Loaders create their target tables empty
before the first load (``mode("ignore")`` leaves an existing table
untouched), so an insert-only load never probes for a missing path; readers
only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerflow.operators.rules import CORE_SCHEMAS
from ledgerflow.operators.validation import QUARANTINE_SCHEMA
from ledgerflow.session import limit_tasks


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table at ``path`` unless one exists."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a known schema, creating it empty if absent."""
    ensure_table(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class Warehouse:
    """Paths and readers of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        limit_tasks(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def core_path(self, table: str) -> str:
        return f"{self.root}/core/{table}"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def mart_path(self, mart: str) -> str:
        return f"{self.root}/marts/{mart}"

    def ensure_core(self, table: str) -> None:
        """Create the core table empty unless it exists (loaders only)."""
        ensure_table(self.spark, self.core_path(table), CORE_SCHEMAS[table])

    def ensure_quarantine(self) -> None:
        ensure_table(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)

    def read_core(self, table: str) -> DataFrame:
        """The core table; it must have been created by a load."""
        return self.spark.read.schema(CORE_SCHEMAS[table]).parquet(self.core_path(table))

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(self.quarantine_path)

    def read_mart(self, mart: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.mart_path(mart))
