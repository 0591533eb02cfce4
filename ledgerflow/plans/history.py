"""A table's history across exports: every version of a row with the dates between which it held.

The history is stored as changes, one folder per export: rows that the export
shows for the first time, and rows that it shows differently or not at all.
Rows that stay as they were are not written again.  An export that is applied
again replaces its own folder, so a repeated or interrupted run does no harm.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.sources.warehouse import read_table


def _stored(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    schema = T.StructType([*columns.fields, T.StructField("valid_from", T.DateType()),
                           T.StructField("valid_to", T.DateType()), T.StructField("export_date", T.DateType())])
    return read_table(spark, path, schema)


def _periods(stored: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """All versions, each with its end where a later export closed it."""
    ends = stored.where("valid_to IS NOT NULL").select(key, "valid_from", "valid_to")
    return stored.where("valid_to IS NULL").drop("valid_to", "export_date").join(
        ends, [key, "valid_from"], "left").select(*columns, "valid_from", "valid_to")


def apply_export(spark: SparkSession, path: str, export: DataFrame, key: str, day: dt.date) -> None:
    """Bring the history at ``path`` up to date with a full export of ``day``.

    Exports hold each key once and are applied in the order of their dates; an
    earlier export than the last applied one is refused.  Versions differ when any
    column does; two NULLs are equal.
    """
    stored = _stored(spark, path, export.schema)
    last = stored.agg(F.max("export_date")).first()[0]
    if last is not None and last > day:
        raise ValueError(f"the history already holds the export of {last}")
    columns = export.columns
    before = _periods(stored.where(F.col("export_date") < F.lit(day)), key, columns).where("valid_to IS NULL")
    old = before.select(F.col(key), F.struct(*columns).alias("old"), "valid_from")
    both = old.join(export.select(F.col(key), F.struct(*columns).alias("new")), key, "full")
    changed = both.where(~F.col("old").eqNullSafe(F.col("new")))
    today = F.lit(day)
    closed = F.when(F.col("old").isNotNull(), F.struct(
        F.col("old").alias("row"), F.col("valid_from"), today.alias("valid_to")))
    opened = F.when(F.col("new").isNotNull(), F.struct(
        F.col("new").alias("row"), today.alias("valid_from"), F.lit(None).cast("date").alias("valid_to")))
    changes = changed.select(F.explode(F.array_compact(F.array(closed, opened))).alias("c"))
    changes.select("c.row.*", "c.valid_from", "c.valid_to").write.mode("overwrite").parquet(
        f"{path}/export_date={day.isoformat()}")


def read_history(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The columns of the table with ``valid_from`` and ``valid_to``, which is NULL while a version holds."""
    return _periods(_stored(spark, path, columns), columns.names[0], columns.names)
