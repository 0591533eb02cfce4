"""Insert-only ingest of the six raw tables into the typed core tables.

Tables load parent first.  Each is cleaned, rows whose key is already
loaded are skipped, and the rest are validated against the declared rules
(``operators.rules``).  Parent checks read the parent's core table as it
stands after its own load, so a rejected parent row rejects its children.

Two policies:

* ``quarantine`` (``ingest_with_quarantine``): judged row by row; passing
  rows are appended to the core table, failing rows go to the quarantine
  table with every rule they break.
* ``batch`` (``ingest_all_tables``): judged per table; one violating row
  rejects the whole table batch, and a rejected table does not undo the
  tables loaded before it.

Cleaned rows are written once to shared storage; the core table and the
quarantine are both derived from them, so each table is scanned and cleaned a
single time, and only its few faulty keys are joined to its rows.  A failure that the quarantine already lists is not
listed again by a rerun.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import clean
from ledgerflow.operators.rules import CORE_COLUMNS, PARENTS, UNIQUE_COLUMNS
from ledgerflow.operators.validation import (
    QUARANTINE_SCHEMA,
    passing_rows,
    quarantine_rows,
    skip_loaded_keys,
    tag_violations,
)
from ledgerflow.session import store, use_utc
from ledgerflow.sources.csv import read_raw_csv
from ledgerflow.sources.raw import TABLES, read_raw
from ledgerflow.sources.warehouse import Warehouse


@dataclass
class TableLoad:
    table_name: str
    checked_rows: int
    violating_rows: int
    inserted_rows: int


def _parent_keys(wh: Warehouse, table: str, present: set[str]) -> dict[str, DataFrame]:
    """Keys of the loaded parent rows; a parent never written has none."""
    return {parent: wh.read_core(parent).select(parent_key)
            for _, parent, parent_key in PARENTS.get(table, []) if parent in present}


def _validated(wh: Warehouse, table: str, cleaned: DataFrame, present: set[str]) -> DataFrame:
    loaded = wh.read_core(table) if table in present else None
    unseen = skip_loaded_keys(cleaned, table, loaded)
    parents = _parent_keys(wh, table, present)
    if table in UNIQUE_COLUMNS:  # compared with the loaded rows, so judged for good before these grow
        return store(tag_violations(unseen, table, parents, loaded), f"validated-{table}")
    return tag_violations(store(unseen, f"cleaned-{table}"), table, parents, written=True)


def _batch_stats(tagged: DataFrame) -> tuple[int, int]:
    """Rows and violating rows of a validated batch (one pass)."""
    stats = tagged.agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.sum((F.size("violations") > 0).cast("long")), F.lit(0))
                       .alias("bad")).first()
    return stats["rows"], stats["bad"]


def load_with_quarantine(wh: Warehouse, table: str, cleaned: DataFrame, present: set[str]) -> TableLoad:
    """Validate cleaned rows row by row; append passing rows and quarantine the rest.

    The core write observes the batch counts on the way.
    """
    tagged = _validated(wh, table, cleaned, present)
    failures = quarantine_rows(tagged, table)
    if table in present:
        listed = wh.read_quarantine().where(F.col("table_name") == table)
        failures = failures.join(listed, ["row_key", "rule", "column_name"], "left_anti")
    seen = Observation(f"{table}_batch")
    observed = tagged.observe(seen, F.count(F.lit(1)).alias("rows"),
                              F.count(F.when(F.size("violations") > 0, 1)).alias("bad"))
    (passing_rows(observed).select(*CORE_COLUMNS[table])
     .write.mode("append").parquet(wh.core_path(table)))
    failures.select(*QUARANTINE_SCHEMA.names).write.mode("append").parquet(wh.quarantine_path)
    present.add(table)
    stats = seen.get
    return TableLoad(table, stats["rows"], stats["bad"], stats["rows"] - stats["bad"])


def load_batch_or_reject(wh: Warehouse, table: str, cleaned: DataFrame, present: set[str]) -> TableLoad:
    """Validate a whole batch; write it only when no row breaks a rule.

    A rejected first batch leaves an empty table.
    """
    tagged = _validated(wh, table, cleaned, present)
    checked, bad = _batch_stats(tagged)
    if bad == 0:
        tagged.select(*CORE_COLUMNS[table]).write.mode("append").parquet(wh.core_path(table))
    else:
        wh.ensure_core(table)
    present.add(table)
    return TableLoad(table, checked, bad, checked if bad == 0 else 0)


def ingest(spark: SparkSession, raw_dir: str, warehouse_root: str, policy: str = "quarantine",
           tables: tuple[str, ...] = TABLES, fresh: bool = False, source: str = "parquet",
           loaded: tuple[str, ...] = ()) -> list[TableLoad]:
    """Clean and load ``tables`` (in parent-first order) into the warehouse.

    ``source`` is ``parquet`` (``<raw_dir>/<table>.parquet``) or ``csv``
    (``<raw_dir>/<table>.csv`` exports, every value read as text).

    ``fresh`` declares that the warehouse folder was just created and holds
    nothing, which skips the lookups of already loaded keys; otherwise every
    core table is created empty if missing and loaded keys are skipped.
    ``loaded`` names the tables that such a folder holds already, as parents of ``tables``.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse_root)
    present = set(loaded)
    if not fresh:
        wh.ensure_quarantine()
        for table in TABLES:
            wh.ensure_core(table)
        present = set(TABLES)
    loader = load_with_quarantine if policy == "quarantine" else load_batch_or_reject
    results = []
    for table in tables:
        raw = read_raw_csv(spark, raw_dir, table) if source == "csv" else read_raw(spark, raw_dir, table)
        cleaned = clean(raw, table)
        results.append(loader(wh, table, cleaned, present))
    return results


def load_summary(spark: SparkSession, loads: list[TableLoad]) -> DataFrame:
    return spark.createDataFrame(
        [(x.table_name, x.checked_rows, x.violating_rows, x.inserted_rows) for x in loads],
        "table_name string, checked_rows bigint, violating_rows bigint, inserted_rows bigint",
    )
