"""Row-level validation against the declared rules.

``tag_violations`` adds one column, ``violations``: an array of
``(rule, column_name)`` structs, empty when the row breaks nothing.  Every
rule is a column expression, a grouped count joined back, or a join against
the keys of loaded parent rows, so validation is one distributed plan
whatever the table size.  Counts are grouped aggregates rather than windows:
partial aggregation collapses a hot key map-side, and adaptive execution
splits the skewed side of the join back, so no task holds a whole hot group.

Uniqueness never picks a winner: every row of a key held by several cleaned
rows breaks the rule, and so does every row of a repeated e-mail or
category name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.rules import (
    ACCEPTED,
    DATE_ORDER,
    KEY_COLUMNS,
    MAX_LENGTH,
    PARENTS,
    REQUIRED,
    UNIQUE_COLUMNS,
)
from ledgerflow.session import store

VIOLATION = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_key", T.LongType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
])


def violation(cond: Column, rule: str, column: str) -> Column:
    """The broken rule as a struct where ``cond`` holds, else NULL."""
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def broken_rules(*checks: Column) -> Column:
    """The array of the rules that a row breaks."""
    return F.array_compact(F.array(*checks)).cast(T.ArrayType(VIOLATION))


def flag_join(df: DataFrame, col: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Left-join a presence flag for ``df[col]`` among ``keys[key]``."""
    present = keys.select(F.col(key).alias(f"{flag}_k")).distinct().withColumn(flag, F.lit(True))
    return df.join(present, df[col] == present[f"{flag}_k"], "left").drop(f"{flag}_k")


def flag_few(df: DataFrame, cols: list[str], values: DataFrame, flag: str) -> DataFrame:
    """Left-join a flag for the rows of ``df`` whose ``cols`` are among the distinct ``values``.

    The values are written first, so the planner knows how few they are and
    the rows of ``df`` usually stay where they are.
    """
    names = {col: f"{flag}_{col}" for col in cols}
    few = store(values.select(*[F.col(c).alias(n) for c, n in names.items()]), "faulty-values")
    same = [df[c].eqNullSafe(few[n]) for c, n in names.items()]
    return df.join(few.withColumn(flag, F.lit(True)), same, "left").drop(*names.values())


def with_group_count(df: DataFrame, keys: list[str], name: str, where: Column | None = None) -> DataFrame:
    """Add the number of rows sharing ``keys`` (among rows matching ``where``).

    A grouped count joined back on the keys: rows outside ``where`` (for
    example a NULL value) get NULL.
    """
    base = df if where is None else df.where(where)
    renamed = [f"_g_{k}" for k in keys]
    counts = (base.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
              .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)], name))
    if where is None:
        cond = [F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    else:
        cond = [F.col(k) == F.col(r) for k, r in zip(keys, renamed)]
    return df.join(counts, cond, "left").drop(*renamed)


def empty_keys(spark: SparkSession, key: str) -> DataFrame:
    return spark.createDataFrame([], T.StructType([T.StructField(key, T.LongType())]))


def skip_loaded_keys(df: DataFrame, table: str, loaded: DataFrame | None, probe: bool = False) -> DataFrame:
    """Insert-only load: rows whose key is already loaded are skipped.

    With ``probe`` (for a small incoming batch against a large loaded table)
    the loaded keys are first matched against the batch's distinct keys, a
    side small enough for the planner to broadcast, so the loaded table is
    scanned but not shuffled.
    """
    if loaded is None:
        return df
    key = KEY_COLUMNS[table]
    stored = loaded.select(key)
    if probe:
        stored = stored.join(df.select(key).distinct(), key, "inner")
    return df.join(stored, key, "left_anti")


def tag_violations(df: DataFrame, table: str,
                   parent_keys: dict[str, DataFrame] | None = None,
                   loaded: DataFrame | None = None,
                   check_unique_key: bool = True, written: bool = False) -> DataFrame:
    """Add the ``violations`` column to cleaned rows of ``table``.

    ``parent_keys`` maps each parent table to its loaded rows (only the key
    column is used); a missing parent means no parent row is loaded.
    ``loaded`` is the table's own loaded rows, for uniqueness of e-mail and
    category name against what is already stored.  ``written`` tells that
    ``df`` is a written table and cheap to read again: then its repeated keys
    and missing parents are looked up on their own, and only these join its rows.
    """
    spark = df.sparkSession
    key = KEY_COLUMNS[table]
    checks: list[Column] = []
    out = df

    if check_unique_key and written:
        out = flag_few(out, [key], df.groupBy(key).count().where("count > 1"), "_repeated")
        checks.append(violation(F.col("_repeated").isNotNull(), "unique", key))
    elif check_unique_key:
        out = with_group_count(out, [key], "_key_rows")
        checks.append(violation(F.col("_key_rows") > 1, "unique", key))

    for col in UNIQUE_COLUMNS.get(table, []):
        flag = f"_dup_{col}"
        out = with_group_count(out, [col], flag, where=F.col(col).isNotNull())
        cond = F.coalesce(F.col(flag) > 1, F.lit(False))
        if loaded is not None:
            stored = f"_stored_{col}"
            out = flag_join(out, col, loaded.where(F.col(col).isNotNull()), col, stored)
            cond = cond | F.col(stored).isNotNull()
        checks.append(violation(cond, "unique", col))

    for col in REQUIRED[table]:
        checks.append(violation(F.col(col).isNull(), "not_null", col))

    for col, width in MAX_LENGTH.get(table, {}).items():
        checks.append(violation(F.char_length(F.col(col)) > width, "length", col))

    for col, values in ACCEPTED.get(table, {}).items():
        checks.append(violation(F.col(col).isNotNull() & ~F.col(col).isin(values),
                                 "accepted_values", col))

    if table in DATE_ORDER:
        start, end = DATE_ORDER[table]
        checks.append(violation(F.col(end) < F.col(start), "date_order", start))

    for col, parent, parent_key in PARENTS.get(table, []):
        keys = (parent_keys or {}).get(parent)
        if keys is None:
            keys = empty_keys(spark, parent_key)
        if written:
            used = df.select(col).where(F.col(col).isNotNull()).distinct()
            missing = used.join(keys.select(F.col(parent_key).alias(col)), col, "left_anti")
            out = flag_few(out, [col], missing, f"_lacks_{col}")
            checks.append(violation(F.col(f"_lacks_{col}").isNotNull(), "relationship", col))
            continue
        flag = f"_has_{col}"
        out = flag_join(out, col, keys, parent_key, flag)
        checks.append(violation(F.col(col).isNotNull() & F.col(flag).isNull(),
                                 "relationship", col))

    helper_cols = [c for c in out.columns if c.startswith("_")]
    return out.withColumn("violations", broken_rules(*checks)).drop(*helper_cols)


def quarantine_rows(tagged: DataFrame, table: str) -> DataFrame:
    """One row per failing row and rule it breaks."""
    key = KEY_COLUMNS[table]
    return (tagged.where(F.size("violations") > 0)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                    F.explode("violations").alias("v"))
            .select("table_name", "row_key", F.col("v.rule").alias("rule"),
                    F.col("v.column_name").alias("column_name")))


def passing_rows(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size("violations") == 0).drop("violations")
