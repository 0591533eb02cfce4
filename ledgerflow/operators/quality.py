"""Data-quality checks.

Each check returns its failing rows (or one row per checked item with a
pass flag); an empty failing set means the check passes.  Checks batch their
work per table: NULL counts for every column come from one conditional
aggregate, and uniqueness of several columns from one grouping over
``(column, value)`` pairs, so a table is scanned once per kind of check
rather than once per test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.cleaning import KEY_COLUMNS
from ledgerflow.operators.rules import MAX_LENGTH, PARENTS, REQUIRED

# Accepted label lists of the customer dimension.
ACCEPTED_GENDERS = ["Male", "Female", "Other"]
ACCEPTED_STATUSES = ["Active", "Inactive", "Churned", "Suspended"]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: table_name, column_name, null_rows, passed (one scan)."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                                for c in columns]))
    return (agg.select(pairs.alias("p"))
            .select(F.lit(table).alias("table_name"), "p.column_name",
                    F.col("p.null_rows").cast("long").alias("null_rows"))
            .withColumn("passed", F.col("null_rows") == 0))


def repeated_values(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Non-NULL values held by two or more rows, for several columns in one grouping.

    Returns table_name, column_name, value (as text), occurrences.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("value")) for c in columns]))
    return (df.select(pairs.alias("p")).select("p.column_name", "p.value")
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "column_name", "value", "occurrences"))


def check_primary_keys(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more cleaned rows, per table."""
    frames = []
    for table, df in cleaned.items():
        key = KEY_COLUMNS[table]
        frames.append(df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
                      .where(F.col("occurrences") > 1)
                      .select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("key_value"),
                              "occurrences"))
    return _union(frames)


def check_required_columns(cleaned: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column, passing or not."""
    return _union([null_counts(df, table, REQUIRED[table]) for table, df in cleaned.items()])


def check_unique_values(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Repeated e-mails, category names and product names."""
    columns = {"customers": ["email"], "product_categories": ["productcategoryname"],
               "products": ["productname"]}
    return _union([repeated_values(cleaned[t], t, cols) for t, cols in columns.items()])


def accepted_values_failures(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Each value outside ``values`` with its count; NULL passes."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(column).alias("column_name"), "value", "occurrences"))


def check_accepted_values(customers: DataFrame) -> DataFrame:
    return accepted_values_failures(customers, "gender", ACCEPTED_GENDERS).unionByName(
        accepted_values_failures(customers, "status", ACCEPTED_STATUSES))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL child keys with no parent row, with the child rows holding each."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    counted = (child.where(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("missing_key")).agg(F.count(F.lit(1)).alias("child_rows")))
    return counted.join(keys, counted["missing_key"] == keys["_pk"], "left_anti")


def check_foreign_keys(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Missing parents for all five relationships.  Child keys are counted
    per key before the anti join, so a hot key costs one row."""
    frames = []
    for child, rels in PARENTS.items():
        for column, parent, parent_key in rels:
            frames.append(orphan_keys(cleaned[child], column, cleaned[parent], parent_key)
                          .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                                  F.col("missing_key").cast("long").alias("missing_key"), "child_rows"))
    return _union(frames)


def check_text_lengths(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Every cleaned row and column longer than its declared width."""
    frames = []
    for table, widths in MAX_LENGTH.items():
        df, key = cleaned[table], KEY_COLUMNS[table]
        over = F.explode(F.array(*[
            F.when(F.char_length(F.col(c)) > w,
                   F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length")))
            for c, w in widths.items()]))
        frames.append(df.select(F.col(key).cast("long").alias("row_key"), over.alias("o"))
                      .where(F.col("o").isNotNull())
                      .select(F.lit(table).alias("table_name"), "o.column_name", "row_key",
                              F.col("o.length").cast("int").alias("length")))
    return _union(frames)


def check_date_order(accounts: DataFrame) -> DataFrame:
    """Accounts closed before they opened (NULL dates pass)."""
    return accounts.where(F.col("closeddate") < F.col("opendate")).select("accountid", "opendate", "closeddate")


# ------------------------------------------------------------- test suite

def _test_rows(layer: str, table: str, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "column_name",
                       "test_name", F.col("failures").cast("long").alias("failures"))


def run_tests(layer: str, table: str, df: DataFrame, unique: list[str], not_null: list[str],
              accepted: dict[str, list[str]] | None = None,
              relationships: list[tuple[str, DataFrame, str]] | None = None) -> DataFrame:
    """Declared tests of one table, batched; one row per test with its failure count.

    Failure counts follow the usual data-test convention: NULL rows for
    not_null, repeated values for unique, distinct invalid values for
    accepted_values, orphan rows for relationships.
    """
    frames = []
    accepted = accepted or {}
    if not_null or accepted:
        # NULL counts and invalid-value counts of the table in one aggregate.
        aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"nn__{c}") for c in not_null]
        aggs += [F.count_distinct(F.when(~F.col(c).isin(v), F.col(c))).alias(f"av__{c}")
                 for c, v in accepted.items()]
        tests = [F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("test_name"),
                          F.col(f"nn__{c}").cast("long").alias("failures")) for c in not_null]
        tests += [F.struct(F.lit(c).alias("column_name"), F.lit("accepted_values").alias("test_name"),
                           F.col(f"av__{c}").cast("long").alias("failures")) for c in accepted]
        rows = df.agg(*aggs).select(F.explode(F.array(*tests)).alias("t")).select("t.*")
        frames.append(_test_rows(layer, table, rows))
    if unique:
        repeats = repeated_values(df, table, unique).groupBy("column_name").agg(
            F.count(F.lit(1)).alias("failures"))
        names = df.sparkSession.createDataFrame([(c,) for c in unique], "column_name string")
        per_col = names.join(repeats, "column_name", "left").select(
            "column_name", F.lit("unique").alias("test_name"),
            F.coalesce("failures", F.lit(0)).alias("failures"))
        frames.append(_test_rows(layer, table, per_col))
    for column, parent, parent_key in relationships or []:
        orphans = orphan_keys(df, column, parent, parent_key).agg(
            F.coalesce(F.sum("child_rows"), F.lit(0)).alias("failures"))
        frames.append(_test_rows(layer, table, orphans.select(F.lit(column).alias("column_name"),
                                                              F.lit("relationships").alias("test_name"),
                                                              "failures")))
    return _union(frames)


def with_verdict(results: DataFrame) -> DataFrame:
    return results.withColumn("passed", F.col("failures") == 0)
