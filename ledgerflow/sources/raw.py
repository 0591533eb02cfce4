"""The raw landing tables of the bank, as their exports arrive.

Values the cleaners parse (dates, amounts, product references, labels) are
text; ids are 64-bit integers except ``registrationid``.  Nothing is cleaned
or deduplicated at this stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import limit_tasks

# The six tables of the core schema in load order: every parent table comes before its children.
TABLES = (
    "product_categories",
    "product_subcategories",
    "products",
    "customers",
    "accounts",
    "account_transactions",
)
# All but the transactions, which no other table refers to.
PARENT_TABLES = TABLES[:-1]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "product_categories": T.StructType([
        T.StructField("productcategoryid", T.LongType()),
        T.StructField("productcategoryname", T.StringType()),
    ]),
    "product_subcategories": T.StructType([
        T.StructField("productsubcategoryid", T.LongType()),
        T.StructField("productcategoryid", T.LongType()),
        T.StructField("productsubcategoryname", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("productid", T.LongType()),
        T.StructField("productsubcategoryid", T.LongType()),
        T.StructField("productname", T.StringType()),
    ]),
    "customers": T.StructType([
        T.StructField("customerid", T.LongType()),
        T.StructField("fullname", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("joindate", T.StringType()),
    ]),
    "accounts": T.StructType([
        T.StructField("accountid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("accounttype", T.StringType()),
        T.StructField("opendate", T.StringType()),
        T.StructField("closeddate", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("registrationid", T.IntegerType()),
        T.StructField("balance", T.StringType()),
    ]),
    "account_transactions": T.StructType([
        T.StructField("transactionid", T.LongType()),
        T.StructField("accountid", T.LongType()),
        T.StructField("transactiondate", T.StringType()),
        T.StructField("transactionamount", T.StringType()),
        T.StructField("transactiontype", T.StringType()),
        T.StructField("transactionchannel", T.StringType()),
        T.StructField("productid", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "account_balance_history": T.StructType([
        T.StructField("accountid", T.LongType()),
        T.StructField("balancedate", T.StringType()),
        T.StructField("balance", T.StringType()),
    ]),
}


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read one raw table; columns are selected in their declared order."""
    limit_tasks(spark)
    names = [f.name for f in RAW_SCHEMAS[table].fields]
    return spark.read.parquet(raw_path(raw_dir, table)).select(*names)


def file_state(spark: SparkSession, raw_dir: str) -> tuple:
    """A fingerprint of the raw files' names, sizes and times; their content is not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [raw_path(raw_dir, t) for t in TABLES])
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def read_all_raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, raw_dir, t) for t in TABLES}
