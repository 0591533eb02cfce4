"""Staging views and the star schema.

Staging only renames core columns to analyst-friendly names.  The marts
denormalise: ``dim_customer`` adds age and tenure at a fixed as-of date,
``dim_account`` adds the owner's name and region and an open/closed flag,
``dim_product`` flattens the product hierarchy, and ``fact_transactions``
adds the owner, the account type and calendar parts of the timestamp.

The fact is stored partitioned by ``transaction_status``; analyses filter on
``Completed`` and read only that folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.calendar import day_of_week, month_start, whole_years
from ledgerflow.operators.layout import blank_folders
from ledgerflow.session import use_utc
from ledgerflow.sources.raw import TABLES
from ledgerflow.sources.warehouse import Warehouse

AS_OF = dt.date(2025, 7, 31)

DIM_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("customer_status", T.StringType()),
    T.StructField("join_date", T.DateType()),
    T.StructField("years_as_customer", T.IntegerType()),
])

DIM_ACCOUNT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_region", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("open_date", T.DateType()),
    T.StructField("closed_date", T.DateType()),
    T.StructField("account_status", T.StringType()),
    T.StructField("registration_id", T.IntegerType()),
    T.StructField("balance", T.DecimalType(15, 2)),
    T.StructField("is_active", T.StringType()),
])

DIM_PRODUCT_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_subcategory_id", T.LongType()),
    T.StructField("product_subcategory_name", T.StringType()),
    T.StructField("product_category_id", T.LongType()),
    T.StructField("product_category_name", T.StringType()),
])

FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("transaction_year", T.IntegerType()),
    T.StructField("transaction_month", T.IntegerType()),
    T.StructField("transaction_day", T.IntegerType()),
    T.StructField("transaction_day_of_week", T.IntegerType()),
    T.StructField("transaction_month_start", T.DateType()),
    T.StructField("transaction_amount", T.DecimalType(15, 2)),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("transaction_channel", T.StringType()),
    T.StructField("transaction_status", T.StringType()),
    T.StructField("account_type", T.StringType()),
])

MART_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_account": DIM_ACCOUNT_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "fact_transactions": FACT_SCHEMA,
}
MART_KEYS = {
    "dim_customer": "customer_id",
    "dim_account": "account_id",
    "dim_product": "product_id",
    "fact_transactions": "transaction_id",
}
# Marts stored in one folder per value of these columns.
MART_PARTITIONS = {"fact_transactions": ["transaction_status"]}


def _columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


# ---------------------------------------------------------------- staging

def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        F.col("customerid").alias("customer_id"), F.col("fullname").alias("full_name"),
        F.col("dob").alias("date_of_birth"), "gender", "region", "email",
        F.col("status").alias("customer_status"), F.col("joindate").alias("join_date"))


def stg_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        F.col("accountid").alias("account_id"), F.col("customerid").alias("customer_id"),
        F.col("accounttype").alias("account_type"), F.col("opendate").alias("open_date"),
        F.col("closeddate").alias("closed_date"), F.col("status").alias("account_status"),
        F.col("registrationid").alias("registration_id"), "balance")


def stg_transactions(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        F.col("transactionid").alias("transaction_id"), F.col("accountid").alias("account_id"),
        F.col("productid").alias("product_id"), F.col("transactiondate").alias("transaction_date"),
        F.col("transactionamount").alias("transaction_amount"),
        F.col("transactiontype").alias("transaction_type"),
        F.col("transactionchannel").alias("transaction_channel"),
        F.col("status").alias("transaction_status"))


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("productid").alias("product_id"),
        F.col("productsubcategoryid").alias("product_subcategory_id"),
        F.col("productname").alias("product_name"))


def stg_product_subcategories(subcategories: DataFrame) -> DataFrame:
    return subcategories.select(
        F.col("productsubcategoryid").alias("product_subcategory_id"),
        F.col("productcategoryid").alias("product_category_id"),
        F.col("productsubcategoryname").alias("product_subcategory_name"))


def stg_product_categories(categories: DataFrame) -> DataFrame:
    return categories.select(
        F.col("productcategoryid").alias("product_category_id"),
        F.col("productcategoryname").alias("product_category_name"))


def register_staging_views(core: dict[str, DataFrame]) -> list[str]:
    """Publish the six staging models as session temporary views."""
    views = {
        "stg_customers": stg_customers(core["customers"]),
        "stg_accounts": stg_accounts(core["accounts"]),
        "stg_transactions": stg_transactions(core["account_transactions"]),
        "stg_products": stg_products(core["products"]),
        "stg_product_subcategories": stg_product_subcategories(core["product_subcategories"]),
        "stg_product_categories": stg_product_categories(core["product_categories"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


# ------------------------------------------------------------------ marts

def dim_customer(customers: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers with age and whole years as customer at ``as_of``."""
    s = stg_customers(customers)
    return s.select(
        "customer_id", "full_name", "date_of_birth",
        whole_years("date_of_birth", as_of).alias("age"),
        "gender", "region", "email", "customer_status", "join_date",
        whole_years("join_date", as_of).alias("years_as_customer"))


def open_closed_flag(closed_date) -> F.Column:
    """The text Closed when a closing date exists, else Open."""
    return F.when(F.col(closed_date).isNotNull(), F.lit("Closed")).otherwise(F.lit("Open"))


def dim_account(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Accounts with the owner's name and region; orphans keep NULL owner fields.

    Both sides grow with the bank, so this is a shuffle join on customer_id.
    """
    a = stg_accounts(accounts)
    c = stg_customers(customers).select(
        "customer_id", F.col("full_name").alias("customer_name"),
        F.col("region").alias("customer_region"))
    return a.join(c, "customer_id", "left").select(
        "account_id", "customer_id", "customer_name", "customer_region", "account_type",
        "open_date", "closed_date", "account_status", "registration_id", "balance",
        open_closed_flag("closed_date").alias("is_active"))


def dim_product(products: DataFrame, subcategories: DataFrame, categories: DataFrame) -> DataFrame:
    """One wide row per product; hierarchy ids come from the parent row found.

    The hierarchy tables are small, so the planner broadcasts them.
    """
    p = stg_products(products).withColumnRenamed("product_subcategory_id", "p_sub")
    s = stg_product_subcategories(subcategories).withColumnRenamed("product_category_id", "s_cat")
    c = stg_product_categories(categories)
    ps = p.join(s, p["p_sub"] == s["product_subcategory_id"], "left")
    psc = ps.join(c, ps["s_cat"] == c["product_category_id"], "left")
    return psc.select("product_id", "product_name", "product_subcategory_id",
                      "product_subcategory_name", "product_category_id", "product_category_name")


def fact_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per transaction, every status, with owner, account type and date parts.

    The join to accounts is a shuffle join on account_id; adaptive execution
    splits the partition of a hot account (the bank's settlement account
    carries a tenth of all rows) into several tasks.
    """
    t = stg_transactions(transactions)
    a = stg_accounts(accounts).select("account_id", "customer_id", "account_type")
    ts = F.col("transaction_date")
    return t.join(a, "account_id", "left").select(
        "transaction_id", "account_id", "customer_id", "product_id", "transaction_date",
        F.year(ts).alias("transaction_year"), F.month(ts).alias("transaction_month"),
        F.dayofmonth(ts).alias("transaction_day"),
        day_of_week(ts).alias("transaction_day_of_week"),
        month_start(ts).alias("transaction_month_start"),
        "transaction_amount", "transaction_type", "transaction_channel",
        "transaction_status", "account_type")


# ------------------------------------------------------------------ build

def build_mart_frames(core: dict[str, DataFrame], as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    return {
        "dim_customer": dim_customer(core["customers"], as_of),
        "dim_account": dim_account(core["accounts"], core["customers"]),
        "dim_product": dim_product(core["products"], core["product_subcategories"],
                                   core["product_categories"]),
        "fact_transactions": fact_transactions(core["account_transactions"], core["accounts"]),
    }


def write_mart(df: DataFrame, path: str, mart: str) -> None:
    """Write a mart in full, replacing its previous version.

    Partitioned marts are not repartitioned by their partition column (that
    would send all rows of one status to one task); each write task sorts
    its own rows by the partition column and writes one file per value.
    """
    writer = df.select(*_columns(MART_SCHEMAS[mart])).write.mode("overwrite")
    parts = MART_PARTITIONS.get(mart)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def read_mart(wh: Warehouse, mart: str) -> DataFrame:
    """Read a built mart with its declared schema and column order."""
    schema = MART_SCHEMAS[mart]
    return blank_folders(wh.read_mart(mart, schema), *MART_PARTITIONS.get(mart, [])).select(*_columns(schema))


def build_marts(spark: SparkSession, warehouse_root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Build the four marts from the core tables and report their sizes.

    Returns one row per mart: mart_name, row_count, key_count.
    """
    use_utc(spark)
    wh = Warehouse(spark, warehouse_root)
    core = {t: wh.read_core(t) for t in TABLES}
    for mart, df in build_mart_frames(core, as_of).items():
        write_mart(df, wh.mart_path(mart), mart)
    return mart_sizes(wh)


def mart_sizes(wh: Warehouse) -> DataFrame:
    frames = []
    for mart, key in MART_KEYS.items():
        df = read_mart(wh, mart)
        frames.append(df.agg(F.lit(mart).alias("mart_name"),
                             F.count(F.lit(1)).alias("row_count"),
                             F.count_distinct(key).alias("key_count")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
