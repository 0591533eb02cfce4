"""Cleaners: raw export rows to typed rows.

Each cleaner drops rows that are equal in every raw value (before any
trimming, so two versions of one key that differ only in padding both
survive), drops rows without a key, then types and strips the columns.  No
cleaner picks a winner among versions of a key; the load rules decide.
The ``typed_`` functions type and strip alone; their ``keep`` names extra
columns that are passed through as they are.

The whole-row distinct is a hash aggregate: copies of one row collapse in
each task before the shuffle, so even a row repeated a huge number of times
costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parse import (
    amount_or_zero,
    whole_number,
    parse_day_first_date,
    parse_event_timestamp,
    product_id_or_zero,
    required_key,
)
from ledgerflow.functions.text import normalize_email, strip_text

KEY_COLUMNS = {
    "product_categories": "productcategoryid",
    "product_subcategories": "productsubcategoryid",
    "products": "productid",
    "customers": "customerid",
    "accounts": "accountid",
    "account_transactions": "transactionid",
}

# Columns that take part in "equal in every raw value".  Arrival time is not
# part of a transaction, so replays of one row count as repeats.
DEDUP_COLUMNS = {
    "product_categories": ["productcategoryid", "productcategoryname"],
    "product_subcategories": ["productsubcategoryid", "productcategoryid", "productsubcategoryname"],
    "products": ["productid", "productsubcategoryid", "productname"],
    "customers": ["customerid", "fullname", "dob", "gender", "region", "email", "status", "joindate"],
    "accounts": ["accountid", "customerid", "accounttype", "opendate", "closeddate", "status",
                 "registrationid", "balance"],
    "account_transactions": ["transactionid", "accountid", "transactiondate", "transactionamount",
                             "transactiontype", "transactionchannel", "productid", "status"],
}


def distinct_raw_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows equal in every raw value count once."""
    return df.select(*DEDUP_COLUMNS[table]).dropDuplicates()


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.dropna(how="any", subset=cols)


def typed_product_categories(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        whole_number("productcategoryid").alias("productcategoryid"),
        strip_text("productcategoryname").alias("productcategoryname"),
        *keep,
    )


def typed_product_subcategories(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        whole_number("productsubcategoryid").alias("productsubcategoryid"),
        whole_number("productcategoryid").alias("productcategoryid"),
        strip_text("productsubcategoryname").alias("productsubcategoryname"),
        *keep,
    )


def typed_products(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        whole_number("productid").alias("productid"),
        required_key("productsubcategoryid", "products.productsubcategoryid").alias("productsubcategoryid"),
        strip_text("productname").alias("productname"),
        *keep,
    )


def typed_customers(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        whole_number("customerid").alias("customerid"),
        strip_text("fullname").alias("fullname"),
        parse_day_first_date("dob").alias("dob"),
        strip_text("gender").alias("gender"),
        strip_text("region").alias("region"),
        normalize_email("email").alias("email"),
        strip_text("status").alias("status"),
        parse_day_first_date("joindate").alias("joindate"),
        *keep,
    )


def swap_inverted_dates(start: Column, end: Column) -> tuple[Column, Column]:
    """Exchange two dates when both exist and ``end`` is before ``start``.

    ``least``/``greatest`` would skip NULLs, so the swap is spelled out.
    """
    inverted = start.isNotNull() & end.isNotNull() & (end < start)
    return F.when(inverted, end).otherwise(start), F.when(inverted, start).otherwise(end)


def typed_accounts(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    opened = parse_day_first_date("opendate")
    closed = parse_day_first_date("closeddate")
    typed = df.select(
        whole_number("accountid").alias("accountid"),
        required_key("customerid", "accounts.customerid").alias("customerid"),
        strip_text("accounttype").alias("accounttype"),
        opened.alias("opendate"),
        closed.alias("closeddate"),
        strip_text("status").alias("status"),
        whole_number("registrationid").cast("int").alias("registrationid"),
        amount_or_zero("balance", "accounts.balance").alias("balance"),
        *keep,
    )
    first, second = swap_inverted_dates(F.col("opendate"), F.col("closeddate"))
    return typed.withColumns({"opendate": first, "closeddate": second})


def typed_transactions(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        whole_number("transactionid").alias("transactionid"),
        required_key("accountid", "account_transactions.accountid").alias("accountid"),
        parse_event_timestamp("transactiondate").alias("transactiondate"),
        amount_or_zero("transactionamount", "account_transactions.transactionamount").alias("transactionamount"),
        strip_text("transactiontype").alias("transactiontype"),
        strip_text("transactionchannel").alias("transactionchannel"),
        product_id_or_zero("productid").alias("productid"),
        strip_text("status").alias("status"),
        *keep,
    )


TYPERS = {
    "product_categories": typed_product_categories,
    "product_subcategories": typed_product_subcategories,
    "products": typed_products,
    "customers": typed_customers,
    "accounts": typed_accounts,
    "account_transactions": typed_transactions,
}

# Rows missing any of these ids are dropped silently.
DROP_IF_NULL = {
    "product_categories": ["productcategoryid"],
    "product_subcategories": ["productsubcategoryid", "productcategoryid"],
    "products": ["productid"],
    "customers": ["customerid"],
    "accounts": ["accountid"],
    "account_transactions": ["transactionid"],
}


def clean(df: DataFrame, table: str) -> DataFrame:
    """Clean one raw table: whole-row distinct, drop keyless rows, type and strip."""
    rows = drop_null_keys(distinct_raw_rows(df, table), DROP_IF_NULL[table])
    return TYPERS[table](rows)


def clean_product_categories(df: DataFrame) -> DataFrame:
    return clean(df, "product_categories")


def clean_product_subcategories(df: DataFrame) -> DataFrame:
    return clean(df, "product_subcategories")


def clean_products(df: DataFrame) -> DataFrame:
    return clean(df, "products")


def clean_customers(df: DataFrame) -> DataFrame:
    return clean(df, "customers")


def clean_accounts(df: DataFrame) -> DataFrame:
    return clean(df, "accounts")


def clean_transactions(df: DataFrame) -> DataFrame:
    return clean(df, "account_transactions")
