"""The declared rules of the core schema, as plain data.

These are the constraints the typed core tables promise: keys present and
unique, required columns filled, text within its declared width, gender from
a fixed list, e-mail and category name unique, an account never closed
before it opened, and every reference pointing at a loaded parent.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerflow.operators.cleaning import KEY_COLUMNS

CORE_COLUMNS = {
    "product_categories": ["productcategoryid", "productcategoryname"],
    "product_subcategories": ["productsubcategoryid", "productcategoryid", "productsubcategoryname"],
    "products": ["productid", "productsubcategoryid", "productname"],
    "customers": ["customerid", "fullname", "dob", "gender", "region", "email", "status", "joindate"],
    "accounts": ["accountid", "customerid", "accounttype", "opendate", "closeddate", "status",
                 "registrationid", "balance"],
    "account_transactions": ["transactionid", "accountid", "transactiondate", "transactionamount",
                             "transactiontype", "transactionchannel", "productid", "status"],
}

_LONG, _INT, _TEXT, _DATE = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
_MONEY, _TIME = T.DecimalType(15, 2), T.TimestampType()

# Typed core tables, in column order.
CORE_SCHEMAS = {
    "product_categories": T.StructType([T.StructField("productcategoryid", _LONG),
                                        T.StructField("productcategoryname", _TEXT)]),
    "product_subcategories": T.StructType([T.StructField("productsubcategoryid", _LONG),
                                           T.StructField("productcategoryid", _LONG),
                                           T.StructField("productsubcategoryname", _TEXT)]),
    "products": T.StructType([T.StructField("productid", _LONG), T.StructField("productsubcategoryid", _LONG),
                              T.StructField("productname", _TEXT)]),
    "customers": T.StructType([T.StructField("customerid", _LONG), T.StructField("fullname", _TEXT),
                               T.StructField("dob", _DATE), T.StructField("gender", _TEXT),
                               T.StructField("region", _TEXT), T.StructField("email", _TEXT),
                               T.StructField("status", _TEXT), T.StructField("joindate", _DATE)]),
    "accounts": T.StructType([T.StructField("accountid", _LONG), T.StructField("customerid", _LONG),
                              T.StructField("accounttype", _TEXT), T.StructField("opendate", _DATE),
                              T.StructField("closeddate", _DATE), T.StructField("status", _TEXT),
                              T.StructField("registrationid", _INT), T.StructField("balance", _MONEY)]),
    "account_transactions": T.StructType([
        T.StructField("transactionid", _LONG), T.StructField("accountid", _LONG),
        T.StructField("transactiondate", _TIME), T.StructField("transactionamount", _MONEY),
        T.StructField("transactiontype", _TEXT), T.StructField("transactionchannel", _TEXT),
        T.StructField("productid", _LONG), T.StructField("status", _TEXT)]),
}

# Columns the schema allows to be NULL; every other column is required.
NULLABLE = {
    "customers": {"dob", "gender", "region"},
    "accounts": {"closeddate", "registrationid"},
}

REQUIRED = {
    table: [c for c in cols if c not in NULLABLE.get(table, set())]
    for table, cols in CORE_COLUMNS.items()
}

# Declared text widths, in characters.
MAX_LENGTH = {
    "product_categories": {"productcategoryname": 100},
    "product_subcategories": {"productsubcategoryname": 100},
    "products": {"productname": 100},
    "customers": {"fullname": 255, "gender": 20, "region": 100, "email": 255, "status": 50},
    "accounts": {"accounttype": 50, "status": 50},
    "account_transactions": {"transactiontype": 50, "transactionchannel": 50, "status": 50},
}

# Accepted values enforced at load time (NULL passes).
ACCEPTED = {
    "customers": {"gender": ["Male", "Female", "Other"]},
}

# Columns other than the key that must be unique.
UNIQUE_COLUMNS = {
    "customers": ["email"],
    "product_categories": ["productcategoryname"],
}

# (start, end): end must be NULL or not before start.
DATE_ORDER = {
    "accounts": ("opendate", "closeddate"),
}

# child table -> [(child column, parent table, parent key)]
PARENTS = {
    "product_subcategories": [("productcategoryid", "product_categories", "productcategoryid")],
    "products": [("productsubcategoryid", "product_subcategories", "productsubcategoryid")],
    "accounts": [("customerid", "customers", "customerid")],
    "account_transactions": [
        ("accountid", "accounts", "accountid"),
        ("productid", "products", "productid"),
    ],
}

__all__ = [
    "ACCEPTED", "CORE_COLUMNS", "CORE_SCHEMAS", "DATE_ORDER", "KEY_COLUMNS", "MAX_LENGTH",
    "NULLABLE", "PARENTS", "REQUIRED", "UNIQUE_COLUMNS",
]
