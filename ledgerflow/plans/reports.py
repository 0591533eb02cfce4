"""Operational reports: the declared test suite, load reconciliation, the
quarantine summary, parsing fallbacks and the raw feed's arrival pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parse import is_number, parse_day_first_date, parse_event_timestamp
from ledgerflow.functions.calendar import month_start
from ledgerflow.operators.cleaning import DEDUP_COLUMNS, DROP_IF_NULL, distinct_raw_rows
from ledgerflow.operators.quality import (
    ACCEPTED_GENDERS,
    ACCEPTED_STATUSES,
    run_tests,
    with_verdict,
)
from ledgerflow.plans import marts as m
from ledgerflow.sources.raw import TABLES


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_suite(core: dict[str, DataFrame], mart_frames: dict[str, DataFrame]) -> DataFrame:
    """The 95 declared tests over loaded sources, staging views and marts.

    One row per test: layer, table_name, column_name, test_name, failures, passed.
    """
    c = core
    stg = {
        "stg_customers": m.stg_customers(c["customers"]),
        "stg_accounts": m.stg_accounts(c["accounts"]),
        "stg_transactions": m.stg_transactions(c["account_transactions"]),
        "stg_products": m.stg_products(c["products"]),
        "stg_product_subcategories": m.stg_product_subcategories(c["product_subcategories"]),
        "stg_product_categories": m.stg_product_categories(c["product_categories"]),
    }
    d = mart_frames
    tests = [
        run_tests("source", "customers", c["customers"], ["customerid", "email"],
                  ["customerid", "email", "fullname", "status", "joindate"]),
        run_tests("source", "accounts", c["accounts"], ["accountid"],
                  ["accountid", "customerid", "accounttype", "opendate", "status", "balance"],
                  relationships=[("customerid", c["customers"], "customerid")]),
        run_tests("source", "account_transactions", c["account_transactions"], ["transactionid"],
                  ["transactionid", "accountid", "productid", "transactiondate", "transactionamount",
                   "transactiontype", "status"],
                  relationships=[("accountid", c["accounts"], "accountid"),
                                 ("productid", c["products"], "productid")]),
        run_tests("source", "products", c["products"], ["productid", "productname"],
                  ["productid", "productname", "productsubcategoryid"],
                  relationships=[("productsubcategoryid", c["product_subcategories"], "productsubcategoryid")]),
        run_tests("source", "product_subcategories", c["product_subcategories"], ["productsubcategoryid"],
                  ["productsubcategoryid", "productcategoryid", "productsubcategoryname"],
                  relationships=[("productcategoryid", c["product_categories"], "productcategoryid")]),
        run_tests("source", "product_categories", c["product_categories"],
                  ["productcategoryid", "productcategoryname"], ["productcategoryid", "productcategoryname"]),
        run_tests("staging", "stg_customers", stg["stg_customers"], ["customer_id", "email"],
                  ["customer_id", "email", "full_name"]),
        run_tests("staging", "stg_accounts", stg["stg_accounts"], ["account_id"], ["account_id", "customer_id"]),
        run_tests("staging", "stg_transactions", stg["stg_transactions"], ["transaction_id"],
                  ["transaction_id", "account_id", "transaction_amount"]),
        run_tests("staging", "stg_products", stg["stg_products"], ["product_id"], ["product_id"]),
        run_tests("staging", "stg_product_subcategories", stg["stg_product_subcategories"],
                  ["product_subcategory_id"], ["product_subcategory_id"]),
        run_tests("staging", "stg_product_categories", stg["stg_product_categories"],
                  ["product_category_id"], ["product_category_id"]),
        run_tests("mart", "dim_customer", d["dim_customer"], ["customer_id", "email"],
                  ["customer_id", "email", "full_name", "customer_status", "join_date"],
                  accepted={"customer_status": ACCEPTED_STATUSES, "gender": ACCEPTED_GENDERS}),
        run_tests("mart", "dim_account", d["dim_account"], ["account_id"],
                  ["account_id", "customer_id", "account_type", "account_status", "open_date", "balance"],
                  relationships=[("customer_id", d["dim_customer"], "customer_id")]),
        run_tests("mart", "dim_product", d["dim_product"], ["product_id"],
                  ["product_id", "product_name", "product_subcategory_id", "product_subcategory_name",
                   "product_category_id", "product_category_name"]),
        run_tests("mart", "fact_transactions", d["fact_transactions"], ["transaction_id"],
                  ["transaction_id", "account_id", "customer_id", "product_id", "transaction_date",
                   "transaction_amount", "transaction_type", "transaction_status", "transaction_channel"],
                  relationships=[("account_id", d["dim_account"], "account_id"),
                                 ("customer_id", d["dim_customer"], "customer_id"),
                                 ("product_id", d["dim_product"], "product_id")]),
    ]
    return with_verdict(_union(tests))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rows and distinct keys lost per table, rule and column."""
    return (quarantine.groupBy("table_name", "rule", "column_name")
            .agg(F.count(F.lit(1)).alias("quarantined_rows"),
                 F.count_distinct("row_key").alias("distinct_keys")))


def load_reconciliation(raw: dict[str, DataFrame], core: dict[str, DataFrame]) -> DataFrame:
    """Raw rows against loaded rows, per table.

    raw_rows = exact_repeat_rows + null_key_rows + cleaned_rows and
    cleaned_rows = loaded_rows + quarantined_rows.  ``null_key_rows`` counts
    the distinct raw rows cleaning drops for a missing id (for subcategories
    either id), so the second law holds.
    """
    frames = []
    for table in TABLES:
        keyless = F.lit(False)
        for c in DROP_IF_NULL[table]:
            keyless = keyless | F.col(c).isNull()
        # One grouping gives raw rows (sum of multiplicities) and distinct rows.
        per_row = raw[table].groupBy(*DEDUP_COLUMNS[table]).agg(F.count(F.lit(1)).alias("mult"))
        counts = per_row.agg(F.coalesce(F.sum("mult"), F.lit(0)).cast("long").alias("raw_rows"),
                             F.count(F.lit(1)).alias("distinct_rows"),
                             F.count(F.when(keyless, 1)).alias("null_key_rows")) \
            .withColumn("table_name", F.lit(table))
        loaded = core[table].agg(F.count(F.lit(1)).alias("loaded_rows")).withColumn("table_name", F.lit(table))
        row = counts.join(loaded, "table_name")
        frames.append(row.select(
            "table_name", "raw_rows",
            (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeat_rows"),
            "null_key_rows",
            (F.col("distinct_rows") - F.col("null_key_rows")).alias("cleaned_rows"),
            "loaded_rows",
            (F.col("distinct_rows") - F.col("null_key_rows") - F.col("loaded_rows")).alias("quarantined_rows")))
    return _union(frames)


def cleaning_fallback_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per parsed column: values missing already, and values unreadable and replaced."""
    specs = {
        "customers": {"dob": "date", "joindate": "date"},
        "accounts": {"opendate": "date", "closeddate": "date", "balance": "number"},
        "account_transactions": {"transactiondate": "timestamp", "transactionamount": "number",
                                 "productid": "number"},
    }
    frames = []
    for table, cols in specs.items():
        kept = distinct_raw_rows(raw[table], table).dropna(subset=DROP_IF_NULL[table])
        aggs = []
        for c, kind in cols.items():
            if kind == "date":
                unreadable = parse_day_first_date(c).isNull()
            elif kind == "timestamp":
                unreadable = parse_event_timestamp(c).isNull()
            else:
                unreadable = ~is_number(c)
            aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
                     F.count(F.when(F.col(c).isNotNull() & unreadable, 1)).alias(f"{c}__fallback")]
        agg = kept.agg(*aggs)
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(f"{c}__null").alias("null_input_rows"),
                                             F.col(f"{c}__fallback").alias("fallback_rows")) for c in cols]))
        frames.append(agg.select(pairs.alias("p")).select(
            F.lit(table).alias("table_name"), "p.column_name",
            F.col("p.null_input_rows").cast("long").alias("null_input_rows"),
            F.col("p.fallback_rows").cast("long").alias("fallback_rows")))
    return _union(frames)


def late_arrival_report(raw_transactions: DataFrame) -> DataFrame:
    """Arrival delay of every delivered row, per month of event time."""
    event = parse_event_timestamp("transactiondate")
    delay_us = F.unix_micros("received_at") - F.unix_micros(event)
    rows = raw_transactions.select(month_start(event).alias("event_month"), delay_us.alias("delay_us"))
    day_us = 86_400 * 1_000_000
    hour_us = 3_600 * 1_000_000
    return (rows.groupBy("event_month")
            .agg(F.count(F.lit(1)).alias("delivered_rows"),
                 F.count(F.when(F.col("delay_us") > day_us, 1)).alias("late_1d_rows"),
                 F.count(F.when(F.col("delay_us") > 30 * day_us, 1)).alias("late_30d_rows"),
                 F.max("delay_us").alias("_max_us"))
            .select("event_month", "delivered_rows", "late_1d_rows", "late_30d_rows",
                    F.expr(f"_max_us div {hour_us}").cast("long").alias("max_delay_hours")))


def duplicate_delivery_report(raw_transactions: DataFrame) -> DataFrame:
    """Per arrival day: delivered, distinct, keyless, first-seen and seen-before rows.

    Rows are first collapsed to distinct rows per arrival day (with their
    multiplicity); each key's first arrival day comes from one grouping by
    key, joined back once.
    """
    cols = DEDUP_COLUMNS["account_transactions"] + ["received_at"]
    day = F.to_date("received_at").alias("arrival_date")
    per_day = (raw_transactions.groupBy(day, *cols).agg(F.count(F.lit(1)).alias("mult")))
    firsts = (raw_transactions.where(F.col("transactionid").isNotNull())
              .groupBy("transactionid").agg(F.min(F.to_date("received_at")).alias("first_day")))
    joined = per_day.join(firsts, "transactionid", "left")
    key = F.col("transactionid")
    return (joined.groupBy("arrival_date")
            .agg(F.sum("mult").cast("long").alias("delivered_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.coalesce(F.sum(F.when(key.isNull(), F.col("mult"))), F.lit(0)).cast("long").alias("null_key_rows"),
                 F.count_distinct(F.when(F.col("arrival_date") == F.col("first_day"), key)).alias("first_seen_keys"),
                 F.coalesce(F.sum(F.when(key.isNotNull() & (F.col("arrival_date") > F.col("first_day")),
                                         F.col("mult"))), F.lit(0)).cast("long").alias("seen_before_rows")))
