"""Runnable jobs: each takes a session and the folder of raw tables.

Jobs that report on the star schema share one warehouse per session: the
first such job ingests the raw tables (quarantine policy) and builds the
marts into a fresh folder under the session's shared root; later jobs read
those Parquet tables.  Jobs whose output *is* a load (ingest, mart build,
cascade, layout) always run into a fresh folder of their own.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import cleaning, households, quality, scoring, sketches
from ledgerflow.plans import analyses, balances, loads, refresh, reports
from ledgerflow.plans.ingest import ingest, load_summary
from ledgerflow.plans import marts as mart_plans
from ledgerflow.plans.marts import AS_OF, MART_SCHEMAS, read_mart
from ledgerflow.session import new_run_dir, shared_root, store, use_utc
from ledgerflow.sources.raw import PARENT_TABLES, TABLES, file_state, read_all_raw, read_raw
from ledgerflow.sources.warehouse import Warehouse

#: Root of each shared warehouse, and whether it has transactions and marts yet.
_SHARED: dict[tuple, tuple[str, bool]] = {}
_SHARED_LOCK = threading.Lock()


def _shared(spark: SparkSession, raw_dir: str, whole: bool) -> Warehouse:
    use_utc(spark)
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), file_state(spark, raw_dir))
    with _SHARED_LOCK:
        root, complete = _SHARED.pop(key, (None, False))  # a load that fails is not continued
        if root is None:
            root = new_run_dir(spark, "warehouse")
            ingest(spark, raw_dir, root, policy="quarantine", tables=PARENT_TABLES, fresh=True)
        if whole and not complete:
            ingest(spark, raw_dir, root, policy="quarantine", tables=TABLES[len(PARENT_TABLES):], fresh=True,
                   loaded=PARENT_TABLES)
            mart_plans.build_marts(spark, root, AS_OF)
        _SHARED[key] = root, whole or complete
    return Warehouse(spark, root)


def shared_warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The session's warehouse built from ``raw_dir``: on first use, and again when its files change."""
    return _shared(spark, raw_dir, whole=True)


def shared_parents(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The shared warehouse for jobs that read core customers, accounts or products only.

    Transactions, by far the largest table, and the marts are loaded once another job needs them.
    """
    return _shared(spark, raw_dir, whole=False)


def _marts(spark: SparkSession, raw_dir: str, *names: str) -> list[DataFrame]:
    wh = shared_warehouse(spark, raw_dir)
    return [read_mart(wh, n) for n in names]


# ---------------------------------------------------------------- cleaning

def _cleaned(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    use_utc(spark)
    return cleaning.clean(read_raw(spark, raw_dir, table), table)


def clean_product_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _cleaned(spark, raw_dir, "product_categories")


def clean_product_subcategories(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _cleaned(spark, raw_dir, "product_subcategories")


def clean_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _cleaned(spark, raw_dir, "products")


def clean_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _cleaned(spark, raw_dir, "customers")


def clean_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _cleaned(spark, raw_dir, "accounts")


def clean_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _cleaned(spark, raw_dir, "account_transactions")


# ------------------------------------------------------------------ ingest

def ingest_with_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load all six tables row by row into a fresh warehouse; return the quarantine."""
    root = new_run_dir(spark, "ingest")
    ingest(spark, raw_dir, root, policy="quarantine", fresh=True)
    return Warehouse(spark, root).read_quarantine().select("table_name", "row_key", "rule", "column_name")


def ingest_all_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load all six tables batch by batch into a fresh warehouse; return per-table counts."""
    root = new_run_dir(spark, "ingest-batch")
    return load_summary(spark, ingest(spark, raw_dir, root, policy="batch", fresh=True))


# ------------------------------------------------------------------- marts

def _mart(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return _marts(spark, raw_dir, name)[0]


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _mart(spark, raw_dir, "dim_customer")


def dim_account(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _mart(spark, raw_dir, "dim_account")


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _mart(spark, raw_dir, "dim_product")


def fact_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _mart(spark, raw_dir, "fact_transactions")


def build_marts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest into a fresh warehouse, build the marts twice (the second
    build replaces the first) and report the marts' sizes."""
    root = new_run_dir(spark, "marts")
    ingest(spark, raw_dir, root, policy="quarantine", fresh=True)
    mart_plans.build_marts(spark, root, AS_OF)
    return mart_plans.build_marts(spark, root, AS_OF)


def preview_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.preview(dim_customer(spark, raw_dir), 5)


# --------------------------------------------------------------- analyses

def monthly_regional_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact, cust = _marts(spark, raw_dir, "fact_transactions", "dim_customer")
    return analyses.monthly_regional_revenue(fact, cust)


def top_customers_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact, cust, prod = _marts(spark, raw_dir, "fact_transactions", "dim_customer", "dim_product")
    return analyses.top_customers_by_category(fact, cust, prod, k=10)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact, cust = _marts(spark, raw_dir, "fact_transactions", "dim_customer")
    return analyses.cohort_retention(fact, cust)


def revenue_by_channel_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.revenue_by_channel_month(_mart(spark, raw_dir, "fact_transactions"))


def category_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact, prod = _marts(spark, raw_dir, "fact_transactions", "dim_product")
    return analyses.category_monthly_revenue(fact, prod)


def top_products_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact, prod = _marts(spark, raw_dir, "fact_transactions", "dim_product")
    return analyses.top_products_by_category(fact, prod, k=10)


def yearly_regional_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact, cust = _marts(spark, raw_dir, "fact_transactions", "dim_customer")
    return analyses.yearly_regional_growth(fact, cust)


def transaction_type_mix_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.transaction_type_mix_by_month(_mart(spark, raw_dir, "fact_transactions"))


def weekday_activity_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.weekday_activity_profile(_mart(spark, raw_dir, "fact_transactions"))


def daily_status_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.daily_status_totals(_mart(spark, raw_dir, "fact_transactions"))


def failed_rate_by_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.failed_rate_by_channel(_mart(spark, raw_dir, "fact_transactions"))


def product_outcome_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact, prod = _marts(spark, raw_dir, "fact_transactions", "dim_product")
    return analyses.product_outcome_rates(fact, prod)


def monthly_active_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.monthly_active_accounts(_mart(spark, raw_dir, "fact_transactions"))


def account_monthly_net_flow(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.account_monthly_net_flow(_mart(spark, raw_dir, "fact_transactions"))


def account_balance_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.account_balance_by_region(_mart(spark, raw_dir, "dim_account"))


def closed_account_tenure(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.closed_account_tenure(_mart(spark, raw_dir, "dim_account"))


def dormant_accounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    acct, fact = _marts(spark, raw_dir, "dim_account", "fact_transactions")
    return analyses.dormant_accounts(acct, fact)


def customer_lifetime_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    cust, acct, fact = _marts(spark, raw_dir, "dim_customer", "dim_account", "fact_transactions")
    return analyses.customer_lifetime_summary(cust, acct, fact)


def first_transaction_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    cust, fact = _marts(spark, raw_dir, "dim_customer", "fact_transactions")
    return analyses.first_transaction_delay(cust, fact)


def rolling_30_day_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.rolling_30_day_spend(_mart(spark, raw_dir, "fact_transactions"))


def age_band_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    cust, fact = _marts(spark, raw_dir, "dim_customer", "fact_transactions")
    return analyses.age_band_spend(cust, fact)


def customer_status_mix_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.customer_status_mix_by_region(_mart(spark, raw_dir, "dim_customer"))


def new_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.new_customers_by_month(_mart(spark, raw_dir, "dim_customer"))


def customer_balance_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    acct, cust = _marts(spark, raw_dir, "dim_account", "dim_customer")
    return analyses.customer_balance_summary(acct, cust)


def region_channel_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact, cust = _marts(spark, raw_dir, "fact_transactions", "dim_customer")
    return analyses.region_channel_revenue(fact, cust)



def product_affinity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.product_affinity(_mart(spark, raw_dir, "fact_transactions"))


# --------------------------------------------------------- reported balances

def ingest_balance_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the reported balances into a fresh warehouse; return its core balance history."""
    accounts = shared_parents(spark, raw_dir).read_core("accounts")
    target = Warehouse(spark, new_run_dir(spark, "balances"))
    return balances.ingest_reports(target, read_raw(spark, raw_dir, balances.TABLE), accounts)


def monthly_balance_by_account_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    return balances.monthly_balance_by_account_type(ingest_balance_history(spark, raw_dir),
                                                    _mart(spark, raw_dir, "dim_account"))


def balance_ledger_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact = analyses.completed(_mart(spark, raw_dir, "fact_transactions"))
    return balances.ledger_differences(ingest_balance_history(spark, raw_dir), fact)


# ---------------------------------------------------------- quality checks

def _all_cleaned(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {t: _cleaned(spark, raw_dir, t) for t in TABLES}


def check_primary_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_primary_keys(_all_cleaned(spark, raw_dir))


def check_required_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_required_columns(_all_cleaned(spark, raw_dir))


def check_unique_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_unique_values(_all_cleaned(spark, raw_dir))


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_accepted_values(_cleaned(spark, raw_dir, "customers"))


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_all_cleaned(spark, raw_dir))


def check_text_lengths(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_text_lengths(_all_cleaned(spark, raw_dir))


def check_account_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.check_date_order(shared_parents(spark, raw_dir).read_core("accounts"))


def _core(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    wh = shared_warehouse(spark, raw_dir)
    return {t: wh.read_core(t) for t in TABLES}


def run_test_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, raw_dir)
    mart_frames = {name: read_mart(wh, name) for name in MART_SCHEMAS}
    return reports.test_suite(_core(spark, raw_dir), mart_frames)


def quarantine_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.quarantine_summary(shared_warehouse(spark, raw_dir).read_quarantine())


def load_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.load_reconciliation(read_all_raw(spark, raw_dir), _core(spark, raw_dir))


def cleaning_fallback_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.cleaning_fallback_report(read_all_raw(spark, raw_dir))


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.late_arrival_report(read_raw(spark, raw_dir, "account_transactions"))


def duplicate_delivery_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    use_utc(spark)
    return reports.duplicate_delivery_report(read_raw(spark, raw_dir, "account_transactions"))


# ------------------------------------------------------------ load variants

def ingest_restart(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stop an ingest after the three product tables, then restart it."""
    use_utc(spark)
    return loads.interrupted_then_restarted(spark, raw_dir, new_run_dir(spark, "restart"))


def incremental_transaction_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load raw transactions in daily arrival batches on top of the shared
    warehouse's accounts and products, into a fresh target."""
    wh = shared_parents(spark, raw_dir)
    return loads.load_daily_batches(spark, read_raw(spark, raw_dir, "account_transactions"),
                                    wh.read_core("accounts"), wh.read_core("products"),
                                    new_run_dir(spark, "incremental"))


def incremental_fact_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the fact from the batches up to the as-of date, then add all later batches."""
    loaded = incremental_transaction_load(spark, raw_dir)
    accounts = shared_parents(spark, raw_dir).read_core("accounts")
    path = new_run_dir(spark, "fact-refresh") + "/fact_transactions"
    refresh.refresh_fact(spark, path, loaded.where(F.col("batch_date") <= F.lit(AS_OF)), accounts)
    return refresh.refresh_fact(spark, path, loaded.where(F.col("batch_date") > F.lit(AS_OF)), accounts)


def cascade_delete_churned_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, raw_dir)
    return loads.cascade_report(spark, wh.root, new_run_dir(spark, "cascade-churned"), "customers",
                                F.col("status") == "Churned",
                                ["customers", "accounts", "account_transactions"])


def cascade_delete_category(spark: SparkSession, raw_dir: str, category_id: int = 3) -> DataFrame:
    wh = shared_warehouse(spark, raw_dir)
    return loads.cascade_report(spark, wh.root, new_run_dir(spark, "cascade-category"), "product_categories",
                                F.col("productcategoryid") == category_id,
                                ["product_categories", "product_subcategories", "products",
                                 "account_transactions"])


def layout_transactions_by_status_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact = fact_transactions(spark, raw_dir)
    return loads.layout_fact_by_status_month(spark, fact, new_run_dir(spark, "layout") + "/fact_by_status_month")


def bucket_by_join_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, raw_dir)
    root = new_run_dir(spark, "bucketed")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return loads.bucket_accounts_and_transactions(spark, wh.root, root, buckets, root.rsplit("-", 1)[-1])


# ------------------------------------------------------- approximate answers

def approx_distinct_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact = analyses.completed(_mart(spark, raw_dir, "fact_transactions"))
    return sketches.approx_distinct_per_group(fact, "transaction_month_start", "customer_id",
                                              "approx_active_customers")


def approx_amount_quantiles_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact, prod = _marts(spark, raw_dir, "fact_transactions", "dim_product")
    rows = analyses.completed(fact).join(
        prod.select("product_id", F.col("product_category_name").alias("category_name")), "product_id", "inner")
    q = sketches.approx_quantiles_per_group(rows, "category_name", "transaction_amount")
    return q.select("category_name", F.col("rows").alias("completed_rows"), F.col("p50").alias("p50_amount"),
                    F.col("p90").alias("p90_amount"), F.col("p99").alias("p99_amount"))


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    fact = analyses.completed(_mart(spark, raw_dir, "fact_transactions"))
    return sketches.heavy_hitters(fact, "product_id", 1).select(
        "product_id", F.col("n").alias("approx_count"))


# --------------------------------------------------------- grouping, scoring

def customer_households(spark: SparkSession, raw_dir: str) -> DataFrame:
    shared_root(spark)
    return households.households(_cleaned(spark, raw_dir, "customers"))


def _customer_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    cust, acct, fact = _marts(spark, raw_dir, "dim_customer", "dim_account", "fact_transactions")
    return store(scoring.customer_features(cust, acct, fact, AS_OF), "customer-features")


def churn_propensity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Churn score per customer; customers whose id is a multiple of 5 are held
    out of fitting so the score can be judged on them."""
    features = _customer_features(spark, raw_dir)
    return scoring.churn_scores(features, held_out=(F.col("customer_id") % 5 == 0))


def customer_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scoring.customer_segments(_customer_features(spark, raw_dir))


def transaction_anomaly_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scoring.transaction_anomaly_scores(_mart(spark, raw_dir, "fact_transactions"))

__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "F", "annotations"}]
