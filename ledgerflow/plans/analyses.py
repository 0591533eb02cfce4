"""Analyses over the star schema.

Every analysis takes mart DataFrames and returns a DataFrame.  Amounts stay
exact decimals; ratios and means use ``round_ratio`` (exact half away from
zero).  "Completed" always means ``transaction_status`` exactly equal to
``Completed`` (case-sensitive).

Scale notes.  The fact is by far the largest input and one settlement
account (and its customer) can carry a large share of its rows, so fact
rows are aggregated to the grain the report needs (customer and month,
account and day, ...) *before* joining a dimension: the partial aggregation
collapses hot keys map-side, and the join sees one row per group instead of
one per transaction.  Windows run only over such small per-group series
(a region's months, a customer's active days); top-k per category uses a lone
``rank`` filter so Spark prunes each task's rows before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.arithmetic import growth_pct, round_ratio
from ledgerflow.functions.calendar import midnight, month_index, month_start
from ledgerflow.session import store

COMPLETED = "Completed"
MONEY_SUM = "decimal(25,2)"


def completed(fact: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Fact rows whose status equals ``status`` exactly."""
    return fact.where(F.col("transaction_status") == F.lit(status))


def _money_sum(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def _running(col: str, partition: list[str], order: str) -> Column:
    w = (Window.partitionBy(*partition).orderBy(F.asc_nulls_last(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(col).over(w)


def _categories(dim_product: DataFrame) -> DataFrame:
    """Product to category name.  The catalogue is small: the planner's size
    check broadcasts it, so joining it to the fact moves no fact rows."""
    return dim_product.select("product_id", "product_name",
                              F.col("product_category_name").alias("category_name"))


# ------------------------------------------------------------ headline reports

def monthly_regional_revenue(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Completed revenue and count per region and month, running total and growth.

    The previous month is the region's previous month *with activity*; growth
    is NULL when it is missing or zero, and a negative previous value flips
    the sign.
    """
    per_customer = (completed(fact)
                    .groupBy("customer_id", "transaction_month_start")
                    .agg(F.sum("transaction_amount").alias("rev"), F.count(F.lit(1)).alias("n")))
    joined = per_customer.join(dim_customer.select("customer_id", "region"), "customer_id", "inner")
    monthly = (joined.groupBy("region", "transaction_month_start")
               .agg(_money_sum("rev").alias("monthly_revenue"),
                    F.sum("n").cast("long").alias("transaction_count")))
    w = Window.partitionBy("region").orderBy("transaction_month_start")
    return monthly.select(
        "region", "transaction_month_start", "monthly_revenue", "transaction_count",
        F.sum("monthly_revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast(MONEY_SUM).alias("running_total"),
        F.lag("monthly_revenue").over(w).alias("prev_month_revenue"),
    ).withColumn("mom_growth_pct", growth_pct("monthly_revenue", "prev_month_revenue"))


def top_customers_by_category(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                              k: int = 10) -> DataFrame:
    """Top ``k`` spenders per product category, ties kept, with percentile.

    The percentile is over all the category's spenders: with descending rank
    ``r``, ``t`` spenders tied at the same total and ``n`` spenders in all,
    the ascending rank minus one is ``n - r - t + 1``.  Only the top rows
    are ranked in full, so no task sorts a whole category.
    """
    spend = (completed(fact).join(_categories(dim_product).drop("product_name"), "product_id", "inner")
             .groupBy("category_name", "customer_id")
             .agg(_money_sum("transaction_amount").alias("total_spend"),
                  F.count(F.lit(1)).alias("transaction_count")))
    spenders = spend.join(dim_customer.select("customer_id", "full_name", "region"),
                          "customer_id", "inner")
    sizes = spenders.groupBy("category_name").agg(F.count(F.lit(1)).alias("n"))
    ranked = spenders.withColumn(
        "spend_rank",
        F.rank().over(Window.partitionBy("category_name").orderBy(F.desc("total_spend"))))
    top = ranked.where(F.col("spend_rank") <= k)
    tied = F.count(F.lit(1)).over(Window.partitionBy("category_name", "total_spend"))
    top = top.withColumn("t", tied).join(sizes, top["category_name"].eqNullSafe(sizes["category_name"]),
                                         "inner").drop(sizes["category_name"])
    below = F.col("n") - F.col("spend_rank") - F.col("t") + 1
    pct = F.when(F.col("n") == 1, F.lit(0).cast("decimal(38,1)")) \
        .otherwise(round_ratio(below, F.col("n") - 1, 1, multiplier=100))
    return top.select(
        "category_name", F.col("spend_rank").cast("long").alias("spend_rank"), "full_name",
        "region", "total_spend", F.col("transaction_count").cast("long").alias("transaction_count"),
        round_ratio("total_spend", "transaction_count", 2, num_scale=2).alias("avg_transaction_amount"),
        pct.alias("spend_percentile_pct"))


def cohort_retention(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Share of each join-month cohort active (completed activity) in each month.

    Cohort size counts every customer, active or not.  Activity before
    joining is kept (negative months_since_join).
    """
    cohorts = dim_customer.select("customer_id", month_start("join_date").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (completed(fact).select("customer_id",
                                       F.col("transaction_month_start").alias("activity_month"))
                .distinct())
    active = (activity.join(cohorts, "customer_id", "inner")
              .groupBy("cohort_month", "activity_month")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return active.join(sizes, "cohort_month", "inner").select(
        "cohort_month", F.col("cohort_size").cast("long").alias("cohort_size"), "activity_month",
        month_index("cohort_month", "activity_month").alias("months_since_join"),
        F.col("active_customers").cast("long").alias("active_customers"),
        round_ratio("active_customers", "cohort_size", 1, multiplier=100).alias("retention_rate_pct"))


# ------------------------------------------------------------ revenue views

def revenue_by_channel_month(fact: DataFrame) -> DataFrame:
    return (completed(fact).groupBy("transaction_channel", "transaction_month_start")
            .agg(_money_sum("transaction_amount").alias("revenue"),
                 F.count(F.lit(1)).alias("transaction_count"),
                 F.count_distinct("customer_id").alias("active_customers")))


def category_monthly_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    monthly = (completed(fact).join(_categories(dim_product).drop("product_name"), "product_id", "inner")
               .groupBy("category_name", "transaction_month_start")
               .agg(_money_sum("transaction_amount").alias("revenue"),
                    F.count(F.lit(1)).alias("transaction_count")))
    return monthly.withColumn(
        "running_total",
        _running("revenue", ["category_name"], "transaction_month_start").cast(MONEY_SUM))


def top_products_by_category(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    per_product = (completed(fact).join(_categories(dim_product), "product_id", "inner")
                   .groupBy("category_name", "product_id", "product_name")
                   .agg(_money_sum("transaction_amount").alias("revenue"),
                        F.count(F.lit(1)).alias("transaction_count")))
    cat = Window.partitionBy("category_name")
    ranked = per_product.select(
        "*",
        F.sum("revenue").over(cat).alias("category_revenue"),
        F.rank().over(cat.orderBy(F.desc("revenue"))).cast("long").alias("revenue_rank"))
    return ranked.where(F.col("revenue_rank") <= k).select(
        "category_name", "revenue_rank", "product_id", "product_name", "revenue",
        "transaction_count",
        round_ratio("revenue", "category_revenue", 2, multiplier=100, num_scale=2, den_scale=2)
        .alias("share_pct"))


def yearly_regional_growth(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_customer = (completed(fact).groupBy("customer_id", "transaction_year")
                    .agg(F.sum("transaction_amount").alias("rev")))
    yearly = (per_customer.join(dim_customer.select("customer_id", "region"), "customer_id", "inner")
              .groupBy("region", "transaction_year").agg(_money_sum("rev").alias("revenue")))
    w = Window.partitionBy("region").orderBy("transaction_year")
    prev = F.when(F.lag("transaction_year").over(w) == F.col("transaction_year") - 1,
                  F.lag("revenue").over(w))
    out = yearly.withColumn("prev_year_revenue", prev)
    return out.withColumn("yoy_pct", growth_pct("revenue", "prev_year_revenue"))


def transaction_type_mix_by_month(fact: DataFrame) -> DataFrame:
    mix = (completed(fact).groupBy("transaction_type", "transaction_month_start")
           .agg(F.count(F.lit(1)).alias("transaction_count"),
                _money_sum("transaction_amount").alias("amount_total")))
    month_rows = F.sum("transaction_count").over(Window.partitionBy("transaction_month_start"))
    return mix.withColumn("share_of_count_pct",
                          round_ratio(F.col("transaction_count"), month_rows, 2, multiplier=100))


def weekday_activity_profile(fact: DataFrame) -> DataFrame:
    return (completed(fact).groupBy("transaction_day_of_week", "transaction_channel")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 _money_sum("transaction_amount").alias("revenue"),
                 F.count_distinct("account_id").alias("distinct_accounts")))


def daily_status_totals(fact: DataFrame) -> DataFrame:
    """Every status, compared exactly as cleaned."""
    return (fact.groupBy(F.to_date("transaction_date").alias("transaction_day_date"),
                         "transaction_status")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 _money_sum("transaction_amount").alias("amount_total")))


def failed_rate_by_channel(fact: DataFrame) -> DataFrame:
    agg = (fact.groupBy("transaction_channel", "transaction_year")
           .agg(F.count(F.lit(1)).alias("total_count"),
                F.count(F.when(F.col("transaction_status") == "Failed", 1)).alias("failed_count")))
    return agg.withColumn("failed_pct", round_ratio("failed_count", "total_count", 2, multiplier=100))


def product_outcome_rates(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    def status_count(name: str) -> Column:
        return F.count(F.when(F.col("transaction_status") == name, 1))

    per_product = (fact.groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("total_count"),
                        status_count("Completed").alias("completed_count"),
                        status_count("Failed").alias("failed_count"),
                        status_count("Reversed").alias("reversed_count")))
    names = dim_product.select("product_id", "product_name")
    return per_product.join(names, "product_id", "left").select(
        "product_id", "product_name", "total_count", "completed_count", "failed_count",
        "reversed_count",
        round_ratio("failed_count", "total_count", 2, multiplier=100).alias("failed_pct"),
        round_ratio("reversed_count", "total_count", 2, multiplier=100).alias("reversed_pct"))


# ------------------------------------------------------- accounts and customers

def monthly_active_accounts(fact: DataFrame) -> DataFrame:
    per_account = (completed(fact).groupBy("transaction_month_start", "account_id", "customer_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_account.groupBy("transaction_month_start")
            .agg(F.count_distinct("account_id").alias("active_accounts"),
                 F.count_distinct("customer_id").alias("active_customers"),
                 F.sum("n").alias("transaction_count")))


def account_monthly_net_flow(fact: DataFrame) -> DataFrame:
    amt = F.col("transaction_amount")
    zero = F.lit(0).cast("decimal(15,2)")
    flows = (completed(fact).groupBy("account_id", "transaction_month_start")
             .agg(_money_sum(F.when(amt > 0, amt).otherwise(zero)).alias("inflow"),
                  _money_sum(F.when(amt < 0, amt).otherwise(zero)).alias("outflow"),
                  F.count(F.lit(1)).alias("transaction_count")))
    return flows.select("account_id", "transaction_month_start", "inflow", "outflow",
                        (F.col("inflow") + F.col("outflow")).cast(MONEY_SUM).alias("net_flow"),
                        "transaction_count")


def account_balance_by_region(dim_account: DataFrame) -> DataFrame:
    agg = (dim_account.groupBy("customer_region", "account_type")
           .agg(F.count(F.lit(1)).alias("accounts"),
                F.count(F.when(F.col("is_active") == "Open", 1)).alias("open_accounts"),
                _money_sum("balance").alias("total_balance")))
    return agg.withColumn("avg_balance", round_ratio("total_balance", "accounts", 2, num_scale=2))


def closed_account_tenure(dim_account: DataFrame) -> DataFrame:
    closed = dim_account.where(F.col("closed_date").isNotNull() & F.col("open_date").isNotNull())
    tenure = F.datediff("closed_date", "open_date")
    agg = (closed.groupBy("account_type")
           .agg(F.count(F.lit(1)).alias("closed_accounts"),
                F.min(tenure).cast("int").alias("min_tenure_days"),
                F.max(tenure).cast("int").alias("max_tenure_days"),
                F.sum(tenure.cast("long")).alias("_total")))
    return agg.select("account_type", "closed_accounts", "min_tenure_days", "max_tenure_days",
                      round_ratio("_total", "closed_accounts", 1).alias("avg_tenure_days"))


def dormant_accounts(dim_account: DataFrame, fact: DataFrame,
                     window_start: dt.date = dt.date(2025, 2, 1),
                     window_end: dt.date = dt.date(2025, 8, 1)) -> DataFrame:
    """Open accounts (no closing date) with no completed transaction in
    ``[window_start, window_end)``, with their latest completed transaction ever."""
    ts = F.col("transaction_date")
    start = midnight(window_start)
    end = midnight(window_end)
    per_account = (completed(fact).groupBy("account_id")
                   .agg(F.max(ts).alias("last_completed_at"),
                        F.max(((ts >= start) & (ts < end)).cast("int")).alias("_in_window")))
    open_accounts = dim_account.where(F.col("closed_date").isNull()) \
        .select("account_id", "customer_id", "account_type", "balance")
    joined = open_accounts.join(per_account, "account_id", "left")
    return joined.where(F.coalesce(F.col("_in_window"), F.lit(0)) == 0).select(
        "account_id", "customer_id", "account_type", "balance", "last_completed_at")


def customer_lifetime_summary(dim_customer: DataFrame, dim_account: DataFrame,
                              fact: DataFrame) -> DataFrame:
    accounts = dim_account.groupBy("customer_id").agg(F.count(F.lit(1)).alias("account_count"))
    activity = (completed(fact).where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("completed_count"),
                     _money_sum("transaction_amount").alias("completed_total"),
                     F.min("transaction_date").alias("first_completed_at"),
                     F.max("transaction_date").alias("last_completed_at")))
    base = dim_customer.select("customer_id")
    out = base.join(accounts, "customer_id", "left").join(activity, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("account_count", F.lit(0)).cast("long").alias("account_count"),
        F.coalesce("completed_count", F.lit(0)).cast("long").alias("completed_count"),
        F.coalesce("completed_total", F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("completed_total"),
        "first_completed_at", "last_completed_at")


def first_transaction_delay(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    first = (completed(fact).groupBy("customer_id")
             .agg(F.to_date(F.min("transaction_date")).alias("first_completed_date")))
    return (dim_customer.select("customer_id", "join_date").join(first, "customer_id", "inner")
            .select("customer_id", "join_date", "first_completed_date",
                    F.datediff("first_completed_date", "join_date").cast("int").alias("days_to_first")))


def rolling_30_day_spend(fact: DataFrame, days: int = 30) -> DataFrame:
    """Per customer and active day: that day's completed spend and the trailing ``days`` days."""
    daily = (completed(fact).where(F.col("customer_id").isNotNull())
             .groupBy("customer_id", F.to_date("transaction_date").alias("activity_date"))
             .agg(_money_sum("transaction_amount").alias("day_total"),
                  F.count(F.lit(1)).alias("day_count")))
    day_number = F.datediff("activity_date", F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("customer_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rolling_30d_total", F.sum("day_total").over(w).cast(MONEY_SUM))


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), "unknown").when(age < 25, "under_25").when(age < 35, "25_34")
            .when(age < 45, "35_44").when(age < 55, "45_54").when(age < 65, "55_64")
            .otherwise("65_plus"))


def age_band_spend(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    per_customer = completed(fact).groupBy("customer_id").agg(F.sum("transaction_amount").alias("spend"))
    joined = per_customer.join(dim_customer.select("customer_id", "age"), "customer_id", "inner")
    agg = (joined.groupBy(age_band(F.col("age")).alias("age_band"))
           .agg(F.count(F.lit(1)).alias("active_customers"), _money_sum("spend").alias("total_spend")))
    return agg.withColumn("avg_spend_per_customer",
                          round_ratio("total_spend", "active_customers", 2, num_scale=2))


def customer_status_mix_by_region(dim_customer: DataFrame) -> DataFrame:
    mix = dim_customer.groupBy("region", "customer_status").agg(F.count(F.lit(1)).alias("customers"))
    region_total = F.sum("customers").over(Window.partitionBy("region"))
    return mix.withColumn("share_pct", round_ratio(F.col("customers"), region_total, 1, multiplier=100))


def new_customers_by_month(dim_customer: DataFrame) -> DataFrame:
    monthly = (dim_customer.groupBy("region", month_start("join_date").alias("join_month"))
               .agg(F.count(F.lit(1)).alias("new_customers")))
    return monthly.withColumn("cumulative_customers",
                              _running("new_customers", ["region"], "join_month").cast("long"))


def customer_balance_summary(dim_account: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer: accounts open and closed, balance held in open accounts and in all.

    Customers without an account appear with zeros.
    """
    open_ = F.col("is_active") == "Open"
    per_customer = dim_account.groupBy("customer_id").agg(
        F.count(F.when(open_, 1)).alias("open_accounts"),
        F.count(F.when(~open_, 1)).alias("closed_accounts"),
        _money_sum(F.when(open_, F.col("balance"))).alias("open_balance"),
        _money_sum("balance").alias("total_balance"))
    zero = F.lit(0).cast(MONEY_SUM)
    return dim_customer.select("customer_id", "region").join(per_customer, "customer_id", "left").select(
        "customer_id", "region",
        F.coalesce("open_accounts", F.lit(0)).cast("long").alias("open_accounts"),
        F.coalesce("closed_accounts", F.lit(0)).cast("long").alias("closed_accounts"),
        F.coalesce("open_balance", zero).alias("open_balance"),
        F.coalesce("total_balance", zero).alias("total_balance"))


def region_channel_revenue(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Completed revenue, count and share of the region's revenue per owner region and channel."""
    per_customer = (completed(fact).groupBy("customer_id", "transaction_channel")
                    .agg(F.sum("transaction_amount").alias("rev"), F.count(F.lit(1)).alias("n")))
    joined = per_customer.join(dim_customer.select("customer_id", "region"), "customer_id", "inner")
    mix = (joined.groupBy("region", "transaction_channel")
           .agg(_money_sum("rev").alias("revenue"), F.sum("n").cast("long").alias("transaction_count")))
    region_total = F.sum("revenue").over(Window.partitionBy("region"))
    return mix.withColumn("share_pct", round_ratio(F.col("revenue"), region_total, 2, multiplier=100,
                                                   num_scale=2, den_scale=2))


def ordered(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sort a finished report ascending by ``keys`` with NULLs last.

    A global sort is a range shuffle, so reports are returned unsorted and
    callers sort only what they display.
    """
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def product_affinity(fact: DataFrame, run: int = 64) -> DataFrame:
    """Customers who use two products together, and the lift over chance, for every such pair.

    Each customer's products are collected once; repeated use collapses in the
    partial aggregate.  Of a customer with many products, every ``run`` of them are
    paired by a task of their own, so the busiest customer does not hold one up.
    Pairs of a product with itself count its users.
    """
    used = store(completed(fact).where("customer_id IS NOT NULL AND product_id IS NOT NULL").groupBy("customer_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("used")), "products-of-customers")
    busy = F.size("used") > run
    runs = used.where(busy).select("used", F.explode(F.sequence(F.lit(0), F.size("used") - 1, F.lit(run))).alias("start"))
    dealt = used.where(~busy).select("used", F.lit(0).alias("start")).union(runs.repartition("used", "start"))
    pairs = dealt.select(F.posexplode(F.slice("used", F.col("start") + 1, run)).alias("at", "product_a"), "used", "start")
    pairs = pairs.select("product_a", F.explode(F.slice(
        "used", F.col("start") + F.col("at") + 1, F.size("used"))).alias("product_b"))
    counts = store(pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("common_customers")), "pairs")
    users = counts.where("product_a = product_b")
    both = counts.where("product_a < product_b").join(
        users.select("product_a", F.col("common_customers").alias("users_a")), "product_a").join(
        users.select("product_b", F.col("common_customers").alias("users_b")), "product_b")
    lift = F.col("common_customers") * F.lit(float(used.count())) / (F.col("users_a") * F.col("users_b"))
    return both.select("product_a", "product_b", "common_customers", lift.alias("lift"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """An unordered preview of ``n`` rows."""
    return df.limit(n)
