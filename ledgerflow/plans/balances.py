"""Reported account balances: loading them, balances over time, and the ledger behind them.

A report says what an account held at the end of a day.  Reports come on
scattered days, so a balance holds until the next report or the closing date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.parse import amount, parse_day_first_date, whole_number
from ledgerflow.operators.validation import broken_rules, flag_join, violation, with_group_count
from ledgerflow.plans.deliveries import Target, load_delivery, loaded_rows
from ledgerflow.sources.warehouse import Warehouse

TABLE = "account_balance_history"
KEYS = ["accountid", "balancedate"]
SCHEMA = T.StructType([T.StructField("accountid", T.LongType()), T.StructField("balancedate", T.DateType()),
                       T.StructField("balance", T.DecimalType(15, 2))])
MONEY_SUM = "decimal(25,2)"


def typed_reports(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed reports; dates and balances that cannot be read are NULL."""
    return df.select(whole_number("accountid").alias("accountid"),
                     parse_day_first_date("balancedate").alias("balancedate"),
                     amount("balance", f"{TABLE}.balance").alias("balance"), *keep)


def reports_target(accounts: DataFrame) -> Target:
    """The core balance history: one report per loaded account and day.

    All reports of a day that has several break the ``unique`` rule, equal or not.
    """
    def judge(rows: DataFrame, loaded: DataFrame) -> DataFrame:
        counted = with_group_count(rows, KEYS, "_same_day")
        checked = flag_join(counted, "accountid", accounts, "accountid", "_known")
        return checked.withColumn("violations", broken_rules(
            violation(F.col("_same_day") > 1, "unique", "balancedate"),
            violation(F.col("balancedate").isNull(), "not_null", "balancedate"),
            violation(F.col("balance").isNull(), "not_null", "balance"),
            violation(F.col("_known").isNull(), "relationship", "accountid"))).drop("_same_day", "_known")

    return Target(TABLE, SCHEMA, KEYS, ["accountid", "balancedate", "balance"], ["accountid"], typed_reports, judge)


def ingest_reports(wh: Warehouse, raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """Load raw reports insert-only into the warehouse; return its core balance history."""
    target = reports_target(accounts)
    load_delivery(wh, target, raw)
    return loaded_rows(wh, target)


def monthly_balance_by_account_type(history: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts and balance per account type at every month's end.

    A report counts from the end of its month until the month of the next report
    or of the closing date.  Only these two changes are summed, month by month;
    accounts are never multiplied by months.
    """
    by_day = Window.partitionBy("accountid").orderBy("balancedate")
    held = history.withColumn("next_report", F.lead("balancedate").over(by_day)).join(
        accounts.select(F.col("account_id").alias("accountid"), "account_type", "closed_date"), "accountid")
    until = F.least("next_report", "closed_date")  # skips NULL
    held = held.withColumn("until", until).where("until IS NULL OR until > balancedate")
    changes = held.select("account_type", F.explode(F.array(
        F.struct(F.trunc("balancedate", "month").alias("month"), F.lit(1).alias("sign")),
        F.struct(F.trunc("until", "month").alias("month"), F.lit(-1).alias("sign")))).alias("change"), "balance")
    monthly = changes.where("change.month IS NOT NULL").groupBy("account_type", "change.month").agg(
        F.sum("change.sign").alias("accounts"),
        F.sum((F.col("balance") * F.col("change.sign")).cast(MONEY_SUM)).cast(MONEY_SUM).alias("total"))
    first, last = history.agg(F.trunc(F.min("balancedate"), "month"), F.trunc(F.max("balancedate"), "month")).first()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    # One row per type and month of the calendar, so that months without changes appear too.
    grid = monthly.select("account_type").distinct().withColumn("month", F.explode(calendar))
    so_far = Window.partitionBy("account_type").orderBy("month")
    known = grid.join(monthly, grid["month"].eqNullSafe(monthly["month"]) & grid["account_type"].eqNullSafe(
        monthly["account_type"]), "left").select(grid["account_type"], grid["month"], "accounts", "total")
    return known.select(
        "account_type", F.last_day("month").alias("month_end"), F.sum("accounts").over(so_far).alias("accounts"),
        F.sum("total").over(so_far).cast(MONEY_SUM).alias("total_balance")).where("accounts > 0")


def ledger_differences(history: DataFrame, completed: DataFrame) -> DataFrame:
    """Periods between two reports whose change the completed transactions do not explain.

    Transactions are first summed per account and day, so an account that holds a
    tenth of them is a few thousand rows when its days meet its reports.
    """
    daily = completed.groupBy("account_id", F.to_date("transaction_date").alias("day")).agg(
        F.sum("transaction_amount").cast(MONEY_SUM).alias("moved"))
    reports = history.select(F.col("accountid").alias("account_id"), F.col("balancedate").alias("day"),
                             F.lit(0).cast(MONEY_SUM).alias("moved"), "balance")
    days = reports.unionByName(daily.withColumn("balance", F.lit(None).cast("decimal(15,2)")))
    by_day = Window.partitionBy("account_id").orderBy("day")
    # Rows of one day are peers in this sum: a report includes its whole day.
    ledger = days.withColumn("ledger", F.sum("moved").over(by_day).cast(MONEY_SUM)).where("balance IS NOT NULL")
    periods = ledger.select(
        "account_id", F.lag("day").over(by_day).alias("period_start"), F.col("day").alias("period_end"),
        (F.col("balance") - F.lag("balance").over(by_day)).cast(MONEY_SUM).alias("reported_change"),
        (F.col("ledger") - F.lag("ledger").over(by_day)).cast(MONEY_SUM).alias("ledger_change"))
    return periods.where("period_start IS NOT NULL").withColumn(
        "difference", (F.col("reported_change") - F.col("ledger_change")).cast(MONEY_SUM)).where("difference <> 0")
