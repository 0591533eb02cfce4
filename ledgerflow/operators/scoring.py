"""Customer and transaction scoring with Spark MLlib and aggregates.

Features are built with grouped aggregates over the marts (one row per
customer), so model training reads a table the size of the customer base,
not of the transaction history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import midnight

AS_OF = dt.date(2025, 7, 31)

FEATURES = [
    "age_or_zero", "age_missing", "years_as_customer_or_zero", "days_as_customer",
    "accounts", "open_accounts", "closed_accounts", "checking_accounts", "savings_accounts",
    "credit_accounts", "total_balance",
    "completed_count", "completed_total", "days_since_last_completed", "never_active",
    "completed_last_180d", "completed_after_as_of", "failed_count", "reversed_count", "pending_count",
]


def customer_features(dim_customer: DataFrame, dim_account: DataFrame, fact: DataFrame,
                      as_of: dt.date = AS_OF) -> DataFrame:
    """One row per customer: customer_id, customer_status and numeric features."""
    a = F.col("account_type")
    accounts = dim_account.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("is_active") == "Open", 1)).alias("open_accounts"),
        F.count(F.when(F.col("is_active") == "Closed", 1)).alias("closed_accounts"),
        F.count(F.when(a == "Checking", 1)).alias("checking_accounts"),
        F.count(F.when(a == "Savings", 1)).alias("savings_accounts"),
        F.count(F.when(a == "Credit", 1)).alias("credit_accounts"),
        F.sum("balance").cast("double").alias("total_balance"))
    ts, status = F.col("transaction_date"), F.col("transaction_status")
    as_of_ts = midnight(as_of)
    done = status == "Completed"
    activity = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.when(done, 1)).alias("completed_count"),
        F.sum(F.when(done, F.col("transaction_amount"))).cast("double").alias("completed_total"),
        F.max(F.when(done & (ts < as_of_ts), ts)).alias("last_completed"),
        F.count(F.when(done & (ts < as_of_ts) & (ts >= as_of_ts - F.expr("INTERVAL 180 DAYS")), 1))
        .alias("completed_last_180d"),
        F.count(F.when(done & (ts >= as_of_ts), 1)).alias("completed_after_as_of"),
        F.count(F.when(status == "Failed", 1)).alias("failed_count"),
        F.count(F.when(status == "Reversed", 1)).alias("reversed_count"),
        F.count(F.when(status == "Pending", 1)).alias("pending_count"))
    base = dim_customer.select("customer_id", "customer_status", "age", "years_as_customer", "join_date")
    joined = base.join(accounts, "customer_id", "left").join(activity, "customer_id", "left")
    zero = F.lit(0)
    return joined.select(
        "customer_id", "customer_status",
        F.coalesce(F.col("age"), zero).cast("double").alias("age_or_zero"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.coalesce(F.col("years_as_customer"), zero).cast("double").alias("years_as_customer_or_zero"),
        F.coalesce(F.datediff(F.lit(as_of), "join_date"), zero).cast("double").alias("days_as_customer"),
        *[F.coalesce(F.col(c), zero).cast("double").alias(c) for c in
          ["accounts", "open_accounts", "closed_accounts", "checking_accounts", "savings_accounts",
           "credit_accounts", "total_balance", "completed_count", "completed_total"]],
        F.coalesce(F.datediff(F.lit(as_of), "last_completed"), F.lit(10_000)).cast("double")
        .alias("days_since_last_completed"),
        F.col("last_completed").isNull().cast("double").alias("never_active"),
        *[F.coalesce(F.col(c), zero).cast("double").alias(c) for c in
          ["completed_last_180d", "completed_after_as_of", "failed_count", "reversed_count", "pending_count"]],
    )


def _standardised(cols: list[str], scaler_model) -> list[Column]:
    """Columns scaled as a fitted StandardScaler does (constant columns become 0)."""
    means, stds = scaler_model.mean.toArray(), scaler_model.std.toArray()
    return [((F.col(c) - float(m)) / float(sd)) if sd > 0 else F.lit(0.0)
            for c, m, sd in zip(cols, means, stds)]


def churn_scores(features: DataFrame, held_out: Column, label_status: str = "Churned") -> DataFrame:
    """Fit a logistic regression on customers outside ``held_out`` and score everyone.

    ``held_out`` is a boolean column; those customers' statuses are never
    seen in fitting, and the status is never a feature.  The fitted scaler
    and coefficients (one small vector) are applied as column arithmetic, so
    scoring is an ordinary projection over the customer table.
    """
    data = features.withColumn("label", (F.col("customer_status") == label_status).cast("double"))
    train = data.where(~held_out)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scaler, lr = model.stages[1], model.stages[2]
    margin = F.lit(float(lr.intercept))
    for w, x in zip(lr.coefficients.toArray(), _standardised(FEATURES, scaler)):
        margin = margin + F.lit(float(w)) * x
    return features.select("customer_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("churn_score"))


SEGMENT_FEATURES = ["age_or_zero", "days_as_customer", "accounts", "credit_accounts", "completed_count",
                    "completed_total", "days_since_last_completed", "total_balance"]
SKEWED_FEATURES = ["accounts", "credit_accounts", "completed_count", "completed_total", "total_balance"]


def customer_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments over standardised behaviour features.

    Amounts and counts enter as signed logarithms, so that one very large
    customer does not make the spending of all others look alike.

    Centres are fitted with MLlib; each customer is then assigned to its
    nearest centre with column arithmetic.
    """
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])
    features = features.withColumns({c: F.signum(c) * F.log1p(F.abs(c)) for c in SKEWED_FEATURES})
    model = pipeline.fit(features)
    scaled = _standardised(SEGMENT_FEATURES, model.stages[1])
    distances = []
    for centre in model.stages[2].clusterCenters():
        d = F.lit(0.0)
        for x, c in zip(scaled, centre):
            d = d + (x - F.lit(float(c))) * (x - F.lit(float(c)))
        distances.append(d)
    nearest = F.lit(0)
    best = distances[0]
    for i, d in enumerate(distances[1:], start=1):
        nearest = F.when(d < best, F.lit(i)).otherwise(nearest)
        best = F.least(best, d)
    return features.select("customer_id", nearest.cast("int").alias("segment"))


def transaction_anomaly_scores(fact: DataFrame, threshold: float = 4.0, min_history: int = 5) -> DataFrame:
    """How unusual each completed transaction's amount is for its account.

    Score = |amount - account mean| / account standard deviation, from one
    grouped aggregate per account (combined map-side, so a very busy account
    costs one row per task) joined back to the transactions.  Accounts with
    fewer than ``min_history`` completed transactions are scored but never
    flagged.
    """
    done = fact.where(F.col("transaction_status") == "Completed")
    amount = F.col("transaction_amount").cast("double")
    stats = done.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("history"), F.avg(amount).alias("account_mean"),
        F.stddev_samp(amount).alias("account_std"))
    joined = done.join(stats, "account_id", "inner")
    spread = F.when(F.col("account_std") > 0, F.col("account_std"))
    score = F.coalesce(F.abs(amount - F.col("account_mean")) / spread, F.lit(0.0))
    return joined.select(
        "transaction_id", "account_id", "transaction_date", "transaction_amount",
        F.round("account_mean", 2).alias("account_mean"), score.alias("anomaly_score"),
        ((score >= threshold) & (F.col("history") >= min_history)).alias("is_flagged"))


def roc_auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve, ties counted half (exact, no binning)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC",
                                       numBins=0)
    return ev.evaluate(scored.select(F.col(score).cast("double").alias(score),
                                     F.col(label).cast("double").alias(label)))
