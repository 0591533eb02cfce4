"""Approximate answers within their stated bounds; scoring sanity against brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.scoring import roc_auc, transaction_anomaly_scores
from ledgerflow.plans import analyses, jobs


@pytest.fixture(scope="module")
def fact(spark, sample_dir):
    return jobs.fact_transactions(spark, sample_dir)


def test_distinct_customers_within_five_percent(spark, sample_dir, fact):
    exact = {r[0]: r[1] for r in analyses.completed(fact).groupBy("transaction_month_start")
             .agg(F.count_distinct("customer_id")).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_active_customers(spark, sample_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_have_the_right_rank(spark, sample_dir, fact):
    prod = jobs.dim_product(spark, sample_dir).select("product_id", F.col("product_category_name").alias("c"))
    amounts = {}
    for r in analyses.completed(fact).join(prod, "product_id").select("c", "transaction_amount").collect():
        amounts.setdefault(r.c, []).append(r.transaction_amount)
    rows = jobs.approx_amount_quantiles_by_category(spark, sample_dir).collect()
    assert {r.category_name for r in rows} == set(amounts)
    for r in rows:
        values = amounts[r.category_name]
        n = len(values)
        assert r.completed_rows == n
        for q, v in ((0.5, r.p50_amount), (0.9, r.p90_amount), (0.99, r.p99_amount)):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_top_products_bounds(spark, sample_dir, fact):
    done = analyses.completed(fact)
    total = done.count()
    exact = {r[0]: r[1] for r in done.groupBy("product_id").count().collect()}
    got = {r.product_id: r.approx_count for r in jobs.approx_top_products(spark, sample_dir).collect()}
    for pid, n in exact.items():
        if n >= 0.011 * total:
            assert pid in got
        if n < 0.009 * total:
            assert pid not in got
    assert all(abs(got[p] - exact[p]) <= 0.001 * total for p in got)


def test_churn_scores_are_probabilities_and_repeatable(spark, sample_dir):
    a = {r.customer_id: r.churn_score for r in jobs.churn_propensity(spark, sample_dir).collect()}
    b = {r.customer_id: r.churn_score for r in jobs.churn_propensity(spark, sample_dir).collect()}
    customers = jobs.dim_customer(spark, sample_dir).count()
    assert len(a) == customers
    assert all(0.0 <= v <= 1.0 for v in a.values())
    assert all(math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-12) for k in a)


def test_churn_auc_on_held_out_customers(spark, data_dir):
    raw_dir = f"{data_dir}/sf0.01"
    scores = jobs.churn_propensity(spark, raw_dir)
    labels = jobs.dim_customer(spark, raw_dir).select(
        "customer_id", (F.col("customer_status") == "Churned").cast("double").alias("y"))
    held_out = scores.join(labels, "customer_id").where(F.col("customer_id") % 5 == 0)
    assert roc_auc(held_out, "churn_score", "y") >= 0.68


def test_segments_cover_every_customer_once(spark, sample_dir):
    seg = jobs.customer_segments(spark, sample_dir)
    assert seg.count() == seg.select("customer_id").distinct().count() == jobs.dim_customer(spark, sample_dir).count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(5))


def test_anomaly_score_matches_brute_force(spark):
    from decimal import Decimal
    import datetime as dt
    rows = [(i, 1, dt.datetime(2024, 1, i), Decimal(a), "Completed") for i, a in
            enumerate(["10.00", "12.00", "11.00", "9.00", "500.00"], start=1)]
    rows.append((9, 2, dt.datetime(2024, 1, 1), Decimal("5.00"), "Completed"))
    rows.append((10, 1, dt.datetime(2024, 1, 9), Decimal("900.00"), "Failed"))
    fact = spark.createDataFrame(rows, "transaction_id long, account_id long, transaction_date timestamp, "
                                       "transaction_amount decimal(15,2), transaction_status string")
    got = {r.transaction_id: r for r in transaction_anomaly_scores(fact, threshold=1.5).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 9}
    values = [10.0, 12.0, 11.0, 9.0, 500.0]
    mean = sum(values) / 5
    std = math.sqrt(sum((v - mean) ** 2 for v in values) / 4)
    assert math.isclose(got[5].anomaly_score, abs(500 - mean) / std, rel_tol=1e-9)
    assert got[5].is_flagged and not got[1].is_flagged
    assert got[9].anomaly_score == 0.0 and not got[9].is_flagged
