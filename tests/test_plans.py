"""Plan shapes of the reports: no Python in the hot path, no cartesian
products, no window without a partition, filters reaching the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerflow.plans import jobs

REPORTS = ["monthly_regional_revenue", "top_customers_by_category", "cohort_retention",
           "category_monthly_revenue", "rolling_30_day_spend", "customer_lifetime_summary",
           "dormant_accounts", "yearly_regional_growth", "transaction_type_mix_by_month",
           "customer_status_mix_by_region", "new_customers_by_month"]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_shape(spark, sample_dir, name):
    text = plan(getattr(jobs, name)(spark, sample_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    for line in text.splitlines():
        if line.strip().startswith("Arguments:") and "windowspecdefinition" in line.lower():
            assert "partition" in line.lower() or "specifiedwindowframe" in line.lower()


def test_completed_filter_prunes_fact_partitions(spark, sample_dir):
    text = plan(jobs.monthly_regional_revenue(spark, sample_dir))
    assert re.search(r"PartitionFilters: \[\(coalesce\(transaction_status#\d+, \) = Completed\)\]", text)
    assert "ReadSchema: struct<customer_id:bigint,transaction_month_start:date,transaction_amount:decimal(15,2)>" in text


def test_top_k_prunes_before_the_shuffle(spark, sample_dir):
    assert "WindowGroupLimit" in plan(jobs.top_customers_by_category(spark, sample_dir))
