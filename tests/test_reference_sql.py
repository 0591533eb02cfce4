"""Every job that has DuckDB reference SQL returns the same rows and columns.

Run on the smallest sample and on the odd sample (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from ledgerflow.plans import jobs
from ledgerflow.plans.reference_sql import available, reference_sql

from tests.helpers import duckdb_rows, multiset_diff, rows_of

JOB_NAMES: dict[str, str] = {}


def job_for(name):
    return getattr(jobs, JOB_NAMES.get(name, name))


@pytest.mark.parametrize("sample", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, request, sample, name):
    raw_dir = request.getfixturevalue(sample)
    df = job_for(name)(spark, raw_dir)
    cols, expected = duckdb_rows(raw_dir, reference_sql(name))
    assert df.columns == cols
    got = rows_of(df)
    only_spark, only_sql = multiset_diff(got, expected)
    assert got == expected, f"spark only {only_spark}; sql only {only_sql}"


@pytest.mark.parametrize("name", ["clean_transactions", "fact_transactions", "daily_status_totals",
                                  "late_arrival_report"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sample_dir, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = job_for(name)(spark, sample_dir)
        _, expected = duckdb_rows(sample_dir, reference_sql(name))
        assert rows_of(df) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
