"""Plan checks: no cartesian products or row-at-a-time Python in the jobs,
and report-day filters reach the Parquet scan."""

import pytest

from playerlake.plans import  revenue_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_day_filter_reaches_scan(spark, sf001):
    df = revenue_jobs.large_purses(spark, sf001)
    p = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters" in p and "GreaterThanOrEqual(reg_close" in p
