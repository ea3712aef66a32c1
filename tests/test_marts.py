"""Invariants of the jobs whose output has no single SQL statement."""

from pyspark.sql import functions as F

from playerlake.plans import activity_jobs, mart_jobs, revenue_jobs


def test_install_base_has_every_app_device_once(spark, sf001):
    base = mart_jobs.install_base(spark, sf001)
    devices = activity_jobs.device_dimension(spark, sf001)
    assert base.count() == devices.count() == base.select("idfv").distinct().count()
    assert base.filter(F.col("source") == "organic").filter(F.col("network_name").isNotNull()).count() == 0


def test_acquisition_marts_reconcile_with_the_install_base(spark, sf001):
    base = mart_jobs.install_base(spark, sf001)
    paid = base.filter(F.col("source") == "paid").count()
    cohort = mart_jobs.ua_cohort_mart(spark, sf001).agg(F.sum("installs")).first()[0]
    assert cohort == paid
    funnel = mart_jobs.acquisition_funnel(spark, sf001)
    assert funnel.agg(F.sum("installs")).first()[0] == base.count()
    assert funnel.filter((F.col("registrations") > F.col("installs")) | (F.col("ftds") > F.col("installs"))).count() == 0
    pr = mart_jobs.payer_retention_mart(spark, sf001)
    assert pr.filter(F.col("retained_payers_d1") > F.col("payers")).count() == 0
    ltv = mart_jobs.predicted_ltv_mart(spark, sf001)
    assert ltv.filter(F.col("scored_installs") > F.col("installs")).count() == 0


def test_scorecard_keeps_every_day_of_the_window(spark, sf001):
    s = revenue_jobs.daily_scorecard(spark, sf001)
    assert s.count() == 35 and s.select("event_day").distinct().count() == 35
