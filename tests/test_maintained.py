"""Runs that replace days of stored tables end in the same table as one run over everything."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playerlake.operators import ledger as led
from playerlake.operators import sessions as ses
from playerlake.plans import maintained_jobs as jobs
from playerlake.session import scratch_dir
from playerlake.sources.store import SnapshotTable
from playerlake.sources.tables import Tables

from helpers import same_rows
from test_boundaries import events, ts


def day(n):
    return dt.date(2026, 6, n)


def test_replacing_days_clears_them_and_leaves_others(spark):
    table = SnapshotTable(spark, scratch_dir(spark, "store-test"), "day", "id LONG, day DATE")
    assert table.read().count() == 0
    rows = lambda *pairs: spark.createDataFrame([(i, day(d)) for i, d in pairs], table.schema)
    table.replace(rows((1, 1), (2, 2), (3, 3)))
    table.replace(rows((9, 2)), [day(2), day(3), day(4)])
    assert sorted(map(tuple, table.read().collect())) == [(1, day(1)), (9, day(2))]
    table.replace(rows(), [day(1)], skip_empty=True)
    assert table.read().count() == 2
    with pytest.raises(ValueError, match="outside"):
        table.replace(rows((5, 7)), [day(1)])
    assert table.read([day(1)]).count() == 1
    table.replace(rows(), [day(1)])
    table.replace(rows((7, 9)))
    assert sorted(map(tuple, table.read().collect())) == [(7, day(9))]


def test_a_run_extends_stored_sessions_and_its_repetition_changes_nothing(spark):
    ev = events(spark, [("D1", 0, None), ("D1", 600, None), ("D1", 1400, None), ("D1", 9000, None)])
    table = jobs.session_table(spark, scratch_dir(spark, "sessions-test"))
    found = lambda: sorted((r.start_ts, r.end_ts) for r in table.read().collect())
    jobs.refresh_sessions(table, ev.filter(F.col("event_time") < ts(1000)), "2026-03-01 11:00:00")
    assert found() == [(ts(0), ts(600))]
    for _ in range(2):
        jobs.refresh_sessions(table, ev, "2026-03-01 13:00:00")
        assert found() == [(ts(0), ts(1400)), (ts(9000), ts(9000))]


def test_regular_runs_equal_one_over_everything(spark, sf001):
    """Each run sees what had arrived by then; one device is active without a pause over all days."""
    root, first = scratch_dir(spark, "runs-test"), dt.datetime(2026, 3, 6)
    late = F.col("loaded_at") > F.col("event_time") + F.expr("INTERVAL 3 HOURS")
    real = Tables(spark, sf001).client_events.filter(F.col("event_day").between("2026-03-06", "2026-03-08") & ~late)
    steady = spark.range(3 * 24 * 6).withColumn("event_time", F.lit(first) + F.make_dt_interval(mins=F.col("id").cast("int") * 10))
    steady = steady.select(F.lit("steady").alias("idfv"), F.col("event_time").cast("timestamp_ntz"), F.to_date("event_time").alias("event_day"),
                           F.col("event_time").cast("timestamp_ntz").alias("loaded_at"))
    ev = real.unionByName(steady, allowMissingColumns=True)
    sessions, days = jobs.session_table(spark, root), jobs.device_day_table(spark, root)
    for hours in (24, 48, 75):
        end = first + dt.timedelta(hours=hours)
        jobs.refresh_device_days(days, sessions, jobs.refresh_sessions(sessions, ev.filter(F.col("loaded_at") < F.lit(end)), str(end)))
    full = ses.device_sessions(ev)[0].select(*ses.SESSION_COLUMNS)
    assert full.count() > 10 and same_rows(ses.present_sessions(sessions.read()).collect(), full.collect())
    assert same_rows(days.read().collect(), ses.device_days(full).collect())


def test_ledger_days_are_replaced_one_by_one(spark, sf001):
    t = Tables(spark, sf001)
    table = jobs.user_day_table(spark, scratch_dir(spark, "ledger-test"))
    jobs.refresh_user_days(table, t, "2026-04-01", "2026-04-03")
    jobs.refresh_user_days(table, t, "2026-04-02")
    jobs.refresh_user_days(table, t, "2026-04-04")
    expected = led.user_day(led.with_platform(t.ledger, t.client_apps, t.tournaments)).filter(F.col("event_day").between("2026-04-01", "2026-04-04"))
    assert expected.count() > 20 and same_rows(table.read().select(*expected.columns).collect(), expected.collect())
    paid = table.read().filter("deposits > 0")
    assert paid.count() == paid.filter("ftd_time is not null and to_date(ftd_time) <= event_day").count() > 0
