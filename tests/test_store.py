"""Snapshot tables: a publish replaces a day atomically, other days stay, and
expiry drops every day at least a week old."""

import datetime as dt

from pyspark.sql import functions as F

from playerlake.session import scratch_dir
from playerlake.sources.store import SnapshotTable


def counts(table):
    return {r.ds: r.row_count for r in table.row_counts().collect()}


def test_publish_replaces_one_day_and_expiry_is_logical(spark):
    table = SnapshotTable(spark, scratch_dir(spark, "store-test"))
    days = spark.range(10).withColumn("ds", F.explode(F.sequence(F.lit("2026-06-20").cast("date"),
                                                                 F.lit("2026-06-29").cast("date"))))
    table.publish(days)
    assert len(counts(table)) == 10 and set(counts(table).values()) == {10}
    table.publish(spark.range(3).withColumn("ds", F.lit("2026-06-29").cast("date")))
    table.publish(spark.range(3).withColumn("ds", F.lit("2026-06-29").cast("date")))
    c = counts(table)
    assert c[dt.date(2026, 6, 29)] == 3 and c[dt.date(2026, 6, 28)] == 10
    table.expire("2026-06-30", keep_days=7)
    assert sorted(counts(table)) == [dt.date(2026, 6, d) for d in range(24, 30)]
    table.expire("2026-06-30", keep_days=7)
    assert len(counts(table)) == 6
