"""Erasure from stored tables reaches every live file and touches no other day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playerlake.plans.maintained_jobs import erase_stored
from playerlake.sources.store import SnapshotTable

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 3)]


@pytest.mark.parametrize("rule", [{"delete": {"user": "user_id", "device": "idfv"}}, {"mask": {"user": "user_id", "columns": ["email"]}}])
def test_only_days_with_a_subject_are_rewritten(spark, tmp_path, rule):
    """User 1 and device X are subjects; addresses are made up for the test."""
    rows = [(DAYS[0], 1, "A", "one@mail.test"), (DAYS[0], 2, "B", "two@mail.test"), (DAYS[1], 2, "B", "two@mail.test"), (DAYS[1], None, None, None), (DAYS[2], 1, "X", "one@mail.test")]
    table = SnapshotTable(spark, str(tmp_path), "ds", "ds date, user_id long, idfv string, email string")
    subjects, devices = spark.createDataFrame([(1,), (9,)], "user_id long"), spark.createDataFrame([("X",)], "idfv string")
    assert erase_stored(table, subjects, devices, rule) == set()
    table.publish(spark.createDataFrame(rows, "ds date, user_id long, idfv string, email string"))
    before = {r.ds: r.path for r in table.live().collect()}
    assert erase_stored(table, subjects, devices, rule) == {DAYS[0], DAYS[2]}
    live = {r.ds: r.path for r in table.live().collect()}
    assert live[DAYS[1]] == before[DAYS[1]] and set(before.values()) - set(live.values()) == {r.path for r in table.superseded().collect()}
    for path in live.values():
        assert spark.read.parquet(path).filter("email = 'one@mail.test'").count() == 0
    assert table.read().filter(F.col("email") == "two@mail.test").count() == 2
    assert table.read().count() == (3 if "delete" in rule else 5)
    assert erase_stored(table, subjects, devices, rule) == set()
    assert {r.ds: r.path for r in table.live().collect()} == live
