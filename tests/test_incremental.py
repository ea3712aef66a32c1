"""Incremental runs equal a full rebuild: sessions stitched batch by batch,
the identity map merged batch by batch, and money events appended once."""

import datetime as dt

from pyspark.sql import functions as F

from playerlake.operators import acquisition as acq
from playerlake.operators import identity as ident
from playerlake.operators import maintenance as mt
from playerlake.operators import sessions as ses
from playerlake.sources.tables import read_table

from helpers import same_rows

CUTS = [dt.datetime(2026, 2, 15), dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 20), dt.datetime(2026, 6, 25)]


def batches(events):
    bounds = [None] + CUTS + [None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") < F.lit(hi))
        yield events.filter(cond)


def test_stitched_batches_equal_full_sessions(spark, sf001):
    ev = read_table(spark, sf001, "client_events")
    stored = None
    for b in batches(ev):
        fresh, _ = ses.device_sessions(b, drop_zero=False)
        fresh = fresh.select(*ses.SESSION_COLUMNS)
        stored = fresh if stored is None else ses.stitch_sessions(stored, fresh)
        stored = stored.checkpoint()
    inc = stored.filter(F.col("duration_s") > 0).select("idfv", "start_ts", "end_ts", "event_day")
    full, _ = ses.device_sessions(ev)
    assert same_rows(inc.collect(), full.select("idfv", "start_ts", "end_ts", "event_day").collect())


def test_identity_map_merged_batch_by_batch_equals_rebuild(spark, sf001):
    ev = read_table(spark, sf001, "client_events")
    target = None
    for b in batches(ev):
        m = ident.identity_map(b)
        target = m if target is None else ident.merge_first_seen(target, m)
    assert same_rows(target.collect(), ident.identity_map(ev).collect())
    again = ident.merge_first_seen(target, ident.identity_map(ev))
    assert again.count() == target.count()


def test_money_events_appended_once(spark, sf001):
    ev = read_table(spark, sf001, "client_events")
    target = None
    for b in batches(ev):
        fresh = acq.money_events(b)
        target = fresh if target is None else target.unionByName(mt.append_new(target, fresh, ["event_id"]))
    assert target.count() == target.select("event_id").distinct().count()
    assert mt.append_new(target, acq.money_events(ev), ["event_id"]).count() == 0
