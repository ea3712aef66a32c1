"""Hand-made boundary cases for the operators, with odd rows included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playerlake.operators import acquisition as acq
from playerlake.operators import kpis, ledger, maintenance, quality, sessions
from playerlake.sources import feeds, landed
from playerlake.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def events(spark, rows):
    """Events from (idfv, seconds after T0, user_id) with the other columns blank."""
    data = [(f"e{i}", ts(s), ts(s).date(), "game_start", idfv, user, None, None, None, None, "ios",
             "iPhone15,3", "US", None, None, ts(s)) for i, (idfv, s, user) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMAS["client_events"])


def test_app_sessions_split_strictly_over_gap_and_drop_zero_length(spark):
    ev = events(spark, [("D1", 0, None), ("D1", 900, None), ("D1", 1801, None)])
    s, _ = sessions.device_sessions(ev)
    rows = [(r.start_ts, r.end_ts) for r in s.collect()]
    assert rows == [(ts(0), ts(900))]
    ev_web = spark.createDataFrame([(1, 7, 1, 1, ts(0), None), (2, 7, 1, 1, ts(900), None), (3, 7, 1, 1, ts(1801), None)],
                                   SCHEMAS["game_plays"])
    w = sessions.web_sessions(ev_web, gap_seconds=900).orderBy("session").collect()
    assert [(r.start_time, r.end_time, r.duration_seconds) for r in w] == [(ts(0), ts(900), 900), (ts(1801), ts(1801), 0)]


def brute_sessions(times, gap):
    out, start, prev = [], None, None
    for t in sorted(times):
        if prev is None or t - prev > gap:
            if start is not None:
                out.append((start, prev))
            start = t
        prev = t
    out.append((start, prev))
    return out


def test_bucketed_sessionization_matches_brute_force_across_buckets(spark):
    # Gaps around the limit, repeated instants and sessions spanning many buckets.
    secs = [0, 0, 100, 1000, 1900, 1900, 2801, 2802, 9000, 9900, 10801, 20000, 20000, 20900]
    ev = events(spark, [("D1", s, None) for s in secs] + [("D2", s * 2, None) for s in secs])
    tagged = sessions.assign_sessions(ev, ["idfv"], "event_time", 900, bucket_seconds=600)
    got = (tagged.groupBy("idfv", "session_start_us").agg(F.min("event_time").alias("a"), F.max("event_time").alias("b"))
           .collect())
    for dev, mult in (("D1", 1), ("D2", 2)):
        mine = sorted(((r.a - T0).total_seconds(), (r.b - T0).total_seconds()) for r in got if r.idfv == dev)
        assert mine == brute_sessions([s * mult for s in secs], 900)


def test_stitching_merges_overlapping_and_adjoining_sessions(spark):
    cols = "idfv string, start_ts timestamp_ntz, end_ts timestamp_ntz, event_day date, device_model string"
    stored = spark.createDataFrame([("D1", ts(0), ts(600), T0.date(), "iPhone")], cols)
    fresh = spark.createDataFrame([("D1", ts(300), ts(1200), T0.date(), "iPhone"),
                                   ("D1", ts(2100), ts(2200), T0.date(), "iPhone"),
                                   ("D1", ts(5000), ts(5100), T0.date(), "iPhone")], cols)
    out = sessions.stitch_sessions(stored, fresh).orderBy("start_ts").collect()
    assert [(r.start_ts, r.end_ts) for r in out] == [(ts(0), ts(2200)), (ts(5000), ts(5100))]


def ledger_rows(spark, rows):
    """Ledger rows from (id, user, seconds, type, amount, client_id, product_id, description)."""
    data = [(i, u, ts(s), t, None if a is None else Decimal(str(a)), Decimal("0"), Decimal("0"), Decimal("0"),
             Decimal("0"), p, c, d) for (i, u, s, t, a, c, p, d) in rows]
    return spark.createDataFrame(data, SCHEMAS["ledger"])


def test_user_day_platform_net_revenue_splits_winnings_by_fees(spark):
    clients = spark.createDataFrame([(1, None, "web", "windows"), (2, "phone", "skill-app", "ios")], SCHEMAS["client_apps"])
    tours = spark.createDataFrame([], SCHEMAS["tournaments"])
    lg = ledger_rows(spark, [(1, 5, 0, "SIGNUP", -30, 1, None, None), (2, 5, 10, "SIGNUP", -10, 2, None, None),
                             (3, 5, 20, "WINNINGS", 20, 1, None, None),
                             (4, 6, 0, "WINNINGS", 5, 1, None, None), (5, 6, 5, "SIGNUP", None, 1, None, None)])
    rows = {r.user_id: r for r in ledger.user_day(ledger.with_platform(lg, clients, tours)).collect()}
    assert rows[5].nar_desktop == 15.0 and rows[5].nar_app == 5.0 and rows[5].nar_moweb is None
    assert rows[6].cef_all == 0 and rows[6].nar_desktop is None and rows[6].nar_all == -5.0


def test_as_of_entry_takes_event_at_the_same_instant(spark):
    # Ledger times are Eastern; 13:00 Eastern is 10:00 Pacific.
    lg = ledger_rows(spark, [(1, 42, 3 * 3600, "SIGNUP", -5, None, None, None)])
    ev = events(spark, [("DEV_B", 0, " 42 "), ("DEV_A", 0, "42"), ("DEV_C", 3600, "42")])
    out = ledger.attribute_entries(lg, ev).collect()
    assert [(r.idfv, r.attributed_by) for r in out] == [("DEV_A", "asof")]


def test_last_click_excludes_click_at_install_instant(spark):
    ins = spark.createDataFrame([(1, "app", "ios", ts(100), "IDFA1", None, None, None)],
                                "feed_row_id bigint, app_name string, platform string, install_date timestamp_ntz, "
                                "idfa string, idfv string, adid string, android_id string")
    clicks = spark.createDataFrame([("app", "ios", "IDFA1", None, ts(100), "N1", "c"), ("app", "ios", "IDFA1", None, ts(50), "N2", "c")],
                                   "app_name string, platform string, id1 string, id2 string, click_date timestamp_ntz, "
                                   "network_name string, campaign string")
    out = acq.last_click(ins, clicks).collect()
    assert [(r.click_date, r.network_name) for r in out] == [(ts(50), "N2")]


def test_horizons_have_no_lower_bound_and_retention_is_exact_day(spark):
    d0 = dt.date(2026, 3, 1)
    devices = spark.createDataFrame([("D1", d0)], "idfv string, install_day date")
    deps = spark.createDataFrame([("D1", d0 + dt.timedelta(days=3), 10.0)], "idfv string, event_day date, amount double")
    h = acq.horizon_metrics(devices, deps).first()
    assert (h.deposits_d1, h.deposits_d7, h.deposits_d30) == (0.0, 10.0, 10.0)
    days = spark.createDataFrame([("D1", d0 + dt.timedelta(days=3))], "idfv string, event_day date")
    r = acq.retention_flags(devices, days, "2026-03-10").first()
    assert (r.retained_d1, r.retained_d7, r.retained_d30) == (0, 0, None)


def test_rolling_active_counts_through_day_29(spark):
    act = spark.createDataFrame([("D1", dt.date(2026, 1, 1)), ("D1", dt.date(2026, 1, 1)), (None, dt.date(2026, 1, 2))],
                                "idfv string, event_day date")
    out = {r.event_day: r.active_30d for r in kpis.rolling_active(act, spark, "2026-01-01", "2026-02-05").collect()}
    assert out[dt.date(2026, 1, 30)] == 1 and out[dt.date(2026, 1, 31)] == 0


def test_upsert_recent_keeps_old_versions_and_replace_range_clears_empty_scope(spark):
    cols = "k int, t timestamp_ntz, v string"
    target = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "old"), (2, dt.datetime(2026, 5, 20), "recent")], cols)
    batch = spark.createDataFrame([(1, dt.datetime(2026, 6, 1), "new1"), (2, dt.datetime(2026, 6, 1), "new2")], cols)
    out = sorted((r.k, r.v) for r in maintenance.upsert_recent(target, batch, "k", "t", "2026-06-01 00:00:00", 90).collect())
    assert out == [(1, "new1"), (1, "old"), (2, "new2")]
    scope = F.col("t") >= F.lit("2026-05-01").cast("timestamp_ntz")
    empty = batch.limit(0)
    assert maintenance.replace_range(target, empty, scope).count() == 1
    assert maintenance.replace_range(target, empty, scope, skip_empty=True).count() == 2


def test_keyless_merge_is_null_safe_and_idempotent(spark):
    cols = "a string, b int"
    target = spark.createDataFrame([("x", None)], cols)
    batch = spark.createDataFrame([("x", None), ("y", 1), ("y", 1)], cols)
    once = maintenance.merge_keyless(target, batch)
    assert once.count() == 2
    assert maintenance.merge_keyless(once, batch).count() == 2


def test_load_audit_reject_score(spark):
    good = "1~2~deposit~10.00~USD~2026-01-01 00:00:00~2026-01-01 00:00:00~ok"
    lines = [("landing/app_data/2026-01-01/00/wallet_events/f.csv", 1, T0, i + 1, good) for i in range(99)]
    lines.append(("landing/app_data/2026-01-01/00/wallet_events/f.csv", 1, T0, 100, "1~x~deposit~10~USD~bad~~"))
    a = landed.load_audit(spark.createDataFrame(lines, SCHEMAS["import_lines"])).first()
    assert (a.accepted, a.rejected) == (99, 1)
    assert round(a.reject_score, 3) == 1.005 and a.passed is False


def test_landed_line_validation(spark):
    rows = ["5~tok~~ios~2026-02-30 10:00:00", "5~idfv~tok~ios~2026-02-03 10:00:00", "5~idfv~tok~ios~2026-02-03 10:00:00~",
            "~idfv~tok~ios~2026-02-03 10:00:00"]
    lines = spark.createDataFrame([("landing/x/device_tokens/a.csv", 1, T0, i + 1, r) for i, r in enumerate(rows)],
                                  SCHEMAS["import_lines"])
    bad = sorted(r.line_no for r in landed.quarantine(lines).collect())
    assert bad == [1, 3, 4]


def test_install_payload_alias_and_polymorphic_fields(spark):
    payload = ('{"install_date_adjusted": 1767225600, "install_click_date_adjusted": "", '
               '"attribution_network_name": "Net", "attribution_campaign": "C1", '
               '"attribution_site": {"site_id": "s9"}, "attribution_creative": "{\\"creative\\": \\"cr2\\"}", '
               '"install_original_request": "cp_1=a&cp_value1=b&campaignid=77", '
               '"install_devices_ids": {"idfa": "00000000-0000-0000-0000-000000000000", '
               '"idfv": "abcdefab-cdef-abcd-efab-cdefabcdefab", "adid": ""}}')
    f = spark.createDataFrame([(1, "f", T0, "app", "ios", payload)], SCHEMAS["install_feed"])
    r = feeds.flatten_installs(f).first()
    assert r.request_cp_value1 == "b" and r.request_campaign_id == "77"
    assert r.site_id == "s9" and r.creative_id == "cr2"
    assert r.idfa is None and r.idfv == "ABCDEFAB-CDEF-ABCD-EFAB-CDEFABCDEFAB" and r.adid is None
    assert r.install_date == dt.datetime(2026, 1, 1) and r.click_date is None


def test_completeness_expects_23_hours_on_spring_change(spark):
    ev = events(spark, [("D1", 0, None)])
    out = {r.grp: r.expected for r in quality.check_completeness(ev, "event_time", spark, "2024-03-09", "2024-11-04").collect()}
    assert out["2024-03-10"] == 23 and out["2024-11-03"] == 24 and out["2024-03-09"] == 24


GOLDEN = [
    ([1, 3, -1000, 6, -9], -999, -199.8, -504.5, 1, 4.5, 447.3608),
    ([1, 3, -1000, 6, -9, 7], -992, -165.3333, -9, 2, 6, 408.9414),
    ([1, 3, -1000, 6, -9, 7, 7], -985, -140.7143, -9, 3, 7, 378.9506),
    ([1, 3, -1000, 6, -9, 7, 7, 8], -977, -122.125, -4, 4.5, 7, 354.758),
    ([2, 1.9, 2.1, 1.98, 2.01], 9.99, 1.998, 1.94, 2, 2.055, 0.0716),
]


def test_cash_kpis_platform_rows_and_all(spark):
    clients = spark.createDataFrame([(1, None, "web", None), (2, "phone", "skill-lite", "ios")], SCHEMAS["client_apps"])
    tours = spark.createDataFrame([], SCHEMAS["tournaments"])
    lg = ledger_rows(spark, [(1, 5, 0, "DEPOSIT", 60, 1, None, None), (2, 5, 10, "Deposit-Wallet", 50, 2, None, None),
                             (3, 5, 20, "SIGNUP", -10, 2, None, None)])
    out = {r.platform: r for r in kpis.cash_kpis(ledger.with_platform(lg, clients, tours)).collect()}
    assert set(out) == {"desktop", "all"}
    assert out["all"].depositors_100 == 1 and out["desktop"].depositors_100 == 0
    assert out["all"].fees == Decimal("10.00") and out["desktop"].margin is None


def test_as_of_carries_across_hour_buckets_and_falls_back(spark):
    # Entries at 12:00 and 09:00 Eastern are 09:00 and 06:00 Pacific; events are Pacific.
    lg = ledger_rows(spark, [(1, 42, 2 * 3600, "SIGNUP", -5, None, None, None),
                             (2, 42, -1 * 3600, "SIGNUP", -5, None, None, None)])
    ev = events(spark, [("DEV_EARLY", -2 * 3600 + 60, "42"), ("DEV_LATE", 5 * 3600, "42"), ("DEV_LATE", 6 * 3600, "42")])
    out = {r.int_trans_id: (r.idfv, r.attributed_by) for r in ledger.attribute_entries(lg, ev).collect()}
    assert out[1] == ("DEV_EARLY", "asof")
    assert out[2] == ("DEV_LATE", "fallback")
