"""Jobs that follow stored contracts, catalogs, tickets, choices and cluster centres, on rows with known results."""

import datetime as dt
from decimal import Decimal

from playerlake.operators import features, identity, ledger
from playerlake.sources.records import KINDS
from playerlake.sources.tables import SCHEMAS

at = lambda text: dt.datetime.fromisoformat(text)


def records(spark, kind, rows):
    return spark.createDataFrame(rows, KINDS[kind][1])


def entries(spark, rows):
    """SIGNUP rows from (user, time, amount)."""
    names = [c.split()[0] for c in SCHEMAS["ledger"].split(", ")]
    full = [{"int_trans_id": i, "user_id": u, "trans_date": at(t), "trans_type": "SIGNUP", "amount": None if a is None else Decimal(a)} for i, (u, t, a) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in full], SCHEMAS["ledger"])


def test_partners_earn_by_their_contracts(spark):
    """Two codes of one partner add up; a code without a contract and players without a partner earn nothing."""
    terms = records(spark, "partner_terms", [("a", "One", "Main", 0.1, None, False), ("b", "Two", "Main", 0.5, 4, True), ("c", "Two", "Main", 0.25, 4, True)])
    sent = records(spark, "referrals", [(1, "a", None), (2, "b", "x"), (3, "c", "y"), (4, "gone", "z")])
    rows = [(1, "2026-01-01 10:00", -10), (1, "2026-01-01 23:59", -5), (1, "2026-01-02 00:00", -1), (2, "2026-01-01 10:00", -2), (3, "2026-01-01 10:00", -4),
            (3, "2026-01-02 10:00", 4), (4, "2026-01-01 10:00", -9), (5, "2026-01-01 10:00", -9), (2, "2026-01-01 11:00", None), (2, "2026-01-03 11:00", 0)]
    found = {(r.event_day.day, r.partner): tuple(r)[2:] for r in ledger.partner_payouts(entries(spark, rows), sent, terms).collect()}
    assert found == {(1, "One"): (1, 15, 1.5, 0), (2, "One"): (1, 1, 0.1, 0), (1, "Two"): (2, 6, 2.0, 24)}


def test_hardware_matches(spark):
    """By any code, without the brand, for variants with up to two characters more; a short code is no match for a trimmed name."""
    entry = lambda i, code=None, name=None, oem=None, released="2020 Jan", cpu=None: (i, f"brand{i}", "m", code, name, oem, released, None, cpu, None, None)
    catalog = records(spark, "device_catalog", [entry(1, "AB-123", cpu=5.0), entry(2, "AB 123", released="2019 May"), entry(3, name="Maker Phone 1,2"), entry(4, oem="Fire 8"),
                                                entry(5, "1"), entry(6, "AB-123XY", released="bad")])
    models = ["AB-123", "ab-123x", "AB-123XYZ", "AB-123QQQ", "Phone1,2", "Phone11,2", "Kind Fire 8", "Tab 10", None, ""]
    found = {r.device_model: (r.brand, r.release_date, r.cpu_speed) for r in identity.enrich_hardware(spark.createDataFrame([(m,) for m in models], "device_model string"), catalog).collect()}
    second, january, nothing = ("brand2", dt.date(2019, 5, 1), None), dt.date(2020, 1, 1), (None, None, None)
    assert found == {"AB-123": second, "ab-123x": second, "AB-123XYZ": ("brand6", None, None), "AB-123QQQ": nothing, "Phone1,2": ("brand3", january, None), "Phone11,2": nothing,
                     "Kind Fire 8": ("brand4", january, None), "Tab 10": nothing, "": nothing}


def test_labels_end_before_the_horizon(spark):
    names = [c.split()[0] for c in SCHEMAS["players"].split(", ")]
    player = lambda i, day: tuple({"user_id": i, "username": "u", "real_money_date": at(day)}.get(n) for n in names)
    players = spark.createDataFrame([player(1, "2026-01-01 23:00"), player(2, "2026-01-31 10:00"), player(3, "2026-02-01"), player(4, "2026-01-05")], SCHEMAS["players"])
    rows = [(1, "2026-01-01 01:00", -1), (1, "2026-01-02 00:00", None), (1, "2026-01-31 00:00", -9), (2, "2026-03-01 23:59", -2), (2, "2026-03-02", -9), (2, "2026-01-30", -9), (3, "2026-02-02", -9)]
    found = [tuple(r) for r in features.deposit_labels(players, entries(spark, rows), "2026-01-01", "2026-02-01").drop("ftd_date").orderBy("user_id").collect()]
    assert found == [(1, 1, 0, 1), (2, 1, 1, 2), (4, 0, 0, 0)]
