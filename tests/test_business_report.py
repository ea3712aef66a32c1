"""Metrics per app equal brute force over small event sets, and the report states what the records say."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from playerlake.operators import titles
from playerlake.plans import report_jobs as jobs
from playerlake.sources.tables import SCHEMAS, Tables

from helpers import same_rows

DAY = dt.date(2026, 3, 1)
day = lambda n: DAY + dt.timedelta(days=n)
at = lambda n: dt.datetime.combine(day(n), dt.time(12))


def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["title_events"])


def test_revenue_counts_each_event_once_and_leaves_out_wrong_prices(spark):
    ad = lambda i, form, price, player=1: (i, at(0), "A", player, "ad_impression", None, f"net|1|US|{form}", price)
    rows = [ad("1", "Fullscreen", "USD|exact|2.0"), ad("2", "Fullscreen", "USD|exact|2.01"), ad("3", "Rewarded Video", "USD|exact|"), ad("4", "Banner", "USD|exact|5"),
            ad("5", "Native", "USD|exact|1"), ad("6", "Banner", "USD|exact|1", None), ad("7", "Banner", "x"), ad("8", "Banner", None), ad("4", "Banner", "USD|exact|5"),
            ("9", at(0), "A", 1, "purchase", Decimal(3), None, None), ("9", at(0), "A", 1, "purchase", Decimal(3), None, None), ("10", at(1), "B", 2, "session", None, None, None)]
    found = titles.title_revenue(events(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("A", DAY, 3.0, 2.0, 0.0, 5.0, 7.0)]


def test_actives_and_retention_equal_brute_force(spark):
    rng = random.Random(5)
    rows = [(str(i), at(rng.choice((rng.randrange(75), 0, 1, 31))), rng.choice("AB"), rng.choice([None, *range(12)]), rng.choice(("session", "session", "purchase")), None, None, None)
            for i in range(150)]
    seen = {}
    for _, time, app, player, name, *_ in rows:
        if player is not None:
            seen.setdefault((app, player), {}).setdefault(time.date(), set()).add(name)
    expected = []
    for app in "AB":
        own = [days for (a, _), days in seen.items() if a == app]
        for d in map(day, range(20, 61)):
            back = lambda n: d - dt.timedelta(days=n)
            expected.append((app, d, sum(d in s for s in own), sum(any(back(29) <= x <= d for x in s) for s in own), sum(min(s) == d for s in own),
                             sum("purchase" in s.get(d, ()) for s in own),
                             *[v for n in (1, 7, 30) for v in (sum(min(s) == back(n) for s in own), sum(min(s) == back(n) and d in s for s in own))]))
    found = titles.title_actives(events(spark, rows), day(20).isoformat(), day(60).isoformat()).collect()
    assert same_rows(found, expected)


def test_ratios_are_of_sums_and_zero_without_users(spark):
    """Bookings of 10 a day; 2 users a day in the first week, 5 in the second, none in the third."""
    counts = ", ".join(f"day{n}_{k} bigint" for n in (1, 7, 30) for k in ("installs", "retained"))
    kpis = spark.createDataFrame([("A", day(i), 10.0, u, min(u, 1), 4, 1, 0, 0, 0, 0) for i, u in enumerate([2] * 7 + [5] * 7 + [0] * 7)],
                                 f"app_name string, event_day date, transactional_bookings double, daily_active_users bigint, payers bigint, {counts}")
    found = {r.event_day: tuple(r)[2:] for r in titles.report_ratios(kpis, day(13).isoformat()).collect()}
    assert len(found) == 8
    assert found[day(13)] == pytest.approx((0.25, 0, 0, 0.2, 2.0, 5.0, -0.6))
    assert found[day(14)] == pytest.approx((0.25, 0, 0, 0, 70 / 30, 70 / 17, (70 / 30 - 70 / 17) / (70 / 17)))
    assert found[day(20)] == pytest.approx((0.25, 0, 0, 0, 0, 2.0, -1))


def test_groups_overlap_and_months_compare_daily_means(spark):
    groups = spark.createDataFrame([("A", "S", ["X", "Y", "X"]), ("B", "S", ["Y"]), ("C", "T", [])], "app_name string, studio string, groups array<string>")
    rows = [(a, day(i), "bookings", v, b) for i in (-28, 0, 1, 2) for a, v, b in (("A", 1.0, 4.0), ("B", 2.0, None), ("C", 4.0, 0.0), ("D", 8.0, None))]
    daily = titles.roll_up(spark.createDataFrame(rows, "app_name string, event_day date, metric string, value double, budget double"), groups, ("value", "budget"))
    values = {(r.level, r.name): (r.value, r.budget) for r in daily.filter("event_day = '2026-03-01'").collect()}
    assert values == {("app", "A"): (1, 4), ("app", "B"): (2, None), ("app", "C"): (4, 0), ("app", "D"): (8, None), ("studio", "S"): (3, 4), ("studio", "T"): (4, 0),
                      ("group", "X"): (1, 4), ("group", "Y"): (3, 4)}
    months = {(r.level, r.name): tuple(r)[3:] for r in titles.month_means(daily, "2026-03-02").collect()}
    assert months[("group", "Y")] == (3, 3, 0, 4, -0.25) and months[("app", "B")] == (2, 2, 0, None, None) and months[("app", "C")] == (4, 4, 0, 0, 0)


def test_notes(spark):
    """A manual note wins over late data, late data over other automatic notes; a late note goes once data is there."""
    note = lambda i, d, app, text, auto, hour=0: (i, day(d), app, text, auto, at(d + 1) + dt.timedelta(hours=hour))
    stored = spark.createDataFrame([note(1, 0, "A", "old", False), note(2, 0, "A", "new", False, 1), note(3, 0, "A", "spike", True, 2), note(4, 1, "A", titles.LATE_NOTE, True),
                                    note(5, 0, "B", "spike", True), note(6, 1, "B", "spike", True), note(7, 1, "B", "tie", True)],
                                   "note_id bigint, report_date date, app_name string, annotation string, is_auto boolean, created_time timestamp_ntz")
    expected = spark.createDataFrame([(a, day(d)) for a in "AB" for d in (0, 1)], "app_name string, report_date date")
    delivered = spark.createDataFrame([("A", day(1)), ("B", day(1))], expected.schema)
    found = {(r.app_name, r.report_date): r.annotation for r in titles.pick_notes(titles.with_late_notes(stored, expected, delivered)).collect()}
    assert found == {("A", day(0)): "new", ("B", day(0)): titles.LATE_NOTE, ("B", day(1)): "tie"}


def test_kpis_have_every_app_and_day(spark, sf001):
    kpis = jobs.app_daily_kpis(spark, sf001)
    assert kpis.count() == 5 * 181 == kpis.select("app_name", "event_day").distinct().count()
    assert kpis.filter("daily_active_users > monthly_active_users or day7_retained > day7_installs").count() == 0
    assert {r.app_name for r in kpis.filter("transactional_bookings > 0").select("app_name").distinct().collect()} == {r.app_name for r in kpis.select("app_name").distinct().collect()}


def test_a_rerun_replaces_the_report_of_its_day(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    for run in ("2026-06-29", "2026-06-30", "2026-06-30"):
        stored = jobs.publish_report(t, str(tmp_path), run)
    report = stored["report"].read()
    assert {(r.report_date.isoformat(), r["count"]) for r in report.groupBy("report_date").count().collect()} == {("2026-06-29", 33), ("2026-06-30", 33)}
    assert {r.source for r in stored["arrivals"].read().filter("source_rows > 0").collect()} == {"title_events", "client_events", "ledger"}
    today = report.filter("report_date = '2026-06-30'")
    rolled = jobs.hierarchy_rollup(spark, sf001).filter("event_day = '2026-06-30'")
    columns = ["level", "name", "metric", "day_value", "base", "change"]
    assert same_rows(today.select(columns).collect(), rolled.select(columns).collect())
    months = jobs.month_to_date(spark, sf001).select("app_name", "metric", "month_mean", "budget_gap")
    assert same_rows(today.filter("level = 'app' and metric != 'payers'").select("name", "metric", "month_mean", "budget_gap").collect(), months.collect())
    fell = stored["dropouts"].read()
    assert fell is None or fell.filter("before <= 0").count() == 0
