"""The daily business report: metrics per app, their ratios, roll-ups, budgets and notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.functions.columns import is_cash_entry, on_days
from playerlake.operators import kpis
from playerlake.operators import ledger as led
from playerlake.operators import titles
from playerlake.plans import base
from playerlake.session import scratch_dir
from playerlake.sources.records import read_records
from playerlake.sources.store import SnapshotTable
from playerlake.sources.tables import Tables

REPORT_DAY = "2026-06-30"
FIRST_DAY = "2026-01-01"
#: The app whose events and money lie in tables of their own.
OWN_APP = "skill-app"
#: Report metrics with their column among the daily KPIs and their budget.
METRICS = {"bookings": ("transactional_bookings", "forecast_iap"), "ad_revenue": ("advertising_revenue", "forecast_ad"), "payers": ("payers", None)}


def ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per app and day: ad revenue of the three paying formats and in all."""
    return titles.title_revenue(Tables(spark, data_dir).title_events).drop("purchases")


def _own_app_kpis(t: Tables, start: str, end: str) -> DataFrame:
    """KPIs of the cash-game app: bookings are its entry fees times the day's margin of the game type; its impressions carry no price."""
    fees = base.ledger_platform(t).filter(is_cash_entry() & (F.col("platform") == "app")).withColumn("event_day", F.to_date("trans_date"))
    margin = led.game_margin(t.ledger, t.tournaments).select("event_day", "gametype_id", "margin")
    per_type = fees.groupBy("event_day", "gametype_id").agg(F.sum(-F.col("amount")).cast("double").alias("fees"))
    bookings = per_type.join(margin, ["event_day", "gametype_id"], "left").groupBy("event_day").agg(
        F.sum(F.col("fees") * F.coalesce("margin", F.lit(0.0))).alias("transactional_bookings"))
    actives = kpis.rolling_active(t.client_events.select("idfv", "event_day"), t.spark, start, end).select(
        "event_day", F.col("active_1d").alias("daily_active_users"), F.col("active_30d").alias("monthly_active_users"))
    installs = base.app_devices(t).groupBy(F.col("install_day").alias("event_day")).agg(F.count("*").alias("installs"))
    payers = base.deposit_events(t).filter("idfv is not null").groupBy("event_day").agg(F.countDistinct("idfv").alias("payers"))
    kept = kpis.retention_by_report_day(base.app_devices(t), base.app_device_days(t), t.spark, start, end).groupBy("event_day").agg(
        *[F.max(F.when(F.col("days") == n, F.col(c))).alias(f"day{n}_{name}") for n in kpis.HORIZONS for c, name in (("cohort", "installs"), ("retained", "retained"))])
    joined = actives
    for part in (bookings, installs, payers, kept):
        joined = joined.join(part, "event_day", "left")
    return joined.fillna(0).withColumns({"app_name": F.lit(OWN_APP), "advertising_revenue": F.lit(0.0)})


def _daily_kpis(t: Tables, start: str, end: str) -> DataFrame:
    revenue = titles.title_revenue(t.title_events).select("app_name", "event_day", F.col("purchases").alias("transactional_bookings"),
                                                          F.col("ad_revenue").alias("advertising_revenue"))
    siblings = titles.title_actives(t.title_events, start, end).join(revenue, ["app_name", "event_day"], "left").fillna(0)
    columns = ["app_name", "event_day", "transactional_bookings", "advertising_revenue", "daily_active_users", "monthly_active_users", "installs", "payers",
               *[f"day{n}_{k}" for n in kpis.HORIZONS for k in ("installs", "retained")]]
    return siblings.select(*columns).unionByName(_own_app_kpis(t, start, end).select(*columns))


def app_daily_kpis(spark: SparkSession, data_dir: str, start: str = FIRST_DAY, end: str = REPORT_DAY) -> DataFrame:
    """Per app and day, without gaps: bookings, ad revenue, daily and 30-day actives, installs, payers and day-N retention."""
    return _daily_kpis(Tables(spark, data_dir), start, end)


def app_report_ratios(spark: SparkSession, data_dir: str, start: str = "2026-01-14", end: str = REPORT_DAY) -> DataFrame:
    """Per app and day: retention rates, share of paying users, and seven-day bookings per active user with its change on the week before."""
    first = dt.date.fromisoformat(start) - dt.timedelta(days=13)
    return titles.report_ratios(app_daily_kpis(spark, data_dir, first.isoformat(), end), start)


def _metric_days(t: Tables, start: str, end: str) -> DataFrame:
    """(app_name, event_day, metric, value, budget) of every app, day and metric."""
    budgets = read_records(t.spark, t.data_dir, "forecast")
    days = _daily_kpis(t, start, end).join(budgets, ["app_name", "event_day"], "left")
    parts = [F.struct(F.lit(metric).alias("metric"), F.col(value).cast("double").alias("value"),
                      (F.col(budget) if budget else F.lit(None)).cast("double").alias("budget")) for metric, (value, budget) in METRICS.items()]
    return days.select("app_name", "event_day", F.explode(F.array(*parts)).alias("m")).select("app_name", "event_day", "m.*")


def hierarchy_rollup(spark: SparkSession, data_dir: str, start: str = "2026-01-29", end: str = REPORT_DAY) -> DataFrame:
    """Bookings, ad revenue and payers per day of every app, studio and group, against the mean of the same weekday in the four weeks before."""
    t = Tables(spark, data_dir)
    first = dt.date.fromisoformat(start) - dt.timedelta(days=28)
    daily = titles.roll_up(_metric_days(t, first.isoformat(), end), read_records(spark, data_dir, "app_groups"))
    return titles.against_weekdays(daily).filter(F.col("event_day") >= F.lit(start).cast("date"))


def _last_month(day: str) -> str:
    first = dt.date.fromisoformat(day).replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1).isoformat()


def month_to_date(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Per app and revenue metric: this month's daily mean against last month's and against budget; apps without an ad budget are flagged."""
    daily = _metric_days(Tables(spark, data_dir), _last_month(day), day).filter("metric != 'payers'")
    means = titles.month_means(daily.select(F.lit("app").alias("level"), F.col("app_name").alias("name"), "metric", "event_day", "value", "budget"), day)
    without = means.groupBy("name").agg((F.count(F.when(F.col("metric") == "ad_revenue", F.col("budget_mean"))) == 0).alias("no_ad_budget"))
    return means.join(without, "name").drop("level").withColumnRenamed("name", "app_name")


def _delivered(t: Tables) -> DataFrame:
    """Apps and days with any data."""
    siblings = t.title_events.select("app_name", F.to_date("event_time").alias("report_date"))
    return siblings.unionByName(t.client_events.select(F.lit(OWN_APP).alias("app_name"), F.col("event_day").alias("report_date"))).distinct()


def _notes(t: Tables, start: str, end: str) -> DataFrame:
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("report_date")
    expected = read_records(t.spark, t.data_dir, "app_groups").select("app_name", days)
    stored = read_records(t.spark, t.data_dir, "report_notes").filter(F.col("report_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return titles.pick_notes(titles.with_late_notes(stored, expected, _delivered(t)))


def pick_annotations(spark: SparkSession, data_dir: str, start: str = FIRST_DAY, end: str = REPORT_DAY) -> DataFrame:
    """Per app and report day with a note, the one to print; notes on late data follow what has arrived by now."""
    return _notes(Tables(spark, data_dir), start, end)


def _arrivals(t: Tables, day: str) -> DataFrame:
    """Rows of the day per source."""
    times = {"title_events": "event_time", "client_events": "event_time", "ledger": "trans_date"}
    counts = [getattr(t, name).filter(on_days(time, day)).agg(F.count("*").alias("n")).select(F.lit(name).alias("source"), F.col("n").alias("source_rows"))
              for name, time in times.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).withColumn("report_date", F.lit(day).cast("date"))


def daily_report(t: Tables, day: str) -> DataFrame:
    """Every level, name and metric on ``day``: value, weekday base, month and budget means, late data and the app's note."""
    today = F.lit(day).cast("date")
    first = min(_last_month(day), (dt.date.fromisoformat(day) - dt.timedelta(days=28)).isoformat())
    groups = read_records(t.spark, t.data_dir, "app_groups")
    daily = titles.roll_up(_metric_days(t, first, day), groups, ("value", "budget"))
    months = titles.month_means(daily.filter("metric != 'payers'"), day)
    key = ["level", "name", "metric"]
    report = titles.against_weekdays(daily).filter(F.col("event_day") == today).drop("event_day").join(months, key, "left")
    here = _delivered(t).filter(F.col("report_date") == today).withColumn("here", F.lit(1.0))
    apps = groups.select("app_name").join(here, "app_name", "left").select("app_name", F.lit("late").alias("metric"), today.alias("event_day"),
                                                                           F.when(F.col("here").isNull(), 1.0).otherwise(0.0).alias("value"))
    late = titles.roll_up(apps, groups).select("level", "name", (F.col("value") > 0).alias("late"))
    notes = _notes(t, day, day).select(F.lit("app").alias("level"), F.col("app_name").alias("name"), F.col("annotation").alias("note"))
    return report.join(late, ["level", "name"], "left").join(notes, ["level", "name"], "left").withColumn("late", F.coalesce("late", F.lit(False)))


def publish_report(t: Tables, root: str, day: str) -> dict[str, SnapshotTable]:
    """Store the day's report below ``root`` with the rows that each source delivered and the metrics that fell to zero; a rerun replaces the day.

    A source without rows doesn't stop the report: its apps are late in it, and ``arrivals`` names it.
    """
    stored = {name: SnapshotTable(t.spark, f"{root}/{name}", "report_date") for name in ("arrivals", "report", "dropouts")}
    date = dt.date.fromisoformat(day)
    stored["arrivals"].replace(_arrivals(t, day), [date])
    stored["report"].replace(daily_report(t, day).withColumn("report_date", F.lit(day).cast("date")), [date])
    yesterday = (date - dt.timedelta(days=1)).isoformat()
    values = _metric_days(t, yesterday, day).groupBy("app_name", "metric").agg(
        F.max(F.when(F.col("event_day") == F.lit(yesterday).cast("date"), F.col("value"))).alias("before"),
        F.max(F.when(F.col("event_day") == F.lit(day).cast("date"), F.col("value"))).alias("now"))
    stored["dropouts"].replace(values.filter("before > 0 and now = 0").select("app_name", "metric", "before", F.lit(day).cast("date").alias("report_date")), [date])
    return stored


def daily_report_job(spark: SparkSession, data_dir: str, day: str = REPORT_DAY, root: str | None = None) -> DataFrame:
    """Build and store the report of one day; returns it as stored."""
    stored = publish_report(Tables(spark, data_dir), root or scratch_dir(spark, "daily-report"), day)
    return stored["report"].read([dt.date.fromisoformat(day)]).drop("report_date").select(
        "level", "name", "metric", "day_value", "base", "change", "month_mean", "last_month_mean", "month_change", "budget_mean", "budget_gap", "late", "note")
