"""Tables that regular runs keep up to date, each run replacing only the days that it touched.

Every table lies below a root folder and is stored by day. A run that repeats, or that a lost
job left half done, ends in the same table: its days are recomputed and switched in one step.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.functions.columns import on_days
from playerlake.operators import crm
from playerlake.operators import ledger as led
from playerlake.operators import sessions as ses
from playerlake.session import scratch_dir
from playerlake.sources.store import SnapshotTable
from playerlake.sources.tables import Tables

SESSIONS = "idfv STRING, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, event_day DATE, device_model STRING"
DEVICE_DAYS = ("event_day DATE, idfv STRING, first_active TIMESTAMP_NTZ, last_active TIMESTAMP_NTZ, sessions BIGINT, "
               "play_duration_s BIGINT, platform STRING, device_type STRING, device_model STRING")
CASH = ", ".join(f"{c} DECIMAL(18,2)" for c in (*(f"cef_{p}" for p in led.PLATFORMS), "cef_all"))
FLOWS = ", ".join(f"{c} DECIMAL(18,2)" for c in ("pef", "winnings", "deposits", "withdrawals"))
REVENUE = ", ".join(f"nar_{p} DOUBLE" for p in (*led.PLATFORMS, "all"))
USER_DAYS = f"user_id BIGINT, event_day DATE, {CASH}, cgp BIGINT, fgp BIGINT, {FLOWS}, {REVENUE}"
MILESTONES = "ftd_time TIMESTAMP_NTZ, ftd_amount DECIMAL(18,2), ftd2_time TIMESTAMP_NTZ, ftd2_amount DECIMAL(18,2), tier STRING"


def session_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/device_sessions", "event_day", SESSIONS)


def device_day_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/device_days", "event_day", DEVICE_DAYS)


def user_day_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root}/user_days", "event_day", f"{USER_DAYS}, {MILESTONES}")


def days_from(first: dt.date, last: dt.date) -> set[dt.date]:
    return {first + dt.timedelta(days=i) for i in range((last - first).days + 1)}


def refresh_sessions(table: SnapshotTable, events: DataFrame, run_end: str, reread_hours: int = 27,
                     gap_seconds: int = 900) -> set[dt.date]:
    """One run over the events of the last ``reread_hours`` before ``run_end``; returns the days it replaced.

    Stored sessions that reach into those hours are extended by the fresh ones that continue
    them, the others are inserted. A session belongs to the day it began on, so a long one
    replaces that day as well. Sessions of a single event are kept, as a later one may extend them.
    """
    end = dt.datetime.fromisoformat(run_end)
    start = end - dt.timedelta(hours=reread_hours)
    recent = events.filter((F.col("event_time") >= F.lit(start).cast("timestamp_ntz")) & (F.col("event_time") < F.lit(end).cast("timestamp_ntz")))
    fresh, _ = ses.device_sessions(recent, gap_seconds=gap_seconds, drop_zero=False)
    stored = table.read()
    reaches = F.col("end_ts") >= F.lit(start - dt.timedelta(seconds=gap_seconds)).cast("timestamp_ntz")
    days = {r[0] for r in stored.filter(reaches).select("event_day").distinct().collect()} | days_from(start.date(), end.date())
    merged = ses.stitch_sessions(stored.filter(reaches), fresh, gap_seconds)
    columns = table.schema.names
    table.replace(merged.select(*columns).unionByName(table.read(days).filter(~reaches).select(*columns)), days)
    return days


def refresh_device_days(table: SnapshotTable, sessions: SnapshotTable, days: Iterable[dt.date] | None = None) -> None:
    """Recompute ``days`` (default: all) of the device-day table from the stored sessions."""
    table.replace(ses.device_days(ses.present_sessions(sessions.read(days))), days)


def refresh_user_days(table: SnapshotTable, t: Tables, first_day: str | None = None, last_day: str | None = None) -> None:
    """Recompute the account-day ledger from ``first_day`` to ``last_day``, by default of all days.

    Each row also has the account's first and second deposit and its loyalty tier of that month.
    """
    days, ledger = None, t.ledger
    if first_day:
        last_day = last_day or first_day
        days = days_from(dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day))
        ledger = ledger.filter(on_days("trans_date", first_day, last_day))
    milestones = led.deposit_milestones(led.with_platform(t.ledger, t.client_apps, t.tournaments)).drop("ftd_platform")
    tiers = led.loyalty_tiers(t.ledger).select("user_id", F.col("tier_month").alias("month"), "tier")
    rows = (led.user_day(led.with_platform(ledger, t.client_apps, t.tournaments)).withColumn("month", F.trunc("event_day", "month").cast("date"))
            .join(milestones, "user_id", "left").join(tiers, ["user_id", "month"], "left"))
    table.replace(rows.select(*table.schema.names), days)


def device_sessions_refresh(spark: SparkSession, data_dir: str, root: str | None = None, run_end: str | None = None) -> DataFrame:
    """The app-session table below ``root`` after an hourly run that ends at ``run_end``.

    Without ``run_end`` all history is loaded; without ``root`` into a new table.
    """
    table = session_table(spark, root or scratch_dir(spark, "sessions"))
    events = Tables(spark, data_dir).client_events
    if run_end:
        refresh_sessions(table, events, run_end)
    else:
        table.replace(ses.device_sessions(events, drop_zero=False)[0].select(*table.schema.names))
    return ses.present_sessions(table.read())


def device_day_refresh(spark: SparkSession, data_dir: str, root: str | None = None, run_end: str | None = None) -> DataFrame:
    """The device-day table below ``root`` after an hourly run, which replaces the days whose sessions changed.

    Without ``run_end`` all history is loaded; without ``root`` into new tables.
    """
    root = root or scratch_dir(spark, "device-days")
    sessions, table, days = session_table(spark, root), device_day_table(spark, root), None
    if run_end:
        days = refresh_sessions(sessions, Tables(spark, data_dir).client_events, run_end)
    else:
        device_sessions_refresh(spark, data_dir, root)
    refresh_device_days(table, sessions, days)
    return table.read()


def user_day_ledger(spark: SparkSession, data_dir: str, root: str | None = None, first_day: str | None = None,
                    last_day: str | None = None) -> DataFrame:
    """The account-day ledger below ``root`` after a run for some days, by default for all of a new table."""
    table = user_day_table(spark, root or scratch_dir(spark, "user-days"))
    refresh_user_days(table, Tables(spark, data_dir), first_day, last_day)
    return table.read().select(*table.schema.names[:-5])


def erase_stored(table: SnapshotTable, subjects: DataFrame, devices: DataFrame, rule: dict) -> set[dt.date]:
    """Erase subjects from a stored table by its ``rule`` (see :func:`playerlake.operators.crm.erase_subjects`); returns the days it rewrote.

    Only days that hold a subject are rewritten, all in one switch, so a repeated run changes nothing. The old versions
    of those days still hold the subjects until the storage owner removes what ``table.superseded()`` lists.
    """
    stored = table.read()
    if stored is None:
        return set()
    erased = lambda rows: crm.erase_subjects({"stored": rows}, subjects, devices, {"stored": rule})["stored"][0]
    filled = [F.count(c).alias(c) for c in rule.get("mask", {}).get("columns", ())]
    counts = lambda rows: rows.groupBy(F.col(table.day).alias("_day")).agg(F.count("*").alias("_rows"), *filled)
    days = {r["_day"] for r in counts(stored).subtract(counts(erased(stored))).collect()}  # one row per day
    if days:
        table.replace(erased(table.read(days)), days)
    return days
