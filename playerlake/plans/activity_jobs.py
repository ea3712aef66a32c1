"""Activity jobs: sessions, device days and dimension, identity, actives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.operators import acquisition as acq
from playerlake.operators import identity as ident
from playerlake.operators import kpis
from playerlake.operators import sessions as ses
from playerlake.plans import base
from playerlake.sources.records import read_records
from playerlake.sources.tables import Tables

FIRST_DAY = "2026-01-01"
REPORT_DAY = "2026-06-30"


def device_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per app device with install day and time and last activity."""
    return base.app_devices(Tables(spark, data_dir))


def classify_device_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """OS family and device type of each device model string."""
    return ses.classify_device_models(Tables(spark, data_dir).client_events)


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web play sessions per account from games played, 20-minute gaps."""
    return ses.web_sessions(Tables(spark, data_dir).game_plays)


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: first and last app event and the event count."""
    return ses.user_day_activity(Tables(spark, data_dir).client_events)


def events_in_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: time, count and days of the device sessions it appears in."""
    s, tagged = base.app_sessions(Tables(spark, data_dir))
    return ses.events_in_sessions(s, tagged)


def rolling_active_users(spark: SparkSession, data_dir: str, start: str = FIRST_DAY,
                         end: str = REPORT_DAY) -> DataFrame:
    """Distinct active devices per day and over the trailing 30 days."""
    ev = Tables(spark, data_dir).client_events.select("idfv", "event_day")
    return kpis.rolling_active(ev, spark, start, end)


def retention_by_report_day(spark: SparkSession, data_dir: str, start: str = FIRST_DAY,
                            end: str = REPORT_DAY) -> DataFrame:
    """Cohort size and actives on each report day for installs 1, 7 and 30 days earlier."""
    t = Tables(spark, data_dir)
    return kpis.retention_by_report_day(base.app_devices(t), base.app_device_days(t), spark, start, end)


def identity_mapping_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device identity map: (idfv, id, id_type) with first-seen time."""
    return base.id_map(Tables(spark, data_dir))


def identifier_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen time of each distinct identifier combination."""
    return ident.identifier_combos(Tables(spark, data_dir).client_events)


def first_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """First account per device and first device per account."""
    return ident.first_links(Tables(spark, data_dir).client_events)


def enrich_hardware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release date and hardware of every device model seen in the app, from the catalog."""
    return ident.enrich_hardware(Tables(spark, data_dir).client_events, read_records(spark, data_dir, "device_catalog"))


def linked_accounts(spark: SparkSession, data_dir: str, max_accounts: int = 20) -> DataFrame:
    """Groups of accounts connected through shared devices, with banned members and deposits."""
    t = Tables(spark, data_dir)
    return ident.linked_accounts(base.id_map(t), t.players, t.ledger, max_accounts)


def registration_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """App or web signup of each account from its first login."""
    t = Tables(spark, data_dir)
    return ident.registration_origin(t.players, t.logins)


def deposits_withdrawals_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit and withdrawal app events, once per event id."""
    return acq.money_events(Tables(spark, data_dir).client_events)


def device_totals(events: DataFrame) -> DataFrame:
    """Per device: event count and first and last event time."""
    return events.filter(F.col("idfv").isNotNull()).groupBy("idfv").agg(
        F.count("*").alias("events"), F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"))
