"""Shared derived inputs of the jobs, built from the source tables.

Each helper returns a lazy DataFrame; a job that uses several of them gets
one plan, and Spark reuses the common exchanges where the keys line up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playerlake.operators import acquisition as acq
from playerlake.operators import identity as ident
from playerlake.operators import ledger as led
from playerlake.operators import sessions as ses
from playerlake.sources import feeds
from playerlake.sources.tables import Tables


def app_sessions(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(sessions, tagged events) of the app, 15-minute gap, zero-length dropped."""
    return t.memo("app_sessions", lambda: ses.device_sessions(t.client_events))


def app_device_days(t: Tables) -> DataFrame:
    return t.memo("app_device_days", lambda: ses.device_days(app_sessions(t)[0]))


def app_devices(t: Tables) -> DataFrame:
    return t.memo("app_devices", lambda: ses.device_dimension(app_device_days(t)))


def money_events(t: Tables) -> DataFrame:
    return t.memo("money_events", lambda: acq.money_events(t.client_events))


def deposit_events(t: Tables) -> DataFrame:
    from pyspark.sql import functions as F
    return money_events(t).filter(F.col("event_name") == "deposit")


def horizon(t: Tables) -> DataFrame:
    return t.memo("horizon", lambda: acq.horizon_metrics(app_devices(t), deposit_events(t)))


def retention(t: Tables, as_of: str) -> DataFrame:
    return acq.retention_flags(app_devices(t), app_device_days(t), as_of)


def id_map(t: Tables) -> DataFrame:
    return t.memo("id_map", lambda: ident.identity_map(t.client_events))


def flat_installs(t: Tables) -> DataFrame:
    return t.memo("flat_installs", lambda: feeds.flatten_installs(t.install_feed))


def installs(t: Tables) -> DataFrame:
    """De-duplicated tracker installs with their resolved device id."""
    def build():
        flat = feeds.dedupe_repulls(flat_installs(t))
        return ident.resolve_ids(flat, id_map(t), keep_columns=True).drop("matched_by")
    return t.memo("installs", build)


def first_installs(t: Tables) -> DataFrame:
    return t.memo("first_installs", lambda: acq.first_installs(installs(t)))


def touches(t: Tables) -> DataFrame:
    return t.memo("touches", lambda: feeds.clean_touches(t.touch_feed))


def spend(t: Tables) -> DataFrame:
    return t.memo("spend", lambda: feeds.clean_spend(t.spend_report))


def spend_rollup(t: Tables) -> DataFrame:
    return t.memo("spend_rollup", lambda: acq.spend_rollup(spend(t)))


def ledger_platform(t: Tables) -> DataFrame:
    return t.memo("ledger_platform", lambda: led.with_platform(t.ledger, t.client_apps, t.tournaments))
