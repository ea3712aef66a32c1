"""Feature jobs: cohorts, labels and feature groups for the player models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.functions.columns import canonical_name
from playerlake.operators import features as fe
from playerlake.operators import sessions as ses
from playerlake.operators.identity import enrich_hardware
from playerlake.plans import base
from playerlake.sources.records import read_records
from playerlake.sources.tables import Tables

WINDOW_START = "2026-05-01"
WINDOW_END = "2026-05-31"  # the first day of the churn labels
LAST_FEATURE_DAY = "2026-05-30"
LABEL_END = "2026-06-30"
FTD_START, FTD_END = "2026-03-01", "2026-04-01"


def _veterans(t: Tables) -> DataFrame:
    return fe.veteran_cohort(t.players, t.game_plays, WINDOW_START, 30, 30)


def _ftd_cohort(t: Tables) -> DataFrame:
    return fe.anchor_cohort(t.players, "user_id", "real_money_date", FTD_START, FTD_END)


def _device_cohort(t: Tables) -> DataFrame:
    return fe.device_cohort(base.app_devices(t), FTD_START, FTD_END)


def anchor_cohort(spark: SparkSession, data_dir: str, start: str = FTD_START, end: str = FTD_END) -> DataFrame:
    """Accounts registered in the range, anchored at registration."""
    return fe.anchor_cohort(Tables(spark, data_dir).players, "user_id", "createdate", start, end)


def veteran_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Established accounts active in the observation window."""
    return _veterans(Tables(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for veterans with no game in the 30 days after the window."""
    t = Tables(spark, data_dir)
    return fe.churn_labels(_veterans(t), t.game_plays, WINDOW_END, LABEL_END)


def retention_revenue_labels(spark: SparkSession, data_dir: str, start: str = "2026-01-01", end: str = "2026-06-01") -> DataFrame:
    """Training labels of new depositors: whether they still entered tournaments within 30 days, and their fees in them."""
    t = Tables(spark, data_dir)
    return fe.deposit_labels(t.players, t.ledger, start, end)


def window_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry fees in the first 1, 3 and 7 days after first deposit."""
    t = Tables(spark, data_dir)
    return fe.window_revenue(_ftd_cohort(t), base.ledger_platform(t))


def event_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """App activity of March installs over their first week."""
    t = Tables(spark, data_dir)
    return fe.event_activity(_device_cohort(t), t.client_events)


def money_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposit and withdrawal recency, frequency and amounts to a week after first deposit."""
    t = Tables(spark, data_dir)
    return fe.money_rfm(_ftd_cohort(t), t.ledger)


def prior_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits before install by accounts already linked to each new device."""
    t = Tables(spark, data_dir)
    return fe.prior_spend(_device_cohort(t), base.id_map(t), t.ledger)


def lapse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between play days of veteran accounts this year."""
    t = Tables(spark, data_dir)
    return fe.lapse_history(_veterans(t), t.game_plays, "2026-01-01", LABEL_END)


def _app_pairs(t: Tables) -> DataFrame:
    s, tagged = base.app_sessions(t)
    return ses.account_sessions(s, tagged)


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web and app session statistics of veterans in the window."""
    t = Tables(spark, data_dir)
    return fe.session_features(_veterans(t), ses.web_sessions(t.game_plays), _app_pairs(t), WINDOW_START, WINDOW_END)


def game_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per game type and the favourite type of veterans in the window."""
    t = Tables(spark, data_dir)
    return fe.game_mix(_veterans(t), t.game_plays, WINDOW_START, WINDOW_END)


def entry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free, paid and unpaid entries and fee statistics of veterans in the window."""
    t = Tables(spark, data_dir)
    return fe.entry_features(_veterans(t), t.game_plays, t.tournaments, t.ledger, WINDOW_START, WINDOW_END)


def balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last balances of veterans in the window."""
    t = Tables(spark, data_dir)
    return fe.balance_features(_veterans(t), t.ledger, WINDOW_START, WINDOW_END)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-of-day and calendar features of the first deposit."""
    t = Tables(spark, data_dir)
    return fe.time_features(_ftd_cohort(t), t.players)


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Username and email shape and ban timing of every account."""
    return fe.profile_features(Tables(spark, data_dir).players)


def onboarding_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tutorial progress and first bonus of March installs in their first week."""
    t = Tables(spark, data_dir)
    return fe.onboarding_features(_device_cohort(t), t.client_events)


def platform_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-time and fee shares per platform of veterans in the window."""
    t = Tables(spark, data_dir)
    return fe.platform_shares(_veterans(t), ses.web_sessions(t.game_plays), _app_pairs(t),
                              base.ledger_platform(t), WINDOW_START, WINDOW_END)


def preference_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day shares of games for players with at least 50 games."""
    return fe.preference_vectors(Tables(spark, data_dir).game_plays)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise min-max scaled hour preference vectors."""
    return fe.scale_features(preference_vectors(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes, digits-only zips and null shares of the profile."""
    return fe.encode_features(Tables(spark, data_dir).players)


def veteran_features(t: Tables, as_of: str = WINDOW_END) -> DataFrame:
    """The churn model's input row per veteran: every veteran feature group."""
    cohort = _veterans(t)
    w = ses.web_sessions(t.game_plays)
    groups = {
        "entries": (fe.entry_features(cohort, t.game_plays, t.tournaments, t.ledger, WINDOW_START, WINDOW_END), None),
        "mix": (fe.game_mix(cohort, t.game_plays, WINDOW_START, WINDOW_END), None),
        "balance": (fe.balance_features(cohort, t.ledger, WINDOW_START, WINDOW_END), None),
        "lapses": (fe.lapse_history(cohort, t.game_plays, "2026-01-01", LAST_FEATURE_DAY), None),
        "sessions": (fe.session_features(cohort, w, _app_pairs(t), WINDOW_START, WINDOW_END), None),
        "profile": (fe.profile_features(t.players).select("user_id", "username_len", "username_digits",
                                                          "email_local_len", "email_dots", "banned_days"), None),
    }
    return fe.assemble_features(cohort, "user_id", groups, as_of=as_of)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model-input row per veteran joining all feature groups, nulls as 0."""
    return veteran_features(Tables(spark, data_dir))


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per March-install device: platform, model, hardware and its age at install, tracker network and first-week activity."""
    t = Tables(spark, data_dir)
    cohort = _device_cohort(t)
    dims = base.app_devices(t).select("idfv", "platform", "device_type", "device_model")
    hardware = enrich_hardware(dims, read_records(spark, data_dir, "device_catalog"))
    first = base.first_installs(t).select(F.col("synthetic_id").alias("idfv"), "network_name")
    act = fe.event_activity(cohort, t.client_events)
    j = cohort.join(dims, "idfv", "left").join(hardware, "device_model", "left").join(first, "idfv", "left").join(act, "idfv", "left")
    side = lambda n: F.split_part("display_resolution", F.lit("x"), F.lit(n)).try_cast("int")
    organic = F.col("network_name").isNull() | (F.lower("network_name") == "unattributed")
    return j.select("idfv", "platform", "device_type", "device_model",
                    F.regexp_extract("device_model", r"([0-9]+)", 1).try_cast("int").alias("model_generation"),
                    F.datediff("install_day", "release_date").alias("model_age_days"), "cpu_speed", "display_diagonal_mm", (side(1) * side(2)).alias("pixels"),
                    F.when(~organic, canonical_name("network_name", network=True)).alias("network"), F.when(organic, 1).otherwise(0).alias("organic"),
                    "events", "span_s", "days_played")
