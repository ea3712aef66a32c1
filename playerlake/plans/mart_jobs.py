"""Reporting marts and composite runs built from the shared derived inputs:
install base, acquisition summaries and marts, the funnel, partner payouts,
realised value and player segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerlake.functions.columns import canonical_name, entry_fee, is_cash_entry, money, on_days
from playerlake.operators import acquisition as acq
from playerlake.operators import identity as ident
from playerlake.operators import kpis
from playerlake.operators import ledger as led
from playerlake.operators import scoring as sc
from playerlake.operators import sessions as ses
from playerlake.operators.features import platform_shares, preference_vectors, scale_features
from playerlake.plans import base
from playerlake.sources.records import read_records
from playerlake.sources.tables import Tables

REPORT_DAY = "2026-06-30"


# --- acquisition marts -------------------------------------------------------

def _install_base(t: Tables) -> DataFrame:
    """One row per app device: its paid install (latest click, then network
    name) or organic, with the first-party install time."""
    devices = base.app_devices(t).select("idfv", "install_day", "install_time")
    paid = base.installs(t).filter(F.col("synthetic_id").isNotNull() & ~acq.is_organic())
    best = paid.groupBy(F.col("synthetic_id").alias("idfv")).agg(F.max(F.struct(
        F.coalesce(F.col("click_date"), F.lit("1900-01-01").cast("timestamp_ntz")).alias("c"),
        F.col("network_name").alias("network_name"), F.col("app_name").alias("app_name"),
        F.col("platform").alias("tracker_platform"), F.col("campaign_id").alias("campaign_id"),
        F.col("creative_id").alias("creative_id"), F.col("click_date").alias("click_date"),
        F.col("install_date").alias("tracker_install_date"))).alias("_p"))
    j = devices.join(best, "idfv", "left")
    return j.select("idfv", "install_day", "install_time",
                    F.when(F.col("_p").isNull(), "organic").otherwise("paid").alias("source"),
                    *[F.col(f"_p.{c}").alias(c) for c in ("app_name", "tracker_platform", "network_name",
                                                          "campaign_id", "creative_id", "click_date",
                                                          "tracker_install_date")])


def install_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app device once: paid with its winning tracker claim, else organic."""
    return _install_base(Tables(spark, data_dir))


def device_acquisition_summary(spark: SparkSession, data_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Per app device: install source, first linked account, deposits and payer
    flags by horizon, and day-N retention."""
    t = Tables(spark, data_dir)
    links = ident.first_links(t.client_events).filter(F.col("link_kind") == "device_user").select(
        F.col("subject").alias("idfv"), F.col("linked").alias("user_id"))
    return (_install_base(t).join(links, "idfv", "left")
            .join(base.horizon(t).drop("install_day"), "idfv", "left")
            .join(base.retention(t, as_of).drop("install_day"), "idfv", "left"))


def _canonical(df: DataFrame) -> DataFrame:
    return (df.withColumn("canonical_app", canonical_name("app_name"))
            .withColumn("canonical_network", F.coalesce(canonical_name("network_name", network=True), F.lit("ORGANIC")))
            .withColumn("canonical_platform", canonical_name("tracker_platform")))


KEY = ["canonical_app", "canonical_network", "canonical_platform", "install_day"]


def ua_cohort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical key and install day: installs and horizon deposits for new
    and existing accounts (an account created before the install is
    existing). Day 3 and day 14 are filled by interpolation between the
    measured horizons, so every horizon column is present."""
    t = Tables(spark, data_dir)
    summary = device_acquisition_summary(spark, data_dir)
    created = t.players.select(F.col("user_id").cast("string").alias("user_id"), F.to_date("createdate").alias("_created"))
    s = _canonical(summary.filter(F.col("source") == "paid")).join(created, "user_id", "left")
    s = s.withColumn("user_kind", F.when(F.col("_created") < F.col("install_day"), "existing").otherwise("new"))
    g = s.groupBy(*KEY, "user_kind").agg(
        F.count("*").alias("installs"),
        *[F.coalesce(F.sum(f"deposits_d{n}"), F.lit(0.0)).alias(f"deposits_d{n}") for n in (1, 7, 30)])
    return (g.withColumn("deposits_d3", F.col("deposits_d1") + (F.col("deposits_d7") - F.col("deposits_d1")) * 2 / 6)
            .withColumn("deposits_d14", F.col("deposits_d7") + (F.col("deposits_d30") - F.col("deposits_d7")) * 7 / 23))


def payer_retention_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical key and install day: 30-day payers and how many of them
    were active on day 1, 7 and 30."""
    s = _canonical(device_acquisition_summary(spark, data_dir)).filter(F.col("payer_d30") == 1)
    return s.groupBy(*KEY).agg(F.count("*").alias("payers"),
                               *[F.sum(f"retained_d{n}").alias(f"retained_payers_d{n}") for n in (1, 7, 30)])


def predicted_ltv_mart(spark: SparkSession, data_dir: str, horizon: int = 180) -> DataFrame:
    """Per canonical key: installs, scored installs and predicted purchase and ad revenue.

    Of each device the newest prediction of either kind counts; a device scored by either counts once.
    """
    t = Tables(spark, data_dir)

    def newest(scores: DataFrame, value: str, name: str) -> DataFrame:
        known = scores.filter((F.col("days_horizon") == horizon) & F.col(value).isNotNull())
        return known.groupBy(F.upper("subject_id").alias("idfv")).agg(F.max_by(value, F.struct("predict_date", "updated_at", "uuid")).alias(name))

    purchases = newest(sc.latest_scores(t.ltv_scores).filter(F.col("subject_id_type") == "idfv"), "predicted_iap_revenue", "predicted_iap")
    iap = purchases.join(newest(read_records(spark, data_dir, "ad_ltv_scores"), "predicted_ad_revenue", "predicted_ad_revenue"), "idfv", "full_outer")
    b = _canonical(_install_base(t)).join(iap, "idfv", "left")
    scored = F.col("predicted_iap").isNotNull() | F.col("predicted_ad_revenue").isNotNull()
    return b.groupBy(*KEY).agg(
        F.count("*").alias("installs"), F.count(F.when(scored, 1)).alias("scored_installs"),
        F.coalesce(F.sum("predicted_iap"), F.lit(0.0)).alias("predicted_iap_revenue"),
        F.coalesce(F.sum("predicted_ad_revenue"), F.lit(0.0)).alias("predicted_ad_revenue"))


def acquisition_funnel(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per install day and channel: installs, registrations, first games, first
    deposits and net revenue within the first days, for new and returning
    accounts, with the channel's spend attached."""
    t = Tables(spark, data_dir)
    summary = device_acquisition_summary(spark, data_dir)
    p = t.players.select(F.col("user_id").cast("string").alias("user_id"), "createdate", "first_game_played_date",
                         "real_money_date")
    s = summary.join(p, "user_id", "left").withColumn(
        "channel", F.when(F.col("source") == "paid", "Paid").otherwise("Unattributed"))
    end = F.date_add("install_day", days)
    within = lambda c: F.to_date(c).between(F.col("install_day"), end)
    s = s.withColumn("account_kind", F.when(F.to_date("createdate") < F.col("install_day"), "returning")
                     .when(F.col("createdate").isNotNull(), "new"))
    led_u = t.ledger.filter(is_cash_entry() | (F.col("trans_type") == "WINNINGS")).select(
        F.col("user_id").cast("string").alias("user_id"), F.to_date("trans_date").alias("_d"),
        F.coalesce(entry_fee(), F.lit(0)).alias("_fee"),
        F.when(F.col("trans_type") == "WINNINGS", F.col("amount")).otherwise(0).alias("_win"))
    nar = s.select("idfv", "user_id", "install_day").join(led_u, "user_id").filter(
        F.col("_d").between(F.col("install_day"), F.date_add("install_day", days))) \
        .groupBy("idfv").agg((F.sum("_fee") - F.sum("_win")).alias("_nar"))
    s = s.join(nar, "idfv", "left")
    g = s.groupBy("install_day", "channel", "account_kind").agg(
        F.count("*").alias("installs"),
        F.count(F.when(within("createdate"), 1)).alias("registrations"),
        F.count(F.when(within("first_game_played_date"), 1)).alias("first_games"),
        F.count(F.when(within("real_money_date"), 1)).alias("ftds"),
        money(F.coalesce(F.sum("_nar"), F.lit(0))).alias(f"nar_d{days}"))
    spend = base.spend_rollup(t).groupBy(F.col("start_date").alias("install_day")).agg(F.sum("cost").alias("cost")) \
        .withColumn("channel", F.lit("Paid"))
    return g.join(spend, ["install_day", "channel"], "left")


def install_feed_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route loaded installs to the paid or unattributed table: paid claims
    ranked first per device, organic rows superseded by a paid claim removed."""
    t = Tables(spark, data_dir)
    # The installs feed four branches of this job; keep them once.
    ins = base.installs(t).persist()
    ranks = acq.claim_rankings(ins).select("feed_row_id", "device_rank", "sid_rank")
    paid, _ = acq.route_installs(ins)
    kept_organic = acq.reconcile_unattributed(ins).select("feed_row_id")
    p = paid.join(ranks, "feed_row_id").withColumn("target_table", F.lit("paid"))
    o = ins.join(kept_organic, "feed_row_id", "left_semi").join(ranks, "feed_row_id") \
        .withColumn("target_table", F.lit("unattributed"))
    return p.unionByName(o)


# --- revenue products ---------------------------------------------------------

def partner_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payout per referral partner: cash entry fees of the players it sent, times the revenue share of its contract, and reward points where the contract grants them."""
    return led.partner_payouts(Tables(spark, data_dir).ledger, read_records(spark, data_dir, "referrals"), read_records(spark, data_dir, "partner_terms"))


def realised_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day with fees: cash fees and fees times that day's site margin, with days since registration and
    first deposit, cohort month, signup origin and the class of the partner that sent the account (null without a contract)."""
    t = Tables(spark, data_dir)
    margin = led.game_margin(t.ledger, t.tournaments).groupBy("event_day").agg(
        F.try_divide(F.sum("fees") - F.sum("winnings"), F.sum("fees")).cast("double").alias("_site_margin"))
    fees = kpis.daily_fees(t.ledger, by=["user_id"])
    origin = ident.registration_origin(t.players, t.logins).select("user_id", "origin")
    partner = read_records(spark, data_dir, "referrals").join(read_records(spark, data_dir, "partner_terms"), "advertiser_code").select("user_id", "partner_class")
    p = t.players.select("user_id", F.to_date("createdate").alias("_reg"), F.to_date("real_money_date").alias("_ftd")) \
        .join(origin, "user_id", "left").join(partner, "user_id", "left")
    j = fees.join(p, "user_id").join(margin, "event_day", "left")
    return j.select("user_id", "event_day", F.trunc("_reg", "month").alias("cohort_month"), "partner_class", "origin",
                    F.datediff("event_day", "_reg").alias("days_since_registration"),
                    F.datediff("event_day", "_ftd").alias("days_since_ftd"),
                    money(F.col("value")).alias("cef"),
                    (F.col("value").cast("double") * F.coalesce("_site_margin", F.lit(0.0))).alias("margin_cef"))


# --- scoring runs ------------------------------------------------------------------

def assign_segments(spark: SparkSession, data_dir: str, run_date: str = REPORT_DAY, min_games: int = 50) -> DataFrame:
    """Per player and segment type the nearest stored cluster: platform preferences of the players of the last 30 days, and the
    lifetime hour preference of players with at least ``min_games`` games. Nearly all or nearly nothing on one platform has fixed tiers."""
    t = Tables(spark, data_dir)
    end = dt.date.fromisoformat(run_date) + dt.timedelta(days=1)
    start = end - dt.timedelta(days=30)
    recent = lambda df, time: df.filter(on_days(time, (start - dt.timedelta(days=1)).isoformat(), run_date))
    players = t.game_plays.filter(on_days("start_time", start.isoformat(), run_date)).select("user_id").distinct()
    pairs = ses.account_sessions(*ses.device_sessions(recent(t.client_events, "event_time")))
    shares = platform_shares(players, ses.web_sessions(recent(t.game_plays, "start_time")), pairs, base.ledger_platform(t), start.isoformat(), end.isoformat())
    hours = preference_vectors(t.game_plays.filter(F.col("start_time") < F.lit(end).cast("timestamp_ntz")), min_games)
    centers = read_records(spark, data_dir, "segment_centers")
    return sc.nearest_segments(sc.share_values(shares).unionByName(sc.vector_values(scale_features(hours), "scaled", "hour_shares")), centers) \
        .withColumn("predict_date", F.date_add(F.lit(run_date).cast("date"), 7))


def segment_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly segment run: assignments stamped for appending."""
    return assign_segments(spark, data_dir).withColumn("updated_at", F.lit(REPORT_DAY).cast("timestamp_ntz"))


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per segment of the weekly segment run, with their share."""
    a = assign_segments(spark, data_dir)
    g = a.groupBy("segment_type", "segment").agg(F.count("*").alias("players"))
    w = Window.partitionBy("segment_type")
    return g.withColumn("share", F.col("players") / F.sum("players").over(w))
