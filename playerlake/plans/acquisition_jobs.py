"""Acquisition jobs: installs, attribution, horizons, retention and cohorts.

Each job takes a session and the folder holding the source tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.operators import acquisition as acq
from playerlake.operators import identity as ident
from playerlake.plans import base
from playerlake.sources import feeds
from playerlake.sources.tables import Tables

REPORT_DAY = "2026-06-30"


def install_cohort_curves(spark: SparkSession, data_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Per install-day cohort of app devices: day-N retention (null until
    matured) and cumulative deposits by horizon."""
    t = Tables(spark, data_dir)
    return acq.install_cohort_curves(base.retention(t, as_of), base.horizon(t))


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device: deposits and payer flags at 1, 7 and 30 days, and lifetime."""
    return base.horizon(Tables(spark, data_dir))


def retention_flags(spark: SparkSession, data_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Per device: active on exactly day 1, 7 and 30 after install."""
    return base.retention(Tables(spark, data_dir), as_of)


def install_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracker install records cleaned and flattened to typed columns."""
    return base.flat_installs(Tables(spark, data_dir))


def resolve_install_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracker install with the app's own device id, when one matches."""
    t = Tables(spark, data_dir)
    return ident.resolve_ids(base.flat_installs(t), base.id_map(t))


def install_claims_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank competing tracker claims per device."""
    return acq.claim_rankings(base.installs(Tables(spark, data_dir)))


def reconcile_unattributed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic installs that no paid claim superseded."""
    return acq.reconcile_unattributed(base.installs(Tables(spark, data_dir)))


def first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's earliest install records, ties kept."""
    return acq.first_touch(base.installs(Tables(spark, data_dir)))


def touch_feed_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned clicks and impressions, each touch once."""
    return base.touches(Tables(spark, data_dir))


def last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest click before each install on the same app and device."""
    t = Tables(spark, data_dir)
    clicks = base.touches(t).filter(F.col("kind") == "click")
    return acq.last_click(base.installs(t), clicks)


def spend_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ad spend, latest pull per day and campaign."""
    return base.spend(Tables(spark, data_dir))


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical key of each raw spend app, source and platform."""
    return acq.canonical_names(Tables(spark, data_dir).spend_report)


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per canonical app, network, platform and day."""
    return base.spend_rollup(Tables(spark, data_dir))


def discover_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw install network names without a canonical mapping yet."""
    return acq.discover_mappings(base.flat_installs(Tables(spark, data_dir)))


def campaign_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs and day-7 deposit value per campaign, creative and install day."""
    t = Tables(spark, data_dir)
    return acq.campaign_rollup(base.first_installs(t), base.horizon(t))


def cost_per_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid installs, ad cost and cost per install per app and day."""
    t = Tables(spark, data_dir)
    return acq.cost_per_install(base.first_installs(t), base.spend_rollup(t))


def return_on_ad_spend(spark: SparkSession, data_dir: str, as_of: str = "2026-06-30") -> DataFrame:
    """Cost per install and return on ad spend per campaign and day."""
    t = Tables(spark, data_dir)
    first = base.first_installs(t)
    clicks = acq.last_click(first, base.touches(t).filter(F.col("kind") == "click"))
    return acq.return_on_ad_spend(clicks, first, base.horizon(t), base.spend(t), as_of)


def rule_mapped_spend(spark: SparkSession, data_dir: str, rules: Sequence[acq.NameRule] = acq.NETWORK_RULES) -> DataFrame:
    """Spend per canonical key and day, where ordered name rules come before the general clean-up."""
    return acq.rule_mapped_spend(base.spend(Tables(spark, data_dir)), rules)


def resolve_touch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app's own device of each click and impression and the day it was found, per identifiers and day."""
    t = Tables(spark, data_dir)
    groups = base.touches(t).groupBy("kind", F.lower("platform").alias("platform"), "id1", "id2", F.to_date("click_date").alias("click_day")).agg(F.count("*").alias("touches"))
    return ident.first_resolvable(groups, base.id_map(t)).select(
        "kind", "platform", "id1", "id2", "click_day", "synthetic_id", "resolved_by", "resolved_on", "touches")


def install_base_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.flatten_installs(Tables(spark, data_dir).install_feed)
