"""Vendor feed cleaning: tracker installs, clicks and impressions, ad spend.

Each payload is parsed once with ``from_json`` into string fields; fields that
may arrive as an object, as JSON text or as a query string are normalised to
an array of key/value entries and looked up with higher-order functions, so
the whole flattening is one projection that stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlake.functions.columns import epoch_ntz, clean_device_id

INSTALL_PAYLOAD_FIELDS = (
    "install_date_adjusted", "install_click_date_adjusted", "attribution_network_name",
    "attribution_network", "attribution_campaign", "attribution_campaign_name",
    "attribution_site", "attribution_creative", "attribution_tracker",
    "attribution_tracker_name", "install_partner_device_id", "install_matched_on",
    "install_matched_by", "installgeo_country_code", "installgeo_region",
    "install_device_version", "install_device_ua", "install_original_request",
    "install_devices_ids",
)

# Request keys that may carry the campaign id, in order of preference.
REQUEST_CAMPAIGN_KEYS = ("campaignid", "iad-campaign-id", "campaign_id", "campaign_group_id")


def clean_text(c: Column) -> Column:
    """Remove newlines; an empty result is null."""
    s = F.regexp_replace(c, r"[\r\n]", "")
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def epoch_seconds_to_ntz(c: Column) -> Column:
    """Epoch seconds (number or text) read as a UTC wall-clock timestamp."""
    us = c.try_cast("double") * F.lit(1_000_000)
    return F.timestamp_add("MICROSECOND", us.cast("bigint"), epoch_ntz())


def key_values(c: Column) -> Column:
    """Entries ``array<struct<key, value>>`` of an object or a query string.

    Objects keep nested values as JSON text. Query strings split on ``&`` and
    the first ``=``; repeated keys are all kept and :func:`kv_get` takes the
    last one.
    """
    text = F.regexp_replace(c, r"\\u0026", "&")
    obj = F.map_entries(F.from_json(text, "map<string,string>"))
    parts = F.split(text, "&")
    qs = F.transform(parts, lambda x: F.struct(
        F.substring_index(x, "=", 1).alias("key"),
        F.when(F.instr(x, "=") > 0, F.substr(x, F.instr(x, "=") + 1)).alias("value")))
    return F.when(F.trim(text).startswith("{"), obj).when(text.isNotNull(), qs)


def kv_get(entries: Column, key: str) -> Column:
    hit = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.try_element_at(hit, F.lit(-1))["value"]


def json_or_value(c: Column, *keys: str) -> Column:
    """A field that is a plain string, or an object / JSON text holding one of keys."""
    is_obj = F.trim(c).startswith("{")
    picked = F.coalesce(*[F.get_json_object(c, f"$.{k}") for k in keys])
    return F.when(is_obj, picked).otherwise(c)


def flatten_installs(install_feed: DataFrame) -> DataFrame:
    """One typed, cleaned row per tracker install record."""
    schema = ", ".join(f"`{f}` STRING" for f in INSTALL_PAYLOAD_FIELDS)
    p = install_feed.withColumn("_p", F.from_json("payload", schema))

    def field(name: str) -> Column:
        return F.col(f"_p.{name}")

    request = key_values(field("install_original_request"))
    devices = key_values(field("install_devices_ids"))
    dev = {k: clean_text(kv_get(devices, k)) for k in ("idfa", "idfv", "adid", "android_id")}
    cp_value1 = clean_text(kv_get(request, "cp_value1"))
    cp_1 = clean_text(kv_get(request, "cp_1"))
    req_campaign = F.coalesce(*[clean_text(kv_get(request, k)) for k in REQUEST_CAMPAIGN_KEYS])
    return p.select(
        "feed_row_id",
        clean_text(F.col("app_name")).alias("app_name"),
        clean_text(F.col("platform")).alias("platform"),
        epoch_seconds_to_ntz(clean_text(field("install_date_adjusted"))).alias("install_date"),
        epoch_seconds_to_ntz(clean_text(field("install_click_date_adjusted"))).alias("click_date"),
        clean_text(field("attribution_network_name")).alias("network_name"),
        F.substring(clean_text(field("attribution_campaign")), 1, 80).alias("campaign_id"),
        F.substring(clean_text(json_or_value(field("attribution_site"), "site_id")), 1, 512).alias("site_id"),
        F.substring(clean_text(json_or_value(field("attribution_creative"), "creative_id", "creative")), 1, 255).alias("creative_id"),
        clean_text(field("install_matched_on")).alias("matched_on"),
        clean_text(field("install_partner_device_id")).alias("partner_device_id"),
        clean_device_id(dev["idfa"]).alias("idfa"),
        clean_device_id(dev["idfv"]).alias("idfv"),
        dev["adid"].alias("adid"),
        dev["android_id"].alias("android_id"),
        F.coalesce(cp_value1, cp_1).alias("request_cp_value1"),
        F.substring(req_campaign, 1, 80).alias("request_campaign_id"),
    )


def dedupe_repulls(installs: DataFrame) -> DataFrame:
    """Collapse re-pulled copies: rows equal in every column but the feed row id
    keep the smallest feed row id. Grouping is null-safe."""
    other = [c for c in installs.columns if c != "feed_row_id"]
    return installs.groupBy(*other).agg(F.min("feed_row_id").alias("feed_row_id")) \
        .select("feed_row_id", *other)


TOUCH_KEY = ("kind", "app_name", "platform", "network_name", "campaign", "site_id", "creative",
             "tracker_id", "click_date", "idfa", "idfv", "adid", "android_id")


def clean_touches(touch_feed: DataFrame) -> DataFrame:
    """Cleaned clicks and impressions, each touch once across re-pulls.

    Empty text is null, backticks leave network names, ``adid`` falls back
    to ``device_id``, advertising and vendor ids are normalised, and ``id1`` /
    ``id2`` pick the platform's advertising and vendor id. Re-pulled copies
    keep the earliest load, then the smallest file name.
    """
    def blank(c):
        return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))

    t = touch_feed.select(
        blank("kind").alias("kind"), blank("app_name").alias("app_name"),
        blank("platform").alias("platform"),
        F.nullif(F.regexp_replace(blank("network_name"), "`", ""), F.lit("")).alias("network_name"),
        blank("campaign").alias("campaign"), blank("site_id").alias("site_id"),
        blank("creative").alias("creative"), blank("tracker_id").alias("tracker_id"),
        "click_date",
        clean_device_id(blank("idfa")).alias("idfa"),
        clean_device_id(blank("idfv")).alias("idfv"),
        F.coalesce(blank("adid"), blank("device_id")).alias("adid"),
        blank("android_id").alias("android_id"),
        "inserted_on", "file_name",
    )
    plat = F.lower(F.col("platform"))
    t = (t.withColumn("id1", F.when(plat == "ios", F.col("idfa")).when(plat == "android", F.col("adid")))
         .withColumn("id2", F.when(plat == "ios", F.col("idfv")).when(plat == "android", F.col("android_id"))))
    g = t.groupBy(*TOUCH_KEY, "id1", "id2").agg(
        F.min(F.struct("inserted_on", "file_name")).alias("_first"))
    return g.select(*TOUCH_KEY, "id1", "id2",
                    F.col("_first.inserted_on").alias("inserted_on"),
                    F.col("_first.file_name").alias("file_name"))


SPEND_KEY = ("start_date", "app", "source", "platform", "adn_campaign_id", "adn_sub_campaign_id")
SPEND_METRICS = ("adn_cost", "adn_impressions", "adn_clicks", "adn_installs")


def clean_metric(c: Column) -> Column:
    """'N/A' markers and blanks become '' and then 0."""
    s = F.regexp_replace(F.trim(c), r"^N/A\s*(\(.*)?$", "")
    return F.when(c.isNull() | (s == ""), F.lit("0")).otherwise(s)


def clean_spend(spend_report: DataFrame) -> DataFrame:
    """Typed spend, keeping for each day and campaign the latest pull.

    Ties at the same pull time keep the largest cleaned cost.
    """
    s = spend_report.select(
        *SPEND_KEY,
        F.coalesce(clean_metric(F.col("adn_cost")).try_cast("double"), F.lit(0.0)).alias("adn_cost"),
        *[F.coalesce(clean_metric(F.col(m)).try_cast("double").cast("bigint"), F.lit(0)).alias(m)
          for m in SPEND_METRICS[1:]],
        "updated_at",
    )
    g = s.groupBy(*SPEND_KEY).agg(F.max(F.struct("updated_at", "adn_cost", "adn_impressions",
                                                 "adn_clicks", "adn_installs")).alias("_v"))
    return g.select(*SPEND_KEY, *[F.col(f"_v.{m}").alias(m) for m in SPEND_METRICS],
                    F.col("_v.updated_at").alias("updated_at"))
