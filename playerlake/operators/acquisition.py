"""Attribution and acquisition: install claims, first touch, last click,
horizon revenue, retention, cohort curves, campaign and spend rollups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlake.functions.columns import canonical_name, epoch_micros
from playerlake.operators.identity import ranked_within

HORIZONS = (1, 7, 30)
ORGANIC_NETWORK = "unattributed"


def money_events(events: DataFrame, names: Sequence[str] = ("deposit", "withdrawal")) -> DataFrame:
    """Deposit and withdrawal app events, one row per event id.

    Redelivered copies keep the earliest load; the aggregate is a single
    ``min(struct)`` per event id, combined map-side.
    """
    name = F.lower(F.trim(F.col("event_name")))
    ev = events.filter(name.isin(*names)).select(
        "event_id", "loaded_at", "event_time", "event_day", name.alias("event_name"), "idfv",
        "user_id", "platform", F.col("num_attr1").alias("amount"), F.col("str_attr1").alias("method"))
    g = ev.groupBy("event_id").agg(F.min(F.struct(
        "loaded_at", "event_time", "event_day", "event_name", "idfv", "user_id", "platform",
        "amount", "method")).alias("_f"))
    return g.select("event_id", *[F.col(f"_f.{c}").alias(c) for c in (
        "event_time", "event_day", "event_name", "idfv", "user_id", "platform", "amount",
        "method", "loaded_at")])


def horizon_metrics(devices: DataFrame, deposits: DataFrame,
                    horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per device: deposits and payer flags with ``day_diff <= N`` (no lower
    bound) for each horizon, and the lifetime total.

    Deposits are first reduced to (device, day) so the join carries one row
    per device-day, not per event.
    """
    per_day = deposits.filter(F.col("idfv").isNotNull()).groupBy("idfv", "event_day").agg(
        F.sum("amount").alias("_amt"), F.count("*").alias("_n"))
    d = devices.select("idfv", "install_day").join(per_day, "idfv", "left")
    diff = F.datediff("event_day", "install_day")
    aggs = []
    for n in horizons:
        aggs.append(F.coalesce(F.sum(F.when(diff <= n, F.col("_amt"))), F.lit(0.0)).cast("double").alias(f"deposits_d{n}"))
    aggs.append(F.coalesce(F.sum("_amt"), F.lit(0.0)).cast("double").alias("deposits_total"))
    for n in horizons:
        aggs.append(F.when(F.sum(F.when(diff <= n, F.col("_n"))) > 0, 1).otherwise(0).cast("int").alias(f"payer_d{n}"))
    return d.groupBy("idfv", "install_day").agg(*aggs)


def retention_flags(devices: DataFrame, days: DataFrame, as_of: str,
                    horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Active on exactly day N after install; null until day N has passed."""
    d = devices.select("idfv", "install_day").join(days.select("idfv", "event_day"), "idfv", "left")
    diff = F.datediff("event_day", "install_day")
    as_of_d = F.lit(as_of).cast("date")
    aggs = []
    for n in horizons:
        hit = F.max(F.when(diff == n, 1).otherwise(0))
        aggs.append(F.when(F.date_add("install_day", n) > as_of_d, F.lit(None))
                    .otherwise(hit).cast("int").alias(f"retained_d{n}"))
    return d.groupBy("idfv", "install_day").agg(*aggs)


def install_cohort_curves(retention: DataFrame, horizon: DataFrame,
                          horizons: Sequence[int] = HORIZONS, payer_horizon: int = 7) -> DataFrame:
    """Per install day: devices, day-N retained, cumulative deposits, payers."""
    j = retention.join(horizon.drop("install_day"), "idfv", "left")
    aggs = [F.count("*").alias("devices")]
    aggs += [F.sum(f"retained_d{n}").cast("bigint").alias(f"retained_d{n}") for n in horizons]
    aggs += [F.coalesce(F.sum(f"deposits_d{n}"), F.lit(0.0)).alias(f"deposits_d{n}") for n in horizons]
    aggs.append(F.coalesce(F.sum(f"payer_d{payer_horizon}"), F.lit(0)).cast("bigint").alias(f"payers_d{payer_horizon}"))
    return j.groupBy("install_day").agg(*aggs)


def claim_rankings(installs: DataFrame) -> DataFrame:
    """Rank competing claims: direct matches before claim matches, then the
    earliest install, then the feed row. Numbered per (app, tracker device)
    and per (app, resolved device); a null group is a group of its own."""
    cls = F.when(F.col("matched_on").endswith("claim"), 2).otherwise(1)
    d = installs.withColumn("_class", cls)
    order = [F.col("_class"), F.col("install_date"), F.col("feed_row_id")]
    bucket = [F.col("_class"), F.to_date("install_date")]
    r1 = ranked_within(d, ["app_name", "partner_device_id"], order, bucket) \
        .withColumnRenamed("_rank", "device_rank")
    has_sid = r1.filter(F.col("synthetic_id").isNotNull())
    r2 = ranked_within(has_sid.select("feed_row_id", "app_name", "synthetic_id", "_class", "install_date"),
                       ["app_name", "synthetic_id"], order, bucket).select("feed_row_id", F.col("_rank").alias("sid_rank"))
    return r1.join(r2, "feed_row_id", "left").select(
        "feed_row_id", "app_name", "partner_device_id", "synthetic_id", "device_rank", "sid_rank")


def is_organic(network: str = "network_name"):
    return F.lower(F.col(network)) == ORGANIC_NETWORK


def reconcile_unattributed(installs: DataFrame, before_days: int = 30, after_days: int = 7) -> DataFrame:
    """Organic installs not superseded by a paid claim of the same app and
    device from ``before_days`` before to ``after_days`` after, inclusive."""
    organic = installs.filter(is_organic())
    paid = installs.filter(~is_organic() | F.col("network_name").isNull()).filter(
        F.col("synthetic_id").isNotNull()).select(
        F.col("app_name").alias("_app"), F.col("synthetic_id").alias("_sid"),
        F.col("install_date").alias("_paid_at"))
    o = organic.alias("o")
    cond = [(F.col("o.app_name") == F.col("_app")), (F.col("o.synthetic_id") == F.col("_sid")),
            F.col("_paid_at") >= F.col("o.install_date") - F.expr(f"INTERVAL {int(before_days)} DAYS"),
            F.col("_paid_at") <= F.col("o.install_date") + F.expr(f"INTERVAL {int(after_days)} DAYS")]
    kept = o.join(paid, cond, "left_anti")
    return kept.select("feed_row_id", "app_name", "synthetic_id", "install_date")


def route_installs(installs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split installs into paid and organic tables."""
    return (installs.filter(~is_organic() | F.col("network_name").isNull()),
            installs.filter(is_organic()))


def first_touch(installs: DataFrame) -> DataFrame:
    """Each device's earliest install rows; ties kept, exact copies once."""
    d = installs.filter(F.col("synthetic_id").isNotNull())
    first = d.groupBy("synthetic_id").agg(F.min("install_date").alias("_first"))
    j = d.join(first, "synthetic_id").filter(F.col("install_date") == F.col("_first"))
    return j.select("synthetic_id", "app_name", "network_name", "campaign_id", "install_date").distinct()


def first_installs(installs: DataFrame) -> DataFrame:
    """One row per resolved device: its earliest install, then smallest feed row."""
    d = installs.filter(F.col("synthetic_id").isNotNull())
    cols = [c for c in d.columns if c not in ("install_date", "feed_row_id", "synthetic_id")]
    g = d.groupBy("synthetic_id").agg(F.min(F.struct("install_date", "feed_row_id", *cols)).alias("_f"))
    return g.select("synthetic_id", *[F.col(f"_f.{c}").alias(c) for c in ["install_date", "feed_row_id", *cols]])


def last_click(installs: DataFrame, clicks: DataFrame) -> DataFrame:
    """Latest click on the same app and device strictly before each install.

    A click matches through the advertising id (``id1``) or the vendor id
    (``id2``); the two matches are separate equi-joins, unioned, so no
    disjunctive join condition forces a nested loop.
    """
    plat = F.lower(F.col("platform"))
    ins = installs.select(
        "feed_row_id", "app_name", plat.alias("_plat"), "install_date",
        F.when(plat == "ios", F.col("idfa")).when(plat == "android", F.col("adid")).alias("_adv"),
        F.when(plat == "ios", F.col("idfv")).when(plat == "android", F.col("android_id")).alias("_ven"))
    c = clicks.select(F.col("app_name").alias("_capp"), F.lower("platform").alias("_cplat"),
                      "id1", "id2", "click_date", "network_name", "campaign")

    def match(ins_col: str, click_col: str) -> DataFrame:
        cond = [ins["app_name"] == c["_capp"], ins["_plat"] == c["_cplat"],
                ins[ins_col] == c[click_col], c["click_date"] < ins["install_date"]]
        return ins.join(c, cond, "inner").select("feed_row_id", "click_date", "network_name", "campaign")

    m = match("_adv", "id1").unionByName(match("_ven", "id2"))
    g = m.groupBy("feed_row_id").agg(F.min(F.struct(
        (-epoch_micros("click_date")).alias("n"),
        F.col("network_name").alias("network_name"),
        F.col("campaign").alias("campaign"),
        F.col("click_date").alias("click_date"))).alias("_b"))
    return g.select("feed_row_id", F.col("_b.click_date").alias("click_date"),
                    F.col("_b.network_name").alias("network_name"),
                    F.col("_b.campaign").alias("campaign"))


@dataclass(frozen=True)
class NameRule:
    """A network name for the rows whose columns fit all patterns, from ``first_day`` on and before ``end_day``.

    Patterns are those of SQL's LIKE and ignore case.
    """

    name: str
    like: dict[str, str]
    first_day: str | None = None
    end_day: str | None = None

    def fits(self, day: str) -> Column:
        test = F.lit(True)
        for column, pattern in self.like.items():
            test = test & F.col(column).ilike(pattern)
        if self.first_day:
            test = test & (F.col(day) >= F.lit(self.first_day).cast("date"))
        return test & (F.col(day) < F.lit(self.end_day).cast("date")) if self.end_day else test


#: Networks whose spend is reported under other names than their installs.
NETWORK_RULES = (
    NameRule("SEARCHADS", {"source": "%search%"}),
    NameRule("LEGACYREWARDS", {"source": "%rewards%"}, end_day="2026-04-01"),
    NameRule("PIXELNESTGEMS", {"app": "gem_league", "source": "pixelnest%"}),
)


def named_network(rules: Sequence[NameRule], day: str = "start_date") -> tuple[Column, Column]:
    """The canonical network of a spend row and the number of the first rule that fits it, 0 for the general clean-up."""
    name, number = canonical_name("source", network=True), F.lit(0)
    for i, rule in reversed(list(enumerate(rules, 1))):
        name, number = F.when(rule.fits(day), rule.name).otherwise(name), F.when(rule.fits(day), i).otherwise(number)
    return name, number


def canonical_names(spend: DataFrame, rules: Sequence[NameRule] = ()) -> DataFrame:
    """Canonical (app, network, platform) of each distinct raw spend triple; ``rules`` without dates come before the clean-up."""
    if any(rule.first_day or rule.end_day for rule in rules):
        raise ValueError("names without a day can't follow rules with dates")
    d = spend.select("app", "source", "platform").distinct()
    return d.select("app", "source", "platform",
                    canonical_name("app").alias("canonical_app"),
                    named_network(rules)[0].alias("canonical_network"),
                    canonical_name("platform").alias("canonical_platform"))


def rule_mapped_spend(spend: DataFrame, rules: Sequence[NameRule] = NETWORK_RULES) -> DataFrame:
    """Spend per canonical app, network, platform and day, by the rule that named the network."""
    network, number = named_network(rules)
    return spend.groupBy(canonical_name("app").alias("canonical_app"), network.alias("canonical_network"),
                         canonical_name("platform").alias("canonical_platform"), "start_date", number.alias("rule_no")).agg(
        F.sum("adn_cost").alias("cost"), F.sum("adn_impressions").alias("impressions"),
        F.sum("adn_clicks").alias("clicks"), F.sum("adn_installs").alias("installs"))


def return_on_ad_spend(clicks: DataFrame, first: DataFrame, horizon: DataFrame, spend: DataFrame, as_of: str,
                       days: Sequence[int] = (7, 30)) -> DataFrame:
    """Cost, installs and their deposits per campaign and day; days with only cost or only installs stay.

    ``clicks`` are the last clicks of the ``first`` installs. Sides are summed up on their own before they meet, so
    neither is repeated. Deposits of a horizon that isn't over on ``as_of`` are null.
    """
    paid = [f"deposits_d{n}" for n in days]
    won = (first.select("feed_row_id", "synthetic_id", F.to_date("install_date").alias("event_day"))
           .join(clicks.filter(F.col("campaign").isNotNull()).select("feed_row_id", "campaign"), "feed_row_id")
           .join(horizon.select(F.col("idfv").alias("synthetic_id"), *paid), "synthetic_id", "left")
           .groupBy("campaign", "event_day").agg(F.count("*").alias("installs"), *(F.sum(c).alias(c) for c in paid)))
    cost = spend.groupBy(F.col("adn_campaign_id").alias("campaign"), F.col("start_date").alias("event_day")).agg(F.sum("adn_cost").alias("cost"))
    rows = cost.join(won, ["campaign", "event_day"], "full").fillna(0, ["cost", "installs", *paid])
    over = {n: F.date_add("event_day", n) <= F.lit(as_of).cast("date") for n in days}
    rows = rows.withColumns({f"deposits_d{n}": F.when(over[n], F.col(f"deposits_d{n}")) for n in days})
    return rows.select("campaign", "event_day", "cost", "installs", *paid, F.when(F.col("installs") > 0, F.col("cost") / F.col("installs")).alias("cpi"),
                       *(F.when(F.col("cost") != 0, F.col(f"deposits_d{n}") / F.col("cost")).alias(f"roas_d{n}") for n in days))


def spend_rollup(spend: DataFrame) -> DataFrame:
    """Cost, impressions, clicks and installs per canonical key and day."""
    s = spend.select(
        canonical_name("app").alias("canonical_app"),
        canonical_name("source", network=True).alias("canonical_network"),
        canonical_name("platform").alias("canonical_platform"),
        "start_date", "adn_cost", "adn_impressions", "adn_clicks", "adn_installs")
    return s.groupBy("canonical_app", "canonical_network", "canonical_platform", "start_date").agg(
        F.sum("adn_cost").alias("cost"), F.sum("adn_impressions").alias("impressions"),
        F.sum("adn_clicks").alias("clicks"), F.sum("adn_installs").alias("installs"))


def discover_mappings(installs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Raw network names not yet mapped, with canonical form and first date."""
    d = installs.filter(F.col("network_name").isNotNull()).groupBy("network_name", "platform").agg(
        F.min("install_date").alias("first_seen"))
    if known is not None:
        d = d.join(known.select("network_name", "platform"), ["network_name", "platform"], "left_anti")
    return d.select("network_name", "platform",
                    canonical_name("network_name", network=True).alias("canonical_network"),
                    "first_seen")


def campaign_rollup(first: DataFrame, horizon: DataFrame) -> DataFrame:
    """Installs and early deposit value per campaign, creative and install day."""
    h = horizon.select(F.col("idfv").alias("synthetic_id"), "deposits_d7", "payer_d7")
    j = first.join(h, "synthetic_id", "left")
    return j.groupBy("app_name", "network_name", "campaign_id", "creative_id",
                     F.to_date("install_date").alias("install_day")).agg(
        F.count("*").alias("installs"),
        F.coalesce(F.sum("deposits_d7"), F.lit(0.0)).alias("deposits_d7"),
        F.coalesce(F.sum("payer_d7"), F.lit(0)).cast("bigint").alias("payers_d7"))


def cost_per_install(first: DataFrame, rollup: DataFrame) -> DataFrame:
    """Paid installs and ad cost per app-day, and their ratio (inner join)."""
    paid = first.filter(~(F.lower(F.col("network_name")) == ORGANIC_NETWORK)) \
        .groupBy(canonical_name("app_name").alias("canonical_app"),
                 F.to_date("install_date").alias("event_day")).agg(F.count("*").alias("paid_installs"))
    cost = rollup.groupBy("canonical_app", F.col("start_date").alias("event_day")).agg(
        F.sum("cost").alias("cost"))
    j = paid.join(cost, ["canonical_app", "event_day"])
    return j.select("canonical_app", "event_day", "paid_installs", "cost",
                    (F.col("cost") / F.col("paid_installs")).alias("cpi"))
