"""Ledger and revenue: platform attribution, user-day ledger, margins, milestones.

Money stays decimal until a ratio is taken. Dimension lookups (client
software, tournaments) are plain left joins; the client table is fixed-size
and broadcast, tournaments grow with the business, so their join strategy is
left to the optimizer's size estimates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlake.functions.columns import (
    account_id,
    entry_fee,
    epoch_micros,
    is_cash_entry,
    is_deposit,
    is_withdrawal,
    money,
    money_sum,
    round_half_away,
)

# Games whose web entries are played on a desktop browser even when the
# client record looks mobile.
DESKTOP_GAMES = ("Tile Drift", "Gem Cascade", "Mahjong Meadow", "Pinball Vale",
                 "Solitaire Cove", "Letter Storm", "Crystal Path", "Pirate Pairs",
                 "Jewel Atlas")

LADDER_GAME_PATTERN = r"Ladder Joining Fee: (.*?) Ladder"

PLATFORMS = ("desktop", "moweb", "app")

LEDGER_ZONE = "America/New_York"
EVENT_ZONE = "America/Los_Angeles"


def with_platform(ledger: DataFrame, client_apps: DataFrame, tournaments: DataFrame,
                  desktop_games: Sequence[str] = DESKTOP_GAMES) -> DataFrame:
    """Add ``game``, ``gametype_id`` and ``platform`` to ledger rows.

    The game is the tournament's game name, else the name inside a ladder
    fee description. Platform, first rule wins: no client row or no device
    is desktop; the app client is app; the lite client is unknown (null);
    otherwise desktop for desktop games, else mobile web.
    """
    t = tournaments.select(F.col("tournament_id").alias("_tid"),
                           F.col("game_name").alias("_tgame"),
                           F.col("gametype_id"))
    c = F.broadcast(client_apps.select(F.col("client_id").alias("_cid"),
                                       F.col("device").alias("_device"),
                                       F.col("platform").alias("_cplatform")))
    df = ledger.join(t, ledger["product_id"] == t["_tid"], "left")
    df = df.join(c, df["client_id"] == c["_cid"], "left")
    ladder = F.nullif(F.regexp_extract(F.col("description"), LADDER_GAME_PATTERN, 1), F.lit(""))
    game = F.coalesce(F.col("_tgame"), ladder)
    platform = (F.when(F.col("_device").isNull(), "desktop")
                .when(F.col("_cplatform") == "skill-app", "app")
                .when(F.col("_cplatform") == "skill-lite", F.lit(None).cast("string"))
                .when(game.isin(*desktop_games), "desktop")
                .otherwise("moweb"))
    return (df.withColumn("game", game).withColumn("platform", platform)
            .drop("_tid", "_tgame", "_cid", "_device", "_cplatform"))


def classify_ledger_platform(ledger_platform: DataFrame) -> DataFrame:
    return ledger_platform.select("int_trans_id", "game", "platform")


def cash_entries(ledger: DataFrame) -> DataFrame:
    """Cash tournament entries with their positive fee ``cef``."""
    return ledger.filter(is_cash_entry()).withColumn("cef", -F.col("amount"))


def user_day(ledger_platform: DataFrame, platforms: Sequence[str] = PLATFORMS) -> DataFrame:
    """Daily per-account ledger with fees, games, winnings and money flows by platform.

    Platform net revenue splits the day's winnings in proportion to fees:
    ``cef_p - winnings * cef_p / cef_all``, null when ``cef_all`` is 0.
    """
    tt = F.col("trans_type")
    rows = ledger_platform.filter(tt.isin("SIGNUP", "WINNINGS") | is_deposit() | is_withdrawal())
    cef_row = F.coalesce(entry_fee(), F.lit(0))
    aggs = [money_sum(F.when(F.col("platform") == p, cef_row)).alias(f"cef_{p}")
            for p in platforms]
    aggs += [
        money_sum(cef_row).alias("cef_all"),
        F.count(F.when(is_cash_entry(), 1)).alias("cgp"),
        F.count(F.when((tt == "SIGNUP") & (F.col("play_money_amount") != 0), 1)).alias("fgp"),
        money(-F.coalesce(F.sum(F.when(tt == "SIGNUP", F.col("play_money_amount"))), F.lit(0))).alias("pef"),
        money(F.coalesce(F.sum(F.when(tt == "WINNINGS", F.col("amount"))), F.lit(0))).alias("winnings"),
        money(F.coalesce(F.sum(F.when(is_deposit(), F.col("amount"))), F.lit(0))).alias("deposits"),
        money(-F.coalesce(F.sum(F.when(is_withdrawal(), F.col("amount"))), F.lit(0))).alias("withdrawals"),
    ]
    g = rows.groupBy("user_id", F.to_date("trans_date").alias("event_day")).agg(*aggs)
    cef_all = F.col("cef_all").cast("double")
    win = F.col("winnings").cast("double")
    out = g
    for p in platforms:
        cp = F.col(f"cef_{p}").cast("double")
        out = out.withColumn(f"nar_{p}", F.when(cef_all != 0, round_half_away(cp - win * cp / cef_all, 2)))
    out = out.withColumn("nar_all", round_half_away(cef_all - win, 2))
    cols = (["user_id", "event_day"] + [f"cef_{p}" for p in platforms]
            + ["cef_all", "cgp", "fgp", "pef", "winnings", "deposits", "withdrawals"]
            + [f"nar_{p}" for p in platforms] + ["nar_all"])
    return out.select(*cols)


def user_day_game(ledger_platform: DataFrame) -> DataFrame:
    """Daily per-account fees, cash games, winnings and net revenue per game."""
    tt = F.col("trans_type")
    rows = ledger_platform.filter(tt.isin("SIGNUP", "WINNINGS"))
    cef_row = F.coalesce(entry_fee(), F.lit(0))
    g = rows.groupBy("user_id", F.to_date("trans_date").alias("event_day"), "game").agg(
        money_sum(cef_row).alias("cef"),
        F.count(F.when(is_cash_entry(), 1)).alias("cgp"),
        money_sum(F.when(tt == "WINNINGS", F.col("amount")).otherwise(0)).alias("winnings"),
    )
    return g.withColumn("nar", money(F.col("cef") - F.col("winnings")))


def deposit_milestones(ledger_platform: DataFrame) -> DataFrame:
    """First deposit (time, amount, platform) and second deposit per account.

    Both are ``min(struct)`` aggregates ordered by (time, transaction id): the
    second is the least deposit after the first. Aggregates combine map-side,
    so an account with a very large share of deposits never sorts in one task.
    """
    dep = ledger_platform.filter(is_deposit()).select(
        "user_id", "trans_date", "int_trans_id", "amount", "platform")
    key = F.struct("trans_date", "int_trans_id", "amount", "platform")
    first = dep.groupBy("user_id").agg(F.min(key).alias("_f"))
    later = dep.join(first, "user_id").filter(
        F.struct("trans_date", "int_trans_id") > F.struct(F.col("_f.trans_date"), F.col("_f.int_trans_id")))
    second = later.groupBy("user_id").agg(F.min(key).alias("_s"))
    out = first.join(second, "user_id", "left")
    return out.select("user_id", F.col("_f.trans_date").alias("ftd_time"), F.col("_f.amount").alias("ftd_amount"),
                      F.col("_f.platform").alias("ftd_platform"), F.col("_s.trans_date").alias("ftd2_time"),
                      F.col("_s.amount").alias("ftd2_amount"))


# Loyalty tier thresholds on monthly points, highest first.
LOYALTY_TIERS = (("Platinum", 500000), ("Gold", 250000), ("Silver", 100000))


def loyalty_tiers(ledger: DataFrame, tiers=LOYALTY_TIERS, base_tier: str = "Member") -> DataFrame:
    """Monthly points = 100 * (cash games + fees); they set next month's tier."""
    e = cash_entries(ledger)
    m = e.groupBy("user_id", F.trunc(F.to_date("trans_date"), "month").alias("points_month")).agg(
        F.count("*").alias("_games"), F.sum("cef").alias("_fees"))
    points = money(F.lit(100) * (F.col("_games") + F.col("_fees")))
    tier = None
    for name, threshold in tiers:
        cond = F.col("points") >= F.lit(threshold)
        tier = F.when(cond, name) if tier is None else tier.when(cond, name)
    tier = tier.otherwise(base_tier)
    return (m.withColumn("points", points)
            .withColumn("tier_month", F.add_months("points_month", 1))
            .withColumn("tier", tier)
            .select("user_id", "points_month", "tier_month", "points", "tier"))


def game_margin(ledger: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Site margin per day and game type: (fees - winnings) / fees."""
    t = tournaments.select(F.col("tournament_id").alias("product_id"), "gametype_id")
    rows = ledger.filter(is_cash_entry() | (F.col("trans_type") == "WINNINGS")).join(t, "product_id")
    g = rows.groupBy(F.to_date("trans_date").alias("event_day"), "gametype_id").agg(
        money(F.coalesce(F.sum(entry_fee()), F.lit(0))).alias("fees"),
        money(F.coalesce(F.sum(F.when(F.col("trans_type") == "WINNINGS", F.col("amount"))), F.lit(0))).alias("winnings"),
    )
    f = F.col("fees").cast("double")
    return g.withColumn("margin", F.when(f != 0, (f - F.col("winnings").cast("double")) / f))


def daily_cash_game_stats(ledger_platform: DataFrame, margin: DataFrame,
                          players: DataFrame) -> DataFrame:
    """Per day, game type and platform: fees, winnings, modelled and actual NAR,
    players, new players and tournaments."""
    rows = ledger_platform.filter(
        (is_cash_entry() | (F.col("trans_type") == "WINNINGS")) & F.col("gametype_id").isNotNull()
    ).withColumn("event_day", F.to_date("trans_date"))
    p = players.select("user_id", F.to_date("first_game_played_date").alias("_first_game_day"))
    rows = rows.join(p, "user_id", "left")
    cash = is_cash_entry()
    g = rows.groupBy("event_day", "gametype_id", "platform").agg(
        money(F.coalesce(F.sum(entry_fee()), F.lit(0))).alias("fees"),
        money(F.coalesce(F.sum(F.when(F.col("trans_type") == "WINNINGS", F.col("amount"))), F.lit(0))).alias("winnings"),
        F.countDistinct(F.when(cash, F.col("user_id"))).alias("players"),
        F.countDistinct(F.when(cash & (F.col("_first_game_day") == F.col("event_day")),
                               F.col("user_id"))).alias("new_players"),
        F.countDistinct(F.when(cash, F.col("product_id"))).alias("tournaments"),
    )
    m = margin.select("event_day", "gametype_id", "margin")
    g = g.join(m, ["event_day", "gametype_id"], "left")
    return g.select(
        "event_day", "gametype_id", "platform", "fees", "winnings",
        (F.col("fees").cast("double") * F.col("margin")).alias("modelled_nar"),
        money(F.col("fees") - F.col("winnings")).alias("actual_nar"),
        "players", "new_players", "tournaments")


def entry_net_revenue(ledger_platform: DataFrame, tournaments: DataFrame, as_of: str,
                      lookback_days: int = 30, platform: str = "app") -> DataFrame:
    """Net revenue of recent entries into closed tournaments.

    Each entry's fee minus its tournament's winnings shared equally over the
    tournament's cash entries. Tournament totals are one aggregate by
    product id, joined back to the entries.
    """
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    closed = tournaments.filter(F.col("reg_close").isNotNull() & (F.col("reg_close") <= as_of_ts)) \
        .select(F.col("tournament_id").alias("product_id"))
    rows = ledger_platform.filter(is_cash_entry() | (F.col("trans_type") == "WINNINGS")) \
        .join(closed, "product_id", "left_semi")
    totals = rows.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("trans_type") == "WINNINGS", F.col("amount"))), F.lit(0)).alias("_win"),
        F.countDistinct(F.when(is_cash_entry(), F.col("int_trans_id"))).alias("_entries"))
    start = as_of_ts - F.expr(f"INTERVAL {int(lookback_days)} DAYS")
    entries = rows.filter(is_cash_entry() & (F.col("platform") == platform)
                          & (F.col("trans_date") >= start) & (F.col("trans_date") < as_of_ts))
    e = entries.join(totals, "product_id")
    share = F.col("_win").cast("double") / F.col("_entries").cast("double")
    return e.select("int_trans_id", F.col("product_id").alias("tournament_id"), "user_id",
                    money(-F.col("amount")).alias("cef"),
                    share.alias("winnings_share"),
                    (-F.col("amount").cast("double") - share).alias("nar"))


def attribute_entries(ledger: DataFrame, events: DataFrame,
                      ledger_zone: str = LEDGER_ZONE, event_zone: str = EVENT_ZONE,
                      bucket_seconds: int = 3600) -> DataFrame:
    """As-of join: each cash entry takes the idfv of the account's latest app
    event at or before it; otherwise the device whose last event is latest.

    Both sides are unioned and ordered inside (user, hour bucket) windows; the
    last event of earlier buckets comes from a per-bucket summary ordered per
    user, so a heavy account never lands whole in one task. Ties at the same
    instant go to the smallest idfv.
    """
    bucket = int(bucket_seconds) * 1_000_000
    e = cash_entries(ledger).select(
        "int_trans_id", "user_id", "trans_date", money(F.col("cef")).alias("cef"),
        F.convert_timezone(F.lit(ledger_zone), F.lit(event_zone), F.col("trans_date")).alias("_t"))
    ev = (events.filter(F.col("idfv").isNotNull())
          .select(account_id("user_id").cast("bigint").alias("user_id"),
                  F.col("event_time").alias("_t"), "idfv")
          .filter(F.col("user_id").isNotNull()))
    side_e = e.select("user_id", "_t", F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("idfv"),
                      "int_trans_id", "trans_date", "cef")
    side_v = ev.select("user_id", "_t", F.lit(0).alias("_kind"), "idfv",
                       F.lit(None).cast("bigint").alias("int_trans_id"),
                       F.lit(None).cast("timestamp_ntz").alias("trans_date"),
                       F.lit(None).cast("decimal(18,2)").alias("cef"))
    u = side_e.unionByName(side_v).withColumn("_us", epoch_micros("_t")) \
        .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket)))
    w_in = (Window.partitionBy("user_id", "_b")
            .orderBy("_us", "_kind", F.col("idfv").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_asof_in", F.last("idfv", ignorenulls=True).over(w_in))
    # Latest event of each (user, bucket); at equal times the smallest idfv.
    bl = u.groupBy("user_id", "_b").agg(
        F.min(F.when(F.col("_kind") == 0, F.struct((-F.col("_us")).alias("n"), F.col("idfv").alias("v")))).alias("_last"))
    w_b = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bl = bl.withColumn("_carry", F.last(F.col("_last.v"), ignorenulls=True).over(w_b)).select("user_id", "_b", "_carry")
    entries = u.filter(F.col("_kind") == 1).join(bl, ["user_id", "_b"], "left")
    entries = entries.withColumn("_asof", F.coalesce("_asof_in", "_carry"))
    last_dev = (ev.groupBy("user_id", "idfv").agg(F.max(epoch_micros("_t")).alias("_m"))
                .groupBy("user_id").agg(F.min(F.struct((-F.col("_m")).alias("n"), F.col("idfv").alias("v"))).alias("_fb"))
                .select("user_id", F.col("_fb.v").alias("_fallback")))
    out = entries.join(last_dev, "user_id", "left")
    out = out.select(
        "int_trans_id", "user_id", "trans_date", "cef",
        F.coalesce("_asof", "_fallback").alias("idfv"),
        F.when(F.col("_asof").isNotNull(), "asof").when(F.col("_fallback").isNotNull(), "fallback").alias("attributed_by"))
    return out.filter(F.col("idfv").isNotNull())


def partner_payouts(ledger: DataFrame, referrals: DataFrame, terms: DataFrame) -> DataFrame:
    """Per day and referral partner: paying players, their cash entry fees, the partner's share and the reward points it owes.

    ``terms`` has one row per advertiser code; accounts under a code without a contract earn nothing. A partner's codes are
    added up. Contracts with ``positive_only`` leave out players whose fees of the day aren't positive.
    """
    sent = referrals.select("user_id", "advertiser_code").join(terms, "advertiser_code")
    days = ledger.filter(is_cash_entry()).groupBy("user_id", F.to_date("trans_date").alias("event_day")).agg(F.sum(-F.col("amount")).alias("fees"))
    owed = days.join(sent, "user_id").filter((F.col("fees") > 0) | ~F.coalesce("positive_only", F.lit(False)))
    fees = F.col("fees").cast("double")
    return owed.groupBy("event_day", "partner").agg(
        F.count("*").alias("players"), money(F.sum("fees")).alias("fees"), F.round(F.sum(fees * F.col("revenue_share")), 2).alias("payout"),
        F.coalesce(F.sum(fees * F.col("points_per_unit")), F.lit(0.0)).alias("points"))
