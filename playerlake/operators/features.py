"""Feature engineering over a cohort ``(key, anchor)`` and a window.

Every feature group is one aggregate keyed by the cohort key, so groups
assemble with equi-joins on that key and share its partitioning. Facts
outside the window never reach an aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlake.functions.columns import (
    epoch_micros,
    entry_fee,
    is_cash_entry,
    is_deposit,
    is_withdrawal,
    money,
    whole_seconds_between,
)

US_PER_HOUR = 3_600_000_000.0


def hours_between(start, end) -> F.Column:
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(US_PER_HOUR)


def anchor_cohort(subjects: DataFrame, key: str, anchor: str, start: str, end: str) -> DataFrame:
    """Subjects whose anchor time falls in [start, end)."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return subjects.filter((F.col(anchor) >= s) & (F.col(anchor) < e)).select(
        key, F.col(anchor).alias("anchor_time"))


def veteran_cohort(players: DataFrame, games: DataFrame, start: str, days: int = 30,
                   min_age: int = 30) -> DataFrame:
    """Accounts active in [start, start + days) that were at least ``min_age``
    days old at their first play in the window."""
    s = F.lit(start).cast("date")
    e = F.date_add(s, days)
    g = games.filter((F.col("start_time") >= s.cast("timestamp_ntz")) & (F.col("start_time") < e.cast("timestamp_ntz")))
    a = g.groupBy("user_id").agg(F.min("start_time").alias("first_play"), F.max("start_time").alias("last_play"),
                                 F.countDistinct(F.to_date("start_time")).alias("days_played"))
    p = players.select("user_id", "createdate", "first_game_played_date", "real_money_date")
    j = a.join(p, "user_id")
    age = F.datediff(F.to_date("first_play"), F.to_date("createdate"))
    j = j.withColumn("age_days", age.cast("int")).filter(F.col("age_days") >= min_age)
    return j.select("user_id", "first_play", "last_play", "days_played",
                    F.datediff(F.date_sub(e, 1), F.to_date("last_play")).cast("int").alias("recency_days"),
                    "age_days",
                    hours_between("createdate", "first_game_played_date").alias("hours_to_first_game"),
                    hours_between("createdate", "real_money_date").alias("hours_to_ftd"))


def churn_labels(cohort: DataFrame, games: DataFrame, start: str, end: str) -> DataFrame:
    """1 when the account played no game in [start, end), else 0."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    played = games.filter((F.col("start_time") >= s) & (F.col("start_time") < e)).select("user_id").distinct() \
        .withColumn("_p", F.lit(1))
    return cohort.select("user_id").join(played, "user_id", "left").select(
        "user_id", F.when(F.col("_p") == 1, 0).otherwise(1).cast("int").alias("churned"))


def deposit_labels(players: DataFrame, ledger: DataFrame, start: str, end: str, observed: Sequence[int] = (1, 7), horizon: int = 30) -> DataFrame:
    """Per player whose first deposit lies in [start, end): whether they entered a tournament after ``observed`` days and before
    ``horizon``, and their entry fees in the days before ``horizon``. The day of the deposit is day 0; free entries count as entries."""
    first, last = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    cohort = players.filter((F.col("real_money_date") >= first) & (F.col("real_money_date") < last)).select("user_id", F.to_date("real_money_date").alias("ftd_date"))
    entries = ledger.filter((F.col("trans_type") == "SIGNUP") & (F.col("trans_date") >= first)
                            & (F.col("trans_date") < F.date_add(last.cast("date"), horizon).cast("timestamp_ntz")))
    days = entries.groupBy("user_id", F.to_date("trans_date").alias("day")).agg(F.sum(-F.col("amount")).alias("fees"))
    age = F.datediff("day", "ftd_date")
    rows = cohort.join(days, "user_id", "left")
    return rows.groupBy("user_id", "ftd_date").agg(
        *[F.max(F.when(age.between(n, horizon - 1), 1).otherwise(0)).alias(f"retained_{n}_{horizon}") for n in observed],
        money(F.coalesce(F.sum(F.when(age.between(0, horizon - 1), F.col("fees"))), F.lit(0))).alias(f"revenue_{horizon}"))


def window_revenue(cohort: DataFrame, ledger_platform: DataFrame, windows: Sequence[int] = (1, 3, 7),
                   platforms: Sequence[str] = ("desktop", "moweb", "app")) -> DataFrame:
    """Entry fees in elapsed windows [a, a + n days] after the anchor, per
    platform for the longest window, and how many shorter windows equal it."""
    longest = max(windows)
    c = cohort.select("user_id", F.col("anchor_time").alias("_a"))
    e = ledger_platform.filter(is_cash_entry()).select("user_id", "trans_date", "platform", (-F.col("amount")).alias("_fee"))
    j = c.join(e, "user_id", "left")
    in_w = {n: (F.col("trans_date") >= F.col("_a")) &
            (F.col("trans_date") <= F.col("_a") + F.expr(f"INTERVAL {int(n) * 86400} SECONDS")) for n in windows}
    aggs = [money(F.coalesce(F.sum(F.when(in_w[n], F.col("_fee"))), F.lit(0))).alias(f"fees_{n}d") for n in windows]
    aggs += [money(F.coalesce(F.sum(F.when(in_w[longest] & (F.col("platform") == p), F.col("_fee"))), F.lit(0)))
             .alias(f"fees_{longest}d_{p}") for p in platforms]
    g = j.groupBy("user_id").agg(*aggs)
    unchanged = sum(F.when(F.col(f"fees_{n}d") == F.col(f"fees_{longest}d"), 1).otherwise(0)
                    for n in windows if n != longest)
    return g.withColumn("unchanged_windows", unchanged.cast("int"))


def device_cohort(devices: DataFrame, start: str, end: str) -> DataFrame:
    """App devices installed in [start, end), anchored at their install time."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return devices.filter((F.col("install_day") >= s) & (F.col("install_day") < e)).select(
        "idfv", "install_day", F.col("install_time").alias("anchor_time"))


def event_activity(cohort: DataFrame, events: DataFrame, days: int = 7) -> DataFrame:
    """Event count and span, days played, first and last active window day
    (1-based, 0 if none) over calendar days 0..days-1 after install."""
    ev = events.select("idfv", "event_time", "event_day", "event_name")
    j = cohort.select("idfv", "install_day").join(ev, "idfv", "left")
    in_w = (F.col("event_day") >= F.col("install_day")) & (F.col("event_day") <= F.date_add("install_day", days - 1))
    j = j.withColumn("_in", in_w)
    wd = F.datediff("event_day", "install_day") + 1
    g = j.groupBy("idfv").agg(
        F.count(F.when(F.col("_in"), 1)).alias("events"),
        F.min(F.when(F.col("_in"), F.col("event_time"))).alias("_f"),
        F.max(F.when(F.col("_in"), F.col("event_time"))).alias("_l"),
        F.countDistinct(F.when(F.col("_in") & (F.lower("event_name") == "game_start"), F.col("event_day"))).alias("days_played"),
        F.min(F.when(F.col("_in"), wd)).alias("first_day"), F.max(F.when(F.col("_in"), wd)).alias("last_day"))
    return g.select("idfv", "events",
                    F.coalesce(whole_seconds_between("_f", "_l"), F.lit(0)).cast("bigint").alias("span_s"),
                    F.col("days_played").cast("int"),
                    F.coalesce("first_day", F.lit(0)).cast("int").alias("first_day"),
                    F.coalesce("last_day", F.lit(0)).cast("int").alias("last_day"))


def money_rfm(cohort: DataFrame, ledger: DataFrame, days: int = 7) -> DataFrame:
    """Recency, frequency and amount of deposits and withdrawals, winnings,
    fees and net, from all history up to ``days`` after the anchor."""
    c = cohort.select("user_id", (F.col("anchor_time") + F.expr(f"INTERVAL {int(days)} DAYS")).alias("_end"))
    moves = ledger.select(F.col("user_id").alias("_user"), "trans_date", "trans_type", "amount")
    j = c.join(moves, (F.col("user_id") == F.col("_user")) & (F.col("trans_date") <= F.col("_end")), "left")
    dep, wd = is_deposit(), is_withdrawal()
    g = j.groupBy("user_id", "_end").agg(
        F.count(F.when(dep, 1)).alias("deposit_count"),
        money(F.coalesce(F.sum(F.when(dep, F.col("amount"))), F.lit(0))).alias("deposit_sum"),
        F.count(F.when(wd, 1)).alias("withdraw_count"),
        money(F.coalesce(-F.sum(F.when(wd, F.col("amount"))), F.lit(0))).alias("withdraw_sum"),
        F.max(F.when(dep, F.col("trans_date"))).alias("_last_dep"),
        money(F.coalesce(F.sum(F.when(F.col("trans_type") == "WINNINGS", F.col("amount"))), F.lit(0))).alias("winnings"),
        money(F.coalesce(F.sum(entry_fee()), F.lit(0))).alias("fees"))
    return g.select("user_id", "deposit_count", "deposit_sum", "withdraw_count", "withdraw_sum",
                    F.timestamp_diff("DAY", F.col("_last_dep"), F.col("_end")).cast("int").alias("deposit_recency_days"),
                    "winnings", "fees", money(F.col("fees") - F.col("winnings")).alias("net"))


def prior_spend(cohort: DataFrame, id_map: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deposits made before the install by accounts already linked to the device."""
    links = id_map.filter((F.col("id_type") == "user_id") & F.col("id").rlike("^[0-9]+$")).select(
        "idfv", F.col("id").cast("bigint").alias("user_id")).distinct()
    dep = ledger.filter(is_deposit()).select("user_id", "trans_date", "amount")
    c = cohort.select("idfv", "anchor_time").join(links, "idfv", "left")
    j = c.join(dep, "user_id", "left").filter(F.col("trans_date").isNull() | (F.col("trans_date") < F.col("anchor_time")))
    per = j.groupBy("idfv", "user_id").agg(F.sum("amount").alias("_amt"), F.count("trans_date").alias("_n"))
    g = per.groupBy("idfv").agg(F.count(F.when(F.col("_n") > 0, 1)).alias("prior_accounts"),
                                money(F.coalesce(F.sum("_amt"), F.lit(0))).alias("prior_deposits"))
    return cohort.select("idfv").join(g, "idfv", "left").select(
        "idfv", F.coalesce("prior_accounts", F.lit(0)).cast("bigint").alias("prior_accounts"),
        F.coalesce("prior_deposits", F.lit(0).cast("decimal(18,2)")).alias("prior_deposits"))


def lapse_history(cohort: DataFrame, games: DataFrame, start: str, end: str, gap: int = 30,
                  none_value: int = -999) -> DataFrame:
    """Gaps between play days in [start, end], the first measured from start."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    pd_ = games.select("user_id", F.to_date("start_time").alias("_d")).filter(
        (F.col("_d") >= s) & (F.col("_d") <= e)).distinct().join(cohort.select("user_id"), "user_id", "left_semi")
    from pyspark.sql import Window
    w = Window.partitionBy("user_id").orderBy("_d")
    gaps = pd_.withColumn("_gap", F.datediff("_d", F.coalesce(F.lag("_d").over(w), s)))
    g = gaps.groupBy("user_id").agg(
        F.count(F.when(F.col("_gap") >= gap, 1)).alias("_n_above"),
        F.max("_gap").alias("_max"),
        F.avg(F.when(F.col("_gap") >= gap, F.col("_gap"))).alias("_above"),
        F.avg(F.when(F.col("_gap") < gap, F.col("_gap"))).alias("_below"),
        F.max("_d").alias("_last"))
    j = cohort.select("user_id").join(g, "user_id", "left")
    nv = F.lit(none_value)
    return j.select("user_id",
                    F.coalesce("_n_above", F.lit(0)).cast("int").alias("lapses_30"),
                    F.coalesce("_max", nv).cast("int").alias("max_gap"),
                    F.coalesce("_above", nv.cast("double")).alias("mean_gap_above"),
                    F.coalesce("_below", nv.cast("double")).alias("mean_gap_below"),
                    F.coalesce(F.datediff(e, "_last"), nv).cast("int").alias("last_seen_days"))


def _duration_stats(df: DataFrame, key: str, dur: str, prefix: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count("*").alias(f"{prefix}_n"), F.sum(dur).cast("bigint").alias(f"{prefix}_total_s"),
        F.avg(dur).alias(f"{prefix}_mean_s"), F.min(dur).cast("bigint").alias(f"{prefix}_min_s"),
        F.max(dur).cast("bigint").alias(f"{prefix}_max_s"))


def session_features(cohort: DataFrame, web: DataFrame, app_pairs: DataFrame, start: str, end: str) -> DataFrame:
    """Count, total, mean, shortest and longest web and app sessions starting in the window."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    wv = web.filter((F.col("start_time") >= s) & (F.col("start_time") < e))
    ap = app_pairs.filter((F.col("start_ts") >= s) & (F.col("start_ts") < e)).select(
        F.col("user_id").cast("bigint").alias("user_id"), "duration_s")
    ws = _duration_stats(wv, "user_id", "duration_seconds", "web")
    as_ = _duration_stats(ap, "user_id", "duration_s", "app")
    j = cohort.select("user_id").join(ws, "user_id", "left").join(as_, "user_id", "left")
    return j.select("user_id", *[F.coalesce(f"{p}_n", F.lit(0)).alias(f"{p}_n") if c == "n" else F.col(f"{p}_{c}")
                                 for p in ("web", "app") for c in ("n", "total_s", "mean_s", "min_s", "max_s")])


def game_mix(cohort: DataFrame, games: DataFrame, start: str, end: str) -> DataFrame:
    """Plays, distinct game types, favourite type and its share in the window."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    g = games.filter((F.col("start_time") >= s) & (F.col("start_time") < e)).join(
        cohort.select("user_id"), "user_id", "left_semi")
    per = g.groupBy("user_id", "gametype_id").agg(F.count("*").alias("_n"))
    a = per.groupBy("user_id").agg(F.sum("_n").alias("plays"), F.count("*").alias("distinct_games"),
                                   F.min(F.struct((-F.col("_n")).alias("nn"), F.col("gametype_id").alias("g"))).alias("_fav"))
    return a.select("user_id", F.col("plays").cast("bigint"), F.col("distinct_games").cast("bigint"),
                    F.col("_fav.g").cast("int").alias("favourite"),
                    ((-F.col("_fav.nn")) / F.col("plays")).alias("favourite_share"))


def entry_features(cohort: DataFrame, games: DataFrame, tournaments: DataFrame, ledger: DataFrame,
                   start: str, end: str) -> DataFrame:
    """Free, paid and no-payout entries, distinct tournaments and templates,
    and fee statistics over the entries in the window."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    g = games.filter((F.col("start_time") >= s) & (F.col("start_time") < e)).join(
        cohort.select("user_id"), "user_id", "left_semi")
    t = tournaments.select("tournament_id", "ttemplate_id", F.col("fee").cast("double").alias("_fee"))
    j = g.join(t, "tournament_id")
    paid_out = ledger.filter(F.col("trans_type") == "WINNINGS").select(
        "user_id", F.col("product_id").alias("tournament_id")).distinct().withColumn("_won", F.lit(1))
    j = j.join(paid_out, ["user_id", "tournament_id"], "left")
    return j.groupBy("user_id").agg(
        F.count(F.when(F.col("_fee") == 0, 1)).alias("free_entries"),
        F.count(F.when(F.col("_fee") > 0, 1)).alias("paid_entries"),
        F.count(F.when((F.col("_fee") > 0) & F.col("_won").isNull(), 1)).alias("no_payout_entries"),
        F.countDistinct("tournament_id").alias("tournaments"),
        F.countDistinct("ttemplate_id").alias("templates"),
        F.max("_fee").alias("max_fee"), F.avg("_fee").alias("mean_fee"),
        F.var_samp("_fee").alias("var_fee"), F.median("_fee").alias("median_fee"))


def balance_features(cohort: DataFrame, ledger: DataFrame, start: str, end: str) -> DataFrame:
    """First and last cash and play-money balance recorded in the window."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    l = ledger.filter((F.col("trans_date") >= s) & (F.col("trans_date") < e))
    a = l.groupBy("user_id").agg(
        F.min(F.struct("trans_date", "int_trans_id", "balance", "play_money")).alias("_f"),
        F.max(F.struct("trans_date", "int_trans_id", "balance", "play_money")).alias("_l"))
    j = cohort.select("user_id").join(a, "user_id", "left")
    return j.select("user_id", F.col("_f.balance").alias("first_balance"), F.col("_l.balance").alias("last_balance"),
                    F.col("_f.play_money").alias("first_play_money"), F.col("_l.play_money").alias("last_play_money"))


def time_features(cohort: DataFrame, players: DataFrame) -> DataFrame:
    """Cyclic time of day and calendar parts of the anchor; days to first deposit."""
    j = cohort.join(players.select("user_id", "createdate"), "user_id")
    a = F.col("anchor_time")
    h = F.hour(a) + F.minute(a) / 60.0 + F.second(a) / 3600.0
    ang = F.lit(2 * math.pi) * h / 24.0
    return j.select("user_id", F.sin(ang).alias("hour_sin"), F.cos(ang).alias("hour_cos"),
                    F.dayofweek(a).alias("day_of_week"), F.month(a).alias("month"),
                    F.quarter(a).alias("quarter"), F.weekofyear(a).alias("iso_week"),
                    F.datediff(F.to_date(a), F.to_date("createdate")).alias("days_to_ftd"))


YEAR_PATTERN = r"(195[0-9]|19[6-9][0-9]|200[0-9]|201[0-5])"


def profile_features(players: DataFrame) -> DataFrame:
    """Username and email shape and ban timing."""
    u = F.trim(F.col("username"))
    em = F.lower(F.trim(F.col("email")))
    has_at = em.contains("@")
    local = F.when(has_at, F.regexp_extract(em, r"^(.*)@[^@]*$", 1))
    domain = F.when(has_at, F.substring_index(em, "@", -1))
    return players.select(
        "user_id",
        F.char_length(u).cast("int").alias("username_len"),
        F.length(F.regexp_replace(u, r"[^0-9]", "")).cast("int").alias("username_digits"),
        F.char_length(local).cast("int").alias("email_local_len"),
        (F.char_length(local) - F.char_length(F.regexp_replace(local, r"\.", ""))).cast("int").alias("email_dots"),
        domain.alias("email_domain"),
        F.when(has_at, domain.contains("edu") | domain.contains("student")).alias("student"),
        F.when(has_at, local.rlike(YEAR_PATTERN)).alias("has_year"),
        F.datediff(F.to_date("user_banned_date"), F.to_date("createdate")).cast("int").alias("banned_days"))


def onboarding_features(cohort: DataFrame, events: DataFrame, steps: int = 8, days: int = 7) -> DataFrame:
    """Tutorial step counts, bonus received and hours to it, in the first week."""
    ev = events.select("idfv", "event_time", F.lower("event_name").alias("_n"), "str_attr1")
    j = cohort.select("idfv", "anchor_time").join(ev, "idfv", "left")
    in_w = (F.col("event_time") >= F.col("anchor_time")) & (
        F.col("event_time") < F.col("anchor_time") + F.expr(f"INTERVAL {int(days)} DAYS"))
    tut = in_w & (F.col("_n") == "tutorial_step")
    bonus = in_w & (F.col("_n") == "bonus_received")
    aggs = [F.count(F.when(tut & (F.col("str_attr1") == f"step_{i:02d}"), 1)).alias(f"step_{i}") for i in range(1, steps + 1)]
    aggs += [F.max(F.when(bonus, 1).otherwise(0)).cast("int").alias("bonus"),
             F.min(F.when(bonus, F.col("event_time"))).alias("_fb")]
    g = j.groupBy("idfv", "anchor_time").agg(*aggs)
    return g.select("idfv", *[f"step_{i}" for i in range(1, steps + 1)], "bonus",
                    hours_between("anchor_time", "_fb").alias("hours_to_bonus"))


def platform_shares(cohort: DataFrame, web: DataFrame, app_pairs: DataFrame, ledger_platform: DataFrame,
                    start: str, end: str, guard: float = 1e-6) -> DataFrame:
    """Share of play time (web, app) and of entry fees (desktop, moweb, app)."""
    s, e = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    w = web.filter((F.col("start_time") >= s) & (F.col("start_time") < e)).groupBy("user_id").agg(
        F.sum("duration_seconds").alias("_web"))
    a = app_pairs.filter((F.col("start_ts") >= s) & (F.col("start_ts") < e)).groupBy(
        F.col("user_id").cast("bigint").alias("user_id")).agg(F.sum("duration_s").alias("_app"))
    f = ledger_platform.filter(is_cash_entry() & (F.col("trans_date") >= s) & (F.col("trans_date") < e)) \
        .groupBy("user_id").agg(*[F.sum(F.when(F.col("platform") == p, -F.col("amount"))).cast("double").alias(f"_fee_{p}")
                                  for p in ("desktop", "moweb", "app")])
    j = cohort.select("user_id").join(w, "user_id", "left").join(a, "user_id", "left").join(f, "user_id", "left")
    z = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("_web", "_app")}
    zf = {p: F.coalesce(F.col(f"_fee_{p}"), F.lit(0.0)) for p in ("desktop", "moweb", "app")}
    tt = z["_web"] + z["_app"] + F.lit(guard)
    ft = zf["desktop"] + zf["moweb"] + zf["app"] + F.lit(guard)
    return j.select("user_id", (z["_web"] / tt).alias("time_web"), (z["_app"] / tt).alias("time_app"),
                    (zf["desktop"] / ft).alias("fee_desktop"), (zf["moweb"] / ft).alias("fee_moweb"),
                    (zf["app"] / ft).alias("fee_app"))


def preference_vectors(games: DataFrame, min_games: int = 50, slots: int = 24) -> DataFrame:
    """Share of each heavy player's games per hour of day, 24 fixed positions."""
    per = games.groupBy("user_id", F.hour("start_time").alias("_h")).agg(F.count("*").alias("_n"))
    a = per.groupBy("user_id").agg(F.sum("_n").alias("games"), F.map_from_entries(
        F.collect_list(F.struct("_h", "_n"))).alias("_m"))
    a = a.filter(F.col("games") >= min_games)
    vec = F.transform(F.sequence(F.lit(0), F.lit(slots - 1)),
                      lambda h: F.coalesce(F.try_element_at(F.col("_m"), h), F.lit(0)) / F.col("games"))
    return a.select("user_id", F.col("games").cast("bigint"), vec.cast("array<double>").alias("hour_shares"))


def scale_features(vectors: DataFrame, col: str = "hour_shares") -> DataFrame:
    """Row-wise min-max scaling; all zeros when the row is constant."""
    lo, hi = F.array_min(col), F.array_max(col)
    scaled = F.transform(F.col(col), lambda x: F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)))
    return vectors.select("user_id", scaled.alias("scaled"))


# Country vocabulary of the ordinal country code, in code order.
COUNTRY_VOCAB = ("US", "CA", "GB", "DE", "MX", "AU", "FR", "BR")


def encode_features(players: DataFrame, vocab: Sequence[str] = COUNTRY_VOCAB,
                    profile_fields: Sequence[str] = ("email", "advertiser_id", "country", "state", "zip")) -> DataFrame:
    """Fixed-vocabulary country code (-1 unknown), digits-only zip (-999 when
    empty) and the share of null profile fields."""
    arr = F.array(*[F.lit(v) for v in vocab])
    code = F.coalesce(F.array_position(arr, F.upper(F.trim("country"))).cast("int") - 1, F.lit(-1))
    digits = F.regexp_replace(F.col("zip"), r"[^0-9]", "")
    zip_num = F.when(digits.isNull() | (digits == ""), F.lit(-999)).otherwise(digits.try_cast("bigint"))
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in profile_fields) / float(len(profile_fields))
    return players.select("user_id", code.alias("country_code"), zip_num.cast("bigint").alias("zip_num"),
                          nulls.cast("double").alias("null_share"))


def assemble_features(cohort: DataFrame, key: str, groups: dict[str, tuple[DataFrame, str | None]],
                      as_of: str | None = None, fill: float | None = 0) -> DataFrame:
    """Left-join feature groups onto the cohort. A group whose start date is
    after ``as_of`` is left out. Nulls become ``fill`` unless it is None."""
    out = cohort
    for name, (df, since) in groups.items():
        if since is not None and as_of is not None and since > as_of:
            continue
        cols = [c for c in df.columns if c != key and c not in out.columns]
        out = out.join(df.select(key, *cols), key, "left")
    if fill is not None:
        num = [f.name for f in out.schema.fields if f.dataType.typeName() in
               ("integer", "long", "double", "float", "decimal", "short")]
        out = out.fillna(fill, subset=[c for c in num if c != key])
    return out
