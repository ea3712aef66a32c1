"""Fraud rules: rows that a reviewer should look at today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlake.functions.columns import is_deposit, money, on_days


def deposit_spikes(ledger: DataFrame, players: DataFrame, today: str, baseline_days=(3, 2),
                   min_age_days: int = 30, jump: float = 500, factor: float = 2,
                   recent_ftd_days: int = 180, lifetime_cap: float = 15000) -> DataFrame:
    """Accounts whose deposits yesterday jumped far above their recent level.

    The baseline averages the daily deposit sums of the baseline days that
    had deposits; accounts without such days are not flagged.
    """
    d = F.lit(today).cast("date")
    dep = ledger.filter(F.lower(F.col("trans_type")).contains("eposi")) \
        .select("user_id", F.to_date("trans_date").alias("_day"), "amount")
    per_day = dep.groupBy("user_id", "_day").agg(F.sum("amount").alias("_amt"))
    base_days = [F.date_sub(d, n) for n in baseline_days]
    u = per_day.groupBy("user_id").agg(
        F.avg(F.when(F.col("_day").isin(*base_days), F.col("_amt"))).alias("baseline"),
        F.coalesce(F.sum(F.when(F.col("_day") == F.date_sub(d, 1), F.col("_amt"))), F.lit(0)).alias("yday"),
        F.sum("_amt").alias("lifetime_deposits"))
    p = players.select("user_id", "createdate", "real_money_date")
    j = u.filter(F.col("baseline").isNotNull()).join(p, "user_id")
    cutoff = F.date_sub(d, recent_ftd_days).cast("timestamp_ntz")
    rmd = F.col("real_money_date")
    cond = ((F.datediff(d, F.to_date("createdate")) > min_age_days)
            & (F.col("yday") > F.col("baseline") + jump)
            & (F.col("yday") > factor * F.col("baseline"))
            & ((rmd > cutoff) | ((rmd < cutoff) & (F.col("lifetime_deposits") <= lifetime_cap))))
    return j.filter(cond).select("user_id", money(F.col("baseline")).alias("baseline"),
                                 money(F.col("yday")).alias("yday"),
                                 money(F.col("lifetime_deposits")).alias("lifetime_deposits"),
                                 "real_money_date")


def deposit_without_play(players: DataFrame, games: DataFrame, ledger: DataFrame, today: str,
                         days_ago: int = 11) -> DataFrame:
    """Accounts whose first deposit was ``days_ago`` days back and that have not
    played since; with that day's deposits."""
    d = F.lit(today).cast("date")
    ftd_day = F.date_sub(d, days_ago)
    p = players.filter(on_days("real_money_date", ftd_day)).select("user_id", F.to_date("real_money_date").alias("ftd_date"))
    played = games.filter(on_days("start_time", ftd_day, F.date_sub(d, 1))).select("user_id")
    p = p.join(played, "user_id", "left_anti")
    dep = ledger.filter(is_deposit() & on_days("trans_date", ftd_day)).groupBy("user_id").agg(
        F.sum("amount").alias("_dep"))
    return p.join(dep, "user_id", "left").select("user_id", "ftd_date",
                                                 money(F.coalesce("_dep", F.lit(0))).alias("deposits"))


def large_purses(tournaments: DataFrame, today: str, tournament_type: int = 3,
                 min_purse: float = 2100) -> DataFrame:
    """Paid tournaments of a watched type closing today with a large purse."""
    return tournaments.filter(on_days("reg_close", today) & (F.col("type") == tournament_type)
                              & (F.col("fee") > 0) & (F.col("purse") >= min_purse)).select(
        "tournament_id", "ttemplate_id", "name", "reg_open", "reg_close", "fee", "purse", "type")


def large_progressive_prizes(ledger: DataFrame, tournaments: DataFrame, today: str,
                             progressive_type: int = 5, min_prize: float = 1000,
                             days: int = 2) -> DataFrame:
    """Progressive tournaments closed in the prior days whose prize
    (fees times prize percent) is large."""
    d = F.lit(today).cast("date")
    t = tournaments.filter((F.col("type") == progressive_type) & on_days("reg_close", F.date_sub(d, days), F.date_sub(d, 1)))
    # Only the few watched tournaments' entries are aggregated.
    watched = t.select(F.col("tournament_id").alias("product_id"))
    fees = ledger.filter(F.col("trans_type") == "SIGNUP").join(watched, "product_id", "left_semi") \
        .groupBy(F.col("product_id").alias("tournament_id")).agg(
        F.sum(F.col("amount") + F.col("play_money_amount")).alias("_tef"))
    j = t.join(fees, "tournament_id")
    prize = -F.col("_tef").cast("double") * F.col("prize_percent") / 100.0
    return j.withColumn("prize", prize).filter(F.col("prize") >= min_prize).select(
        "tournament_id", "ttemplate_id", "name", "reg_close", "prize_percent", "prize")
