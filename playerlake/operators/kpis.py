"""KPIs and reporting tables: actives, retention by report day, signup funnel,
player mix, cash KPIs, depositor cohorts and the weekday/ratio comparisons.

Distinct counts are taken after reducing facts to one row per (user, day)
with flags, so a report with many distinct counts reads each fact once.
Day spines are generated with ``sequence`` and are tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerlake.functions.columns import entry_fee, is_cash_entry, is_deposit, is_withdrawal, money

HORIZONS = (1, 7, 30)


def day_spine(spark: SparkSession, start: str, end: str, name: str = "event_day") -> DataFrame:
    """One row per calendar day from start to end inclusive."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"),
                                                      F.lit(end).cast("date"))).alias(name))


def rolling_active(activity: DataFrame, spark: SparkSession, start: str, end: str,
                   window_days: int = 30) -> DataFrame:
    """Exact distinct active devices per day and over the trailing window.

    Each distinct device-day covers the report days up to the device's next
    active day or the end of the window, whichever is first, so the covered
    spans are disjoint: +1 at the start, -1 after the end, and a running sum
    over the (small) day-level deltas gives the exact distinct count.
    """
    dd = activity.select("idfv", "event_day").filter(F.col("idfv").isNotNull()).distinct()
    w = Window.partitionBy("idfv").orderBy("event_day")
    nxt = F.lead("event_day").over(w)
    spans = dd.withColumn("_until", F.least(F.coalesce(nxt, F.date_add("event_day", window_days)),
                                            F.date_add("event_day", window_days)))
    plus = spans.groupBy(F.col("event_day").alias("d")).agg(F.count("*").alias("_delta"))
    minus = spans.groupBy(F.col("_until").alias("d")).agg((-F.count("*")).alias("_delta"))
    deltas = plus.unionByName(minus).groupBy("d").agg(F.sum("_delta").alias("_delta"))
    daily = dd.groupBy(F.col("event_day").alias("d")).agg(F.count("*").alias("active_1d"))
    first = dd.agg(F.min("event_day").alias("_m"))
    spine = day_spine(spark, start, end, "d")
    # Running sums need every day from the first activity, even before start.
    full = first.select(F.explode(F.sequence(F.least(F.col("_m"), F.lit(start).cast("date")),
                                             F.lit(end).cast("date"))).alias("d"))
    full = full.join(deltas, "d", "left").join(daily, "d", "left")
    wr = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = full.withColumn("active_30d", F.sum(F.coalesce("_delta", F.lit(0))).over(wr))
    out = spine.join(full, "d", "left")
    return out.select(F.col("d").alias("event_day"),
                      F.coalesce("active_1d", F.lit(0)).cast("bigint").alias("active_1d"),
                      F.coalesce("active_30d", F.lit(0)).cast("bigint").alias("active_30d"))


def retention_by_report_day(devices: DataFrame, days: DataFrame, spark: SparkSession,
                            start: str, end: str, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """On day d and for each N: devices installed on d - N and how many are active on d."""
    offsets = F.explode(F.array(*[F.lit(int(n)) for n in horizons])).alias("days")
    cohort = devices.groupBy("install_day").agg(F.count("*").alias("cohort")) \
        .select("install_day", "cohort", offsets) \
        .select(F.date_add("install_day", F.col("days")).alias("event_day"), "days", "cohort")
    act = days.select("idfv", "event_day").distinct().join(devices.select("idfv", "install_day"), "idfv")
    act = act.withColumn("days", F.datediff("event_day", "install_day").cast("int")) \
        .filter(F.col("days").isin(*[int(n) for n in horizons]))
    ret = act.groupBy("event_day", "days").agg(F.count("*").alias("retained"))
    spine = day_spine(spark, start, end).select("event_day", F.explode(F.array(*[F.lit(int(n)) for n in horizons])).alias("days"))
    out = spine.join(cohort, ["event_day", "days"], "left").join(ret, ["event_day", "days"], "left")
    return out.select("event_day", "days",
                      F.coalesce("cohort", F.lit(0)).cast("bigint").alias("cohort"),
                      F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"))


def first_login_platform(logins: DataFrame) -> DataFrame:
    """Platform id of each account's first login (ties: highest platform id)."""
    return logins.groupBy("user_id").agg(
        F.min(F.struct("activity_date", (-F.col("platform_id")).alias("np"))).alias("_f")
    ).select("user_id", (-F.col("_f.np")).cast("int").alias("first_platform"))


def signup_funnel(players: DataFrame, logins: DataFrame, spark: SparkSession,
                  start: str, end: str) -> DataFrame:
    """Daily guests, registrations by first-login platform, first games, FTDs."""
    p = players.join(first_login_platform(logins), "user_id", "left")
    created = F.to_date("createdate")
    reg = F.col("guest_play_account") == "f"
    c = p.groupBy(created.alias("event_day")).agg(
        F.count(F.when(F.col("guest_play_account") == "t", 1)).alias("guests"),
        F.count(F.when(reg, 1)).alias("registrations"),
        F.count(F.when(reg & (F.col("first_platform") == 1), 1)).alias("reg_desktop"),
        F.count(F.when(reg & (F.col("first_platform") == 2), 1)).alias("reg_moweb"),
        F.count(F.when(reg & (F.col("first_platform") >= 3), 1)).alias("reg_app"),
        F.count(F.when(F.to_date("real_money_date") == created, 1)).alias("same_day_ftds"))
    fg = players.groupBy(F.to_date("first_game_played_date").alias("event_day")).agg(
        F.count("*").alias("first_games"))
    ftd = players.groupBy(F.to_date("real_money_date").alias("event_day")).agg(F.count("*").alias("ftds"))
    out = day_spine(spark, start, end).join(c, "event_day", "left").join(fg, "event_day", "left") \
        .join(ftd, "event_day", "left")
    cols = ["guests", "registrations", "reg_desktop", "reg_moweb", "reg_app", "first_games",
            "ftds", "same_day_ftds"]
    return out.select("event_day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def player_mix(logins: DataFrame, games: DataFrame, ledger: DataFrame, spark: SparkSession,
               start: str, end: str) -> DataFrame:
    """Daily active accounts, players, cash players and the depositor mixes."""
    def flags(df, ts, **cols):
        return df.select("user_id", F.to_date(ts).alias("event_day"),
                         *[c.alias(n) for n, c in cols.items()])
    zero = F.lit(0)
    names = ["login", "played", "cash", "deposit", "bonus"]

    def row(**set_):
        return {n: (set_.get(n, zero)) for n in names}

    lg = flags(logins, "activity_date", **row(login=F.lit(1)))
    gp = flags(games, "start_time", **row(played=F.lit(1)))
    tt = F.col("trans_type")
    ld = flags(ledger.filter(is_cash_entry() | is_deposit() | (tt == "BNSBCKS-CR")), "trans_date",
               **row(cash=F.when(is_cash_entry(), 1).otherwise(0),
                     deposit=F.when(is_deposit(), 1).otherwise(0),
                     bonus=F.when(tt == "BNSBCKS-CR", 1).otherwise(0)))
    ud = lg.unionByName(gp).unionByName(ld).groupBy("user_id", "event_day").agg(
        *[F.max(n).alias(n) for n in names])
    f = {n: F.col(n) == 1 for n in names}
    d = ud.groupBy("event_day").agg(
        F.count(F.when(f["login"], 1)).alias("dau"),
        F.count(F.when(f["played"], 1)).alias("players"),
        F.count(F.when(f["cash"], 1)).alias("cash_players"),
        F.count(F.when(f["deposit"] & f["played"] & ~f["cash"], 1)).alias("free_only_depositors"),
        F.count(F.when(f["played"] & ~f["cash"] & ~f["deposit"], 1)).alias("practice_only"),
        F.count(F.when(f["bonus"], 1)).alias("bonus_recipients"))
    out = day_spine(spark, start, end).join(d, "event_day", "left")
    cols = ["dau", "players", "cash_players", "free_only_depositors", "practice_only", "bonus_recipients"]
    return out.select("event_day", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


CASH_KPI_METRICS = ("fees", "winnings", "nar", "margin", "deposits", "withdrawals", "depositors",
                    "deposit_per_depositor", "depositors_100")


def cash_kpis(ledger_platform: DataFrame, big_depositor: float = 100) -> DataFrame:
    """Daily fees, net revenue, margin, deposits, withdrawals and depositor
    measures, per platform and for 'all' (which also covers rows of unknown
    platform). Facts are reduced to (day, platform, user) before the report
    aggregate, so each distinct count reads one row per user."""
    tt = F.col("trans_type")
    per_user = ledger_platform.groupBy(F.to_date("trans_date").alias("event_day"), "platform", "user_id").agg(
        F.sum(entry_fee()).alias("_fees"),
        F.sum(F.when(tt == "WINNINGS", F.col("amount"))).alias("_win"),
        F.sum(F.when(is_deposit(), F.col("amount"))).alias("_dep"),
        F.sum(F.when(is_withdrawal(), -F.col("amount"))).alias("_wd"),
        F.max(F.when(is_deposit(), 1).otherwise(0)).alias("_is_dep"))
    both = per_user.withColumn("platform", F.explode(F.when(
        F.col("platform").isNull(), F.array(F.lit("all"))).otherwise(F.array(F.col("platform"), F.lit("all")))))
    pu = both.groupBy("event_day", "platform", "user_id").agg(
        F.sum("_fees").alias("_fees"), F.sum("_win").alias("_win"), F.sum("_dep").alias("_dep"),
        F.sum("_wd").alias("_wd"), F.max("_is_dep").alias("_is_dep"))
    g = pu.groupBy("event_day", "platform").agg(
        money(F.coalesce(F.sum("_fees"), F.lit(0))).alias("fees"),
        money(F.coalesce(F.sum("_win"), F.lit(0))).alias("winnings"),
        money(F.coalesce(F.sum("_dep"), F.lit(0))).alias("deposits"),
        money(F.coalesce(F.sum("_wd"), F.lit(0))).alias("withdrawals"),
        F.count(F.when(F.col("_is_dep") == 1, 1)).alias("depositors"),
        F.count(F.when(F.col("_dep") >= big_depositor, 1)).alias("depositors_100"))
    fees = F.col("fees").cast("double")
    return g.select(
        "event_day", "platform", "fees", "winnings",
        money(F.col("fees") - F.col("winnings")).alias("nar"),
        F.when(fees != 0, (fees - F.col("winnings").cast("double")) / fees).alias("margin"),
        "deposits", "withdrawals", "depositors",
        F.when(F.col("depositors") > 0, F.col("deposits").cast("double") / F.col("depositors")).alias("deposit_per_depositor"),
        "depositors_100")


def metrics_long(kpis: DataFrame, metrics: Sequence[str] = CASH_KPI_METRICS) -> DataFrame:
    """Melt report values to (day, platform, variable, value); nulls kept."""
    k = kpis.select("event_day", "platform", *[F.col(m).cast("double").alias(m) for m in metrics])
    return k.unpivot(["event_day", "platform"], list(metrics), "variable", "metric_value")


def depositor_cohorts(milestones: DataFrame, ledger: DataFrame, as_of: str) -> DataFrame:
    """Per first-deposit day: second depositors and net deposits at 7 and 30
    days and weekly cash-play retention; a measure is null until matured."""
    m = milestones.select("user_id", F.to_date("ftd_time").alias("ftd_day"),
                          F.to_date("ftd2_time").alias("_d2"))
    rows = ledger.filter(is_deposit() | is_withdrawal() | is_cash_entry()).select(
        "user_id", F.to_date("trans_date").alias("_day"),
        F.when(is_deposit(), F.col("amount")).alias("_dep"),
        F.when(is_withdrawal(), F.abs(F.col("amount"))).alias("_wd"),
        F.when(is_cash_entry(), 1).alias("_cash"))
    j = m.join(rows, "user_id", "left")
    k = F.datediff("_day", "ftd_day")
    per_user = j.groupBy("user_id", "ftd_day", "_d2").agg(
        *[F.sum(F.when((k >= 0) & (k <= n), F.coalesce("_dep", F.lit(0)) - F.coalesce("_wd", F.lit(0)))).alias(f"_net{n}")
          for n in (7, 30)],
        *[F.max(F.when((k > lo) & (k <= lo + 7) & (F.col("_cash") == 1), 1)).alias(f"_w{w}")
          for w, lo in ((2, 7), (3, 14), (4, 21))])
    k2 = F.datediff("_d2", "ftd_day")
    g = per_user.groupBy("ftd_day").agg(
        F.count("*").alias("ftds"),
        F.count(F.when(k2 <= 7, 1)).alias("_s7"), F.count(F.when(k2 <= 30, 1)).alias("_s30"),
        F.coalesce(F.sum("_net7"), F.lit(0)).alias("_n7"), F.coalesce(F.sum("_net30"), F.lit(0)).alias("_n30"),
        *[F.count(F.when(F.col(f"_w{w}") == 1, 1)).alias(f"_r{w}") for w in (2, 3, 4)])
    as_of_d = F.lit(as_of).cast("date")

    def matured(n, c):
        return F.when(F.date_add("ftd_day", n) <= as_of_d, c)

    return g.select(
        "ftd_day", "ftds",
        matured(7, F.col("_s7")).alias("second_d7"), matured(30, F.col("_s30")).alias("second_d30"),
        money(matured(7, F.col("_n7"))).alias("net_d7"), money(matured(30, F.col("_n30"))).alias("net_d30"),
        matured(14, F.col("_r2")).alias("retained_w2"), matured(21, F.col("_r3")).alias("retained_w3"),
        matured(28, F.col("_r4")).alias("retained_w4"))


def daily_fees(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cash entry fees per day (and optional keys)."""
    e = ledger.filter(is_cash_entry())
    return e.groupBy(F.to_date("trans_date").alias("event_day"), *by).agg(
        F.sum(-F.col("amount")).alias("value"))


def weekday_comparison(values: DataFrame, spark: SparkSession, start: str, end: str,
                       weeks: int = 4) -> DataFrame:
    """Each day against the mean of the same weekday in the prior weeks.

    Missing days count as 0; the change is 0 when the base is 0. Prior weeks
    are equi-joins on shifted dates rather than a global window.
    """
    spine = day_spine(spark, start, end)
    v = values.select("event_day", "value")
    out = spine.join(v, "event_day", "left").withColumn("day_value", money(F.coalesce("value", F.lit(0)))).drop("value")
    for k in range(1, weeks + 1):
        shifted = v.select(F.date_add("event_day", 7 * k).alias("event_day"), F.col("value").alias(f"_w{k}"))
        out = out.join(shifted, "event_day", "left")
    base = sum(F.coalesce(F.col(f"_w{k}").cast("double"), F.lit(0.0)) for k in range(1, weeks + 1)) / weeks
    out = out.withColumn("base", base)
    dv = F.col("day_value").cast("double")
    return out.select("event_day", "day_value", "base",
                      F.when(F.col("base") == 0, 0.0).otherwise((dv - F.col("base")) / F.col("base")).alias("change"))


def ratio_metrics(ledger: DataFrame, logins: DataFrame, spark: SparkSession, start: str, end: str,
                  days: int = 7) -> DataFrame:
    """Trailing 7-day fees per active account against the prior 7 days.

    Each distinct user-day of logins is spread over the report days whose
    window covers it (a bounded factor of 7) and counted distinct there.
    """
    fees = daily_fees(ledger)
    lo = F.date_sub(F.lit(start).cast("date"), 2 * days)
    spine = spark.range(1).select(F.explode(F.sequence(lo, F.lit(end).cast("date"))).alias("event_day"))
    offs = F.sequence(F.lit(0), F.lit(days - 1))
    f7 = fees.select(F.explode(offs).alias("_o"), "event_day", "value") \
        .groupBy(F.date_add("event_day", F.col("_o")).alias("event_day")).agg(F.sum("value").alias("fees_7d"))
    ud = logins.select("user_id", F.to_date("activity_date").alias("event_day")).distinct()
    a7 = ud.select("user_id", F.explode(offs).alias("_o"), "event_day") \
        .groupBy(F.date_add("event_day", F.col("_o")).alias("event_day")).agg(
            F.countDistinct("user_id").alias("active_7d"))
    t = spine.join(f7, "event_day", "left").join(a7, "event_day", "left").select(
        "event_day", money(F.coalesce("fees_7d", F.lit(0))).alias("fees_7d"),
        F.coalesce("active_7d", F.lit(0)).cast("bigint").alias("active_7d"))
    t = t.withColumn("arpu_7d", F.when(F.col("active_7d") == 0, 0.0).otherwise(
        F.col("fees_7d").cast("double") / F.col("active_7d")))
    prior = t.select(F.date_add("event_day", days).alias("event_day"), F.col("arpu_7d").alias("prior_arpu"))
    out = t.join(prior, "event_day", "left").filter(
        (F.col("event_day") >= F.lit(start).cast("date")) & (F.col("event_day") <= F.lit(end).cast("date")))
    out = out.withColumn("prior_arpu", F.coalesce("prior_arpu", F.lit(0.0)))
    return out.select("event_day", "fees_7d", "active_7d", "arpu_7d", "prior_arpu",
                      F.when(F.col("prior_arpu") == 0, 0.0).otherwise(F.col("arpu_7d") / F.col("prior_arpu") - 1).alias("change"))


def weekly_revenue_pivot(fees_by_type: DataFrame, types: DataFrame, day: str, weeks: int = 4) -> DataFrame:
    """Fees per game type on a day and the same weekday 1..4 weeks earlier."""
    d = F.lit(day).cast("date")
    labels = {k: f"fees_w{k}" for k in range(weeks + 1)}
    f = fees_by_type.withColumn("_k", F.datediff(d, "event_day") / 7) \
        .filter((F.datediff(d, "event_day") % 7 == 0) & (F.col("_k") >= 0) & (F.col("_k") <= weeks)) \
        .withColumn("_k", F.col("_k").cast("int"))
    p = f.groupBy("gametype_id").pivot("_k", list(range(weeks + 1))).agg(F.sum("value"))
    out = types.select("gametype_id").distinct().join(p, "gametype_id", "left")
    return out.select("gametype_id", *[money(F.coalesce(F.col(str(k)), F.lit(0))).alias(labels[k])
                                       for k in range(weeks + 1)])


def explain_drops(fees_by_type: DataFrame, spark: SparkSession, start: str, end: str,
                  drop: float = -0.05, spike: float = 0.10, weeks: int = 4) -> DataFrame:
    """Days at least 5% under the mean of the prior four same weekdays when one
    of those weeks was a spike over 10% above the mean of the other three."""
    v = fees_by_type.select("gametype_id", "event_day", "value")
    types = v.select("gametype_id").distinct()
    grid = types.select("gametype_id", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("event_day"))
    out = grid.join(v, ["gametype_id", "event_day"], "left").withColumn(
        "day_value", money(F.coalesce("value", F.lit(0)))).drop("value")
    for k in range(1, weeks + 1):
        shifted = v.select("gametype_id", F.date_add("event_day", 7 * k).alias("event_day"),
                           F.col("value").cast("double").alias(f"_w{k}"))
        out = out.join(shifted, ["gametype_id", "event_day"], "left").withColumn(
            f"_w{k}", F.coalesce(f"_w{k}", F.lit(0.0)))
    ws = [F.col(f"_w{k}") for k in range(1, weeks + 1)]
    total = sum(ws)
    out = out.withColumn("mean4", total / weeks)
    spikes = [F.when(w > (1 + spike) * ((total - w) / (weeks - 1)), F.lit(str(k)))
              for k, w in enumerate(ws, start=1)]
    out = out.withColumn("spike_weeks", F.concat_ws(",", *spikes))
    keep = ((F.col("day_value").cast("double") <= (1 + drop) * F.col("mean4"))
            & (F.col("mean4") > 0) & (F.col("spike_weeks") != ""))
    return out.filter(keep).select("gametype_id", "event_day", "day_value", "mean4", "spike_weeks")


def daily_scorecard(spark: SparkSession, funnel: DataFrame, mix: DataFrame, kpis: DataFrame,
                    cohorts: DataFrame, as_of: str, days: int = 35) -> DataFrame:
    """One row per day of the trailing window from the signup funnel, player
    mix, site-wide cash KPIs and depositor cohorts (left joins on a spine, so
    a missing part leaves nulls instead of dropping the day). The cohorts'
    ``ftds`` equal those of the funnel and are left out."""
    end = F.lit(as_of).cast("date")
    spine = spark.range(1).select(F.explode(F.sequence(F.date_sub(end, days - 1), end)).alias("event_day"))
    k = kpis.filter(F.col("platform") == "all").drop("platform")
    c = cohorts.drop("ftds").withColumnRenamed("ftd_day", "event_day")
    return (spine.join(funnel, "event_day", "left").join(mix, "event_day", "left")
            .join(k, "event_day", "left").join(c, "event_day", "left"))
