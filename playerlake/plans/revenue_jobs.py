"""Revenue, KPI, fraud and quality jobs over the ledger and activity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.operators import fraud, kpis, quality
from playerlake.operators import ledger as led
from playerlake.plans import base
from playerlake.sources.tables import Tables

FIRST_DAY = "2026-01-01"
REPORT_DAY = "2026-06-30"


def classify_ledger_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game and platform (desktop, mobile web, app) of each ledger row."""
    return led.classify_ledger_platform(base.ledger_platform(Tables(spark, data_dir)))


def user_day_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily per-account fees, games, winnings and net revenue per game."""
    return led.user_day_game(base.ledger_platform(Tables(spark, data_dir)))


def deposit_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and second deposit of each account."""
    return led.deposit_milestones(base.ledger_platform(Tables(spark, data_dir)))


def loyalty_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loyalty points and the tier they set for the next month."""
    return led.loyalty_tiers(Tables(spark, data_dir).ledger)


def game_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site margin per day and game type."""
    t = Tables(spark, data_dir)
    return led.game_margin(t.ledger, t.tournaments)


def daily_cash_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cash-game report per game type and platform."""
    t = Tables(spark, data_dir)
    return led.daily_cash_game_stats(base.ledger_platform(t), led.game_margin(t.ledger, t.tournaments), t.players)


def entry_net_revenue(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    """Net revenue of recent app entries into closed tournaments."""
    t = Tables(spark, data_dir)
    return led.entry_net_revenue(base.ledger_platform(t), t.tournaments, as_of)


def tournament_entry_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device of each cash entry: latest app event before it, else the last-used device."""
    t = Tables(spark, data_dir)
    return led.attribute_entries(t.ledger, t.client_events)


def cash_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cash KPIs in total and by platform."""
    return kpis.cash_kpis(base.ledger_platform(Tables(spark, data_dir)))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash KPIs melted to (day, platform, variable, value)."""
    return kpis.metrics_long(cash_kpis(spark, data_dir))


def check_dropouts(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Cash KPI metrics positive yesterday and zero or missing today."""
    return quality.check_dropouts(metrics_long(spark, data_dir), day)


def signup_funnel(spark: SparkSession, data_dir: str, start: str = FIRST_DAY, end: str = REPORT_DAY) -> DataFrame:
    """Daily guests, registrations by platform, first games and first deposits."""
    t = Tables(spark, data_dir)
    return kpis.signup_funnel(t.players, t.logins, spark, start, end)


def player_mix(spark: SparkSession, data_dir: str, start: str = FIRST_DAY, end: str = REPORT_DAY) -> DataFrame:
    """Daily active accounts, players, cash players and depositor mixes."""
    t = Tables(spark, data_dir)
    return kpis.player_mix(t.logins, t.game_plays, t.ledger, spark, start, end)


def depositor_cohorts(spark: SparkSession, data_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Per first-deposit day: second deposits, net deposits and weekly retention."""
    t = Tables(spark, data_dir)
    milestones = led.deposit_milestones(t.ledger.withColumn("platform", F.lit(None).cast("string")))
    return kpis.depositor_cohorts(milestones, t.ledger, as_of)


def daily_scorecard(spark: SparkSession, data_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """One row per day of the trailing 35 days: funnel, mix, cash KPIs, cohorts."""
    return kpis.daily_scorecard(spark, signup_funnel(spark, data_dir), player_mix(spark, data_dir),
                                cash_kpis(spark, data_dir), depositor_cohorts(spark, data_dir, as_of), as_of)


def weekday_comparison(spark: SparkSession, data_dir: str, start: str = "2026-01-29",
                       end: str = REPORT_DAY) -> DataFrame:
    """Daily cash fees against the mean of the prior four same weekdays."""
    return kpis.weekday_comparison(kpis.daily_fees(Tables(spark, data_dir).ledger), spark, start, end)


def ratio_metrics(spark: SparkSession, data_dir: str, start: str = "2026-01-14", end: str = REPORT_DAY) -> DataFrame:
    """Seven-day fees per active account against the prior seven days."""
    t = Tables(spark, data_dir)
    return kpis.ratio_metrics(t.ledger, t.logins, spark, start, end)


def _fees_by_type(t: Tables) -> DataFrame:
    types = t.tournaments.select(F.col("tournament_id").alias("product_id"), "gametype_id")
    return kpis.daily_fees(t.ledger.join(types, "product_id"), by=["gametype_id"])


def weekly_revenue_pivot(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Fees per game type on a day and the same weekday one to four weeks back."""
    t = Tables(spark, data_dir)
    return kpis.weekly_revenue_pivot(_fees_by_type(t), t.tournaments, day)


def explain_drops(spark: SparkSession, data_dir: str, start: str = "2026-01-29", end: str = REPORT_DAY) -> DataFrame:
    """Game-type days well under their weekday mean with a spike week behind it."""
    return kpis.explain_drops(_fees_by_type(Tables(spark, data_dir)), spark, start, end)


def deposit_spikes(spark: SparkSession, data_dir: str, today: str = REPORT_DAY) -> DataFrame:
    """Accounts whose deposits yesterday jumped far above their recent level."""
    t = Tables(spark, data_dir)
    return fraud.deposit_spikes(t.ledger, t.players, today)


def deposit_without_play(spark: SparkSession, data_dir: str, today: str = REPORT_DAY) -> DataFrame:
    """First depositors of eleven days ago who have not played since."""
    t = Tables(spark, data_dir)
    return fraud.deposit_without_play(t.players, t.game_plays, t.ledger, today)


def large_purses(spark: SparkSession, data_dir: str, today: str = REPORT_DAY) -> DataFrame:
    """Paid bracket tournaments closing today with a large purse."""
    return fraud.large_purses(Tables(spark, data_dir).tournaments, today)


def large_progressive_prizes(spark: SparkSession, data_dir: str, today: str = REPORT_DAY) -> DataFrame:
    """Progressive tournaments closed in the prior two days with a large prize."""
    t = Tables(spark, data_dir)
    return fraud.large_progressive_prizes(t.ledger, t.tournaments, today)


def check_arrival(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Each source has rows for the day."""
    t = Tables(spark, data_dir)
    return quality.check_arrival({"client_events": (t.client_events, "event_time"), "ledger": (t.ledger, "trans_date"),
                                  "logins": (t.logins, "activity_date"), "game_plays": (t.game_plays, "start_time")},
                                 day)


def check_completeness(spark: SparkSession, data_dir: str, start: str = "2026-03-01",
                       end: str = "2026-03-14") -> DataFrame:
    """Every local hour of each day has app events (23 on the spring change)."""
    return quality.check_completeness(Tables(spark, data_dir).client_events, "event_time", spark, start, end)


def check_volume(spark: SparkSession, data_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Today's active devices against yesterday and the prior week's mean."""
    ev = Tables(spark, data_dir).client_events
    dau = ev.filter(F.col("idfv").isNotNull()).groupBy("event_day").agg(F.countDistinct("idfv").alias("value"))
    return quality.check_volume(dau, day, "client_events")


def check_coverage(spark: SparkSession, data_dir: str, start: str = "2026-06-24", end: str = REPORT_DAY) -> DataFrame:
    """Every app with spend has spend rows on each day of the last week."""
    r = base.spend_rollup(Tables(spark, data_dir))
    return quality.check_coverage(r, "canonical_app", "start_date", spark, start, end, "spend_coverage")
