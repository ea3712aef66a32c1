"""Business metrics per app: revenue, actives, retention, roll-ups to studios and groups, budgets and notes.

Daily frames hold one row per app and day, so everything after the first grouping is as small
as the number of apps times days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ad formats that earn money, with the price above which an impression is taken for an error and counts 0.
AD_FORMATS = (("Fullscreen", 2.0), ("Rewarded Video", 2.0), ("Banner", None))
LATE_NOTE = "Data is late"


def change(value: Column, base: Column) -> Column:
    """Relative change; 0 for a zero base, null for a missing one."""
    return F.when(base == 0, 0.0).otherwise((value - base) / base)


def column_name(ad_format: str) -> str:
    return ad_format.lower().replace(" ", "_")


def title_revenue(events: DataFrame, formats: Sequence[tuple[str, float | None]] = AD_FORMATS) -> DataFrame:
    """Per app and day: purchases, ad revenue per format and in all.

    Redelivered events count once. Impressions without a player earn nothing; neither do those with a
    blank or unreadable price, or one above the cap of their format.
    """
    once = events.filter(F.col("event_name").isin("purchase", "ad_impression")).dropDuplicates(["event_id"])
    shown = (F.col("event_name") == "ad_impression") & F.col("player_id").isNotNull()
    price = F.split_part("ad_price", F.lit("|"), F.lit(3)).try_cast("double")
    names = [f"{column_name(name)}_revenue" for name, _ in formats]
    earned = [F.when(shown & (F.split_part("ad_unit", F.lit("|"), F.lit(4)) == name) & (F.lit(True) if cap is None else price <= cap), price)
              for name, cap in formats]
    days = once.groupBy("app_name", F.to_date("event_time").alias("event_day")).agg(
        F.coalesce(F.sum(F.when(F.col("event_name") == "purchase", F.col("amount"))).cast("double"), F.lit(0.0)).alias("purchases"),
        *[F.coalesce(F.sum(e), F.lit(0.0)).alias(n) for n, e in zip(names, earned)])
    return days.withColumn("ad_revenue", sum((F.col(n) for n in names), F.lit(0.0)))


def title_actives(events: DataFrame, start: str, end: str, horizons: Sequence[int] = (1, 7, 30), window_days: int = 30) -> DataFrame:
    """Per app and day of the range: active players of the day and of ``window_days``, new and paying players, and day-N retention.

    A player is installed on the first day seen in the app. Each active day covers the following days until the next
    one or the window's end; these spans don't overlap, so a running sum of their ends counts distinct players.
    """
    days = (events.filter(F.col("player_id").isNotNull() & (F.col("event_time") < F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")))
            .groupBy("app_name", "player_id", F.to_date("event_time").alias("event_day")).agg(F.max(F.col("event_name") == "purchase").alias("paid")))
    own = Window.partitionBy("app_name", "player_id").orderBy("event_day")
    span_end = F.date_add("event_day", window_days)
    spans = days.select("app_name", "event_day", "paid", F.datediff("event_day", F.first("event_day").over(own)).alias("age"),
                        F.least(F.lead("event_day").over(own), span_end).alias("until"))
    ends = F.explode(F.array(F.struct(F.col("event_day").alias("day"), F.lit(1).alias("step")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("step"))))
    marks = spans.select("app_name", "paid", "age", ends.alias("m")).select("app_name", "paid", "age", "m.*")
    count = lambda condition: F.count(F.when((F.col("step") == 1) & condition, 1))
    totals = marks.groupBy("app_name", F.col("day").alias("event_day")).agg(
        F.sum("step").alias("delta"), count(F.lit(True)).alias("daily_active_users"), count(F.col("age") == 0).alias("installs"),
        count(F.col("paid")).alias("payers"), *[count(F.col("age") == n).alias(f"day{n}_retained") for n in horizons])
    spine = totals.groupBy("app_name").agg(F.min("event_day").alias("first")).select(
        "app_name", F.explode(F.sequence(F.least("first", F.lit(start).cast("date")), F.lit(end).cast("date"))).alias("event_day"))
    full = spine.join(totals, ["app_name", "event_day"], "left").fillna(0)
    by_day = Window.partitionBy("app_name").orderBy("event_day")
    return full.select(
        "app_name", "event_day", "daily_active_users", F.sum("delta").over(by_day).alias("monthly_active_users"), "installs", "payers",
        *[c for n in horizons for c in (F.lag("installs", n, 0).over(by_day).alias(f"day{n}_installs"), F.col(f"day{n}_retained"))],
    ).filter(F.col("event_day") >= F.lit(start).cast("date"))


def report_ratios(kpis: DataFrame, start: str, days: int = 7, horizons: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Per app and day from ``start``: retention rates, share of payers, and bookings per active user over ``days`` with the change on the ``days`` before.

    ``kpis`` holds every day of an app from ``2 * days - 1`` days before ``start``. All ratios are of sums; one over zero is 0.
    """
    ratio = lambda top, bottom: F.when(bottom == 0, 0.0).otherwise(top / bottom)
    by_day = Window.partitionBy("app_name").orderBy("event_day")

    def per_user(first: int, last: int) -> Column:
        span = by_day.rowsBetween(first, last)
        return F.coalesce(ratio(F.sum("transactional_bookings").over(span), F.sum("daily_active_users").over(span)), F.lit(0.0))

    found = kpis.select("app_name", "event_day", *[ratio(F.col(f"day{n}_retained"), F.col(f"day{n}_installs")).alias(f"day{n}_rr") for n in horizons],
                        ratio(F.col("payers"), F.col("daily_active_users")).alias("pct_payers"),
                        per_user(1 - days, 0).alias("rolling_arpdau"), per_user(1 - 2 * days, -days).alias("prior_arpdau"))
    return found.withColumn("arpdau_change", change(F.col("rolling_arpdau"), F.col("prior_arpdau"))).filter(F.col("event_day") >= F.lit(start).cast("date"))


def roll_up(daily: DataFrame, groups: DataFrame, sums: Sequence[str] = ("value",)) -> DataFrame:
    """Daily sums per level (app, studio, group), name and metric.

    ``groups`` holds app_name, studio and the list ``groups``; an app may be in several groups or in none. An app that it lacks has its own level only.
    """
    member = lambda level, name: F.struct(F.lit(level).alias("level"), name.alias("name"))
    own = F.array(member("app", F.col("app_name")), member("studio", F.col("studio")))
    shared = F.transform(F.array_distinct(F.coalesce("groups", F.array().cast("array<string>"))), lambda g: member("group", g))
    levels = daily.join(groups, "app_name", "left").withColumn("l", F.explode(F.concat(own, shared))).filter("l.name is not null")
    return levels.groupBy("l.level", "l.name", "metric", "event_day").agg(*[F.sum(c).alias(c) for c in sums])


def against_weekdays(daily: DataFrame, weeks: int = 4) -> DataFrame:
    """Each day's value against the mean of the same weekday in the ``weeks`` before; ``daily`` holds every day of a name and metric."""
    by_day = Window.partitionBy("level", "name", "metric").orderBy("event_day")
    base = sum((F.lag("value", 7 * k, 0.0).over(by_day) for k in range(1, weeks + 1)), F.lit(0.0)) / weeks
    rows = daily.select("level", "name", "metric", "event_day", F.col("value").alias("day_value"), base.alias("base"))
    return rows.withColumn("change", change(F.col("day_value"), F.col("base")))


def month_means(daily: DataFrame, day: str) -> DataFrame:
    """Daily mean of the month up to ``day`` against the mean of last month and of the budget of the same days.

    ``daily`` has value and budget for every day. Days without a budget don't count in its mean; with none at all, budget columns are null.
    """
    today = F.lit(day).cast("date")
    month = F.trunc(today, "month")
    current = F.col("event_day").between(month, today)
    before = (F.col("event_day") >= F.add_months(month, -1)) & (F.col("event_day") < month)
    means = daily.groupBy("level", "name", "metric").agg(
        F.avg(F.when(current, F.col("value"))).alias("month_mean"), F.avg(F.when(before, F.col("value"))).alias("last_month_mean"),
        F.avg(F.when(current, F.col("budget"))).alias("budget_mean"))
    return means.select("level", "name", "metric", "month_mean", "last_month_mean", change(F.col("month_mean"), F.col("last_month_mean")).alias("month_change"),
                        "budget_mean", change(F.col("month_mean"), F.col("budget_mean")).alias("budget_gap"))


def with_late_notes(notes: DataFrame, expected: DataFrame, delivered: DataFrame) -> DataFrame:
    """``notes`` with one automatic note for each expected app and day without data, and without such notes once data has come."""
    kept = notes.filter(~(F.col("is_auto") & (F.col("annotation") == LATE_NOTE)))
    late = expected.join(delivered, ["app_name", "report_date"], "left_anti").select(
        F.lit(None).cast("bigint").alias("note_id"), "report_date", "app_name", F.lit(LATE_NOTE).alias("annotation"), F.lit(True).alias("is_auto"),
        F.date_add("report_date", 1).cast("timestamp_ntz").alias("created_time"))
    return kept.select(*late.columns).unionByName(late)


def pick_notes(notes: DataFrame) -> DataFrame:
    """One note per app and report day: a manual one before an automatic one, late data before other automatic notes, then the newest."""
    late = F.col("is_auto") & (F.col("annotation") == LATE_NOTE)
    order = F.struct(~F.col("is_auto"), late, "created_time", "note_id")
    return notes.groupBy("app_name", "report_date").agg(F.max_by(F.struct("annotation", "is_auto", "created_time"), order).alias("n")).select(
        "app_name", "report_date", "n.*")
