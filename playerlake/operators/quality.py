"""Data-quality gates. Each returns rows of
``(check_name, grp, observed, expected, passed)`` instead of polling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.functions.columns import on_days
from playerlake.operators.kpis import day_spine

GATE_COLUMNS = ["check_name", "grp", "observed", "expected", "passed"]


def check_arrival(sources: dict[str, tuple[DataFrame, str]], day: str, min_rows: int = 1,
                  check_name: str = "arrival") -> DataFrame:
    """Rows per source whose time column falls on the day, against a minimum."""
    d = F.lit(day).cast("date")
    parts = []
    for name, (df, ts) in sources.items():
        parts.append(df.filter(on_days(ts, day)).agg(F.count("*").alias("observed"))
                     .select(F.lit(check_name).alias("check_name"), F.lit(name).alias("grp"), "observed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", "grp", "observed", F.lit(int(min_rows)).cast("bigint").alias("expected"),
                      (F.col("observed") >= int(min_rows)).alias("passed"))


def hours_in_local_day(day: F.Column, zone: str) -> F.Column:
    """Number of clock hours in a local calendar day (23 or 25 on clock changes)."""
    start = F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))
    end = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.date_add(day, 1).cast("timestamp_ntz"))
    return F.timestamp_diff("HOUR", start, end)


def check_completeness(df: DataFrame, ts: str, spark: SparkSession, start: str, end: str,
                       zone: str = "America/Los_Angeles",
                       check_name: str = "hourly_completeness") -> DataFrame:
    """Distinct wall-clock hours with rows per day against the hours the day has."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    obs = df.filter(on_days(ts, start, end)).groupBy(F.to_date(ts).alias("event_day")) \
        .agg(F.countDistinct(F.hour(ts)).alias("observed"))
    out = day_spine(spark, start, end).join(obs, "event_day", "left")
    # A clock day has 23 hours in spring; the autumn day repeats an hour, but
    # its wall-clock hour values still number 24.
    expected = F.least(hours_in_local_day(F.col("event_day"), zone), F.lit(24))
    return out.select(F.lit(check_name).alias("check_name"),
                      F.date_format("event_day", "yyyy-MM-dd").alias("grp"),
                      F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
                      expected.cast("bigint").alias("expected")).withColumn(
        "passed", F.col("observed") >= F.col("expected"))


def check_volume(daily: DataFrame, day: str, grp: str, yesterday_ratio: float = 0.9,
                 week_ratio: float = 0.5) -> DataFrame:
    """Today's value against yesterday and the prior seven-day mean.

    ``daily`` holds (event_day, value); missing days are 0.
    """
    d = F.lit(day).cast("date")
    v = daily.filter((F.col("event_day") >= F.date_sub(d, 7)) & (F.col("event_day") <= d))
    a = v.agg(
        F.coalesce(F.sum(F.when(F.col("event_day") == d, F.col("value"))), F.lit(0)).alias("today"),
        F.coalesce(F.sum(F.when(F.col("event_day") == F.date_sub(d, 1), F.col("value"))), F.lit(0)).alias("yday"),
        (F.coalesce(F.sum(F.when(F.col("event_day") < d, F.col("value"))), F.lit(0)) / 7.0).alias("week"))
    y = a.select(F.lit("vs_yesterday").alias("check_name"), F.col("today").alias("observed"),
                 (F.lit(yesterday_ratio) * F.col("yday")).alias("expected"))
    w = a.select(F.lit("vs_7day").alias("check_name"), F.col("today").alias("observed"),
                 (F.lit(week_ratio) * F.col("week")).alias("expected"))
    return y.unionByName(w).select("check_name", F.lit(grp).alias("grp"),
                                   F.col("observed").cast("bigint").alias("observed"),
                                   F.col("expected").cast("double").alias("expected"),
                                   (F.col("observed") >= F.col("expected")).alias("passed"))


def check_coverage(facts: DataFrame, key: str, day_col: str, spark: SparkSession, start: str,
                   end: str, check_name: str = "coverage") -> DataFrame:
    """Every expected key has rows on every day of the range."""
    keys = facts.select(key).distinct()
    grid = keys.select(key, F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("_day"))
    obs = facts.groupBy(key, F.col(day_col).alias("_day")).agg(F.count("*").alias("observed"))
    out = grid.join(obs, [key, "_day"], "left")
    return out.select(F.lit(check_name).alias("check_name"),
                      F.concat(F.col(key), F.lit(":"), F.date_format("_day", "yyyy-MM-dd")).alias("grp"),
                      F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
                      F.lit(1).cast("bigint").alias("expected")).withColumn("passed", F.col("observed") >= 1)


def check_dropouts(metrics_long: DataFrame, day: str, exempt: Sequence[str] = (),
                   by: Sequence[str] = ("platform",)) -> DataFrame:
    """Metrics positive yesterday that are zero, null or absent today."""
    d = F.lit(day).cast("date")
    m = metrics_long.filter(~F.col("variable").isin(*exempt)) if exempt else metrics_long
    y = m.filter(F.col("event_day") == F.date_sub(d, 1)).select(*by, "variable", F.col("metric_value").alias("yesterday"))
    t = m.filter(F.col("event_day") == d).select(*by, "variable", F.col("metric_value").alias("today"))
    keys = list(by) + ["variable"]
    cond = [y[k].eqNullSafe(t[k]) for k in keys]
    j = y.join(t, cond, "left").select(*[y[k] for k in keys], "yesterday", "today")
    return j.filter((F.col("yesterday") > 0) & (F.col("today").isNull() | (F.col("today") == 0)))
