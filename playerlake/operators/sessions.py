"""Sessions and activity: sessionization, device days, device dimension.

Sessionization is written so that no single task ever holds all events of
one key. A shared test device or a very heavy player can own a large share
of all rows, so windows over raw rows are partitioned by (key, time bucket);
only small per-bucket summaries are ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlake.functions.columns import (
    account_id,
    device_type_from_model,
    epoch_micros,
    os_from_model,
    whole_seconds_between,
)

DEFAULT_BUCKET_SECONDS = 3600


def assign_sessions(events: DataFrame, keys: Sequence[str], ts: str, gap_seconds: int,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Tag each event with the start of its session.

    A new session starts when the gap to the key's previous event is strictly
    over ``gap_seconds``. Adds ``_us`` (epoch microseconds of ``ts``) and
    ``session_start_us``. Events sharing a timestamp fall in the same session
    (the running frame is a range frame, so tied rows are peers).

    The previous event is looked up inside the (key, bucket) window first and
    otherwise taken from the summary of earlier buckets, so per-task work is
    bounded by the bucket, not by the key.
    """
    keys = list(keys)
    gap_us = F.lit(int(gap_seconds) * 1_000_000)
    bucket_us = int(bucket_seconds) * 1_000_000
    d = (events
         .withColumn("_us", epoch_micros(ts))
         .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_us))))
    w_in = Window.partitionBy(*keys, "_b").orderBy("_us")
    d = d.withColumn("_prev_in", F.lag("_us").over(w_in))
    inner_start = F.col("_prev_in").isNotNull() & ((F.col("_us") - F.col("_prev_in")) > gap_us)
    buckets = d.groupBy(*keys, "_b").agg(
        F.min("_us").alias("_first_us"),
        F.max("_us").alias("_last_us"),
        F.max(F.when(inner_start, F.col("_us"))).alias("_last_inner_start"),
    )
    w_b = Window.partitionBy(*keys).orderBy("_b")
    buckets = buckets.withColumn("_prev_last", F.lag("_last_us").over(w_b))
    first_starts = (F.col("_prev_last").isNull()
                    | ((F.col("_first_us") - F.col("_prev_last")) > gap_us))
    buckets = buckets.withColumn(
        "_bucket_last_start",
        F.coalesce(F.col("_last_inner_start"), F.when(first_starts, F.col("_first_us"))),
    ).withColumn(
        "_carried_start",
        F.max("_bucket_last_start").over(w_b.rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*keys, "_b", "_prev_last", "_carried_start")
    d = d.join(buckets, [*keys, "_b"], "inner")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_last"))
    is_start = prev.isNull() | ((F.col("_us") - prev) > gap_us)
    d = d.withColumn(
        "_start_in",
        F.max(F.when(is_start, F.col("_us"))).over(
            w_in.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    return (d.withColumn("session_start_us", F.coalesce("_start_in", "_carried_start"))
            .drop("_b", "_prev_in", "_prev_last", "_carried_start", "_start_in"))


def device_sessions(events: DataFrame, gap_seconds: int = 900, drop_zero: bool = True,
                    model_chars: int = 80,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> tuple[DataFrame, DataFrame]:
    """App sessions per device (idfv as stored).

    Returns ``(sessions, tagged_events)``: one row per session with start and
    end, whole-second duration, first event day, numbering within the device
    day and the device description; and the input events tagged with their
    session start so later jobs can attach events without a range join.
    """
    ev = events.filter(F.col("idfv").isNotNull())
    tagged = assign_sessions(ev, ["idfv"], "event_time", gap_seconds, bucket_seconds)
    s = tagged.groupBy("idfv", "session_start_us").agg(
        F.min("event_time").alias("start_ts"),
        F.max("event_time").alias("end_ts"),
        F.min("event_day").alias("event_day"),
        F.max("device_model").alias("_model"),
    )
    s = s.withColumn("duration_s", whole_seconds_between("start_ts", "end_ts"))
    if drop_zero:
        s = s.filter(F.col("duration_s") > 0)
    model = F.substring(F.col("_model"), 1, model_chars)
    s = (s.withColumn("device_model", model)
         .withColumn("platform", os_from_model("device_model"))
         .withColumn("device_type", device_type_from_model("device_model")))
    w = Window.partitionBy("idfv", "event_day").orderBy("start_ts")
    s = s.withColumn("session", F.row_number().over(w).cast("int"))
    sessions = s.select("event_day", "idfv", "session", "start_ts", "end_ts",
                        F.col("duration_s").cast("bigint").alias("duration_s"),
                        "platform", "device_type", "device_model", "session_start_us")
    return sessions, tagged


SESSION_COLUMNS = ["event_day", "idfv", "session", "start_ts", "end_ts", "duration_s",
                   "platform", "device_type", "device_model"]


def web_sessions(games: DataFrame, gap_seconds: int = 1200,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Web play sessions per account from games played; zero-length kept."""
    tagged = assign_sessions(games.select("user_id", "start_time"), ["user_id"],
                             "start_time", gap_seconds, bucket_seconds)
    s = tagged.groupBy("user_id", "session_start_us").agg(
        F.min("start_time").alias("start_time"), F.max("start_time").alias("end_time"))
    w = Window.partitionBy("user_id").orderBy("start_time")
    return s.select(
        "user_id",
        F.row_number().over(w).cast("int").alias("session"),
        "start_time", "end_time",
        whole_seconds_between("start_time", "end_time").cast("bigint").alias("duration_seconds"),
    )


def classify_device_models(events: DataFrame) -> DataFrame:
    """Each distinct device model with its OS family and device type."""
    m = events.select("device_model").distinct()
    return m.select("device_model",
                    os_from_model("device_model").alias("platform"),
                    device_type_from_model("device_model").alias("device_type"))


def device_days(sessions: DataFrame) -> DataFrame:
    """Per device and day: first and last activity, sessions and play seconds."""
    return sessions.groupBy("event_day", "idfv").agg(
        F.min("start_ts").alias("first_active"),
        F.max("end_ts").alias("last_active"),
        F.count("*").alias("sessions"),
        F.sum("duration_s").cast("bigint").alias("play_duration_s"),
        F.max("platform").alias("platform"),
        F.max("device_type").alias("device_type"),
        F.max("device_model").alias("device_model"),
    )


def device_dimension(days: DataFrame) -> DataFrame:
    """One row per device: install day and time, last activity, descriptive fields."""
    return days.groupBy("idfv").agg(
        F.min("event_day").alias("install_day"),
        F.min("first_active").alias("install_time"),
        F.max("last_active").alias("last_active"),
        F.count("*").alias("active_days"),
        F.max("platform").alias("platform"),
        F.max("device_type").alias("device_type"),
        F.max("device_model").alias("device_model"),
    )


def user_day_activity(events: DataFrame) -> DataFrame:
    """Per account and day: first and last app event and the event count."""
    ev = events.withColumn("_acct", account_id("user_id")).filter(F.col("_acct").isNotNull())
    return ev.groupBy(F.col("_acct").alias("user_id"), "event_day").agg(
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count("*").alias("events"),
    )


def account_sessions(sessions: DataFrame, tagged_events: DataFrame) -> DataFrame:
    """Distinct (account, session) pairs from events that fall in each session.

    Events carry their session start from :func:`device_sessions`, so this is
    an equi-join on (idfv, session start) rather than a range join.
    """
    acct = (tagged_events
            .select("idfv", "session_start_us", account_id("user_id").alias("user_id"))
            .filter(F.col("user_id").isNotNull())
            .distinct())
    return acct.join(sessions, ["idfv", "session_start_us"], "inner")


def events_in_sessions(sessions: DataFrame, tagged_events: DataFrame) -> DataFrame:
    """Per account: total session seconds, sessions and distinct session days."""
    pairs = account_sessions(sessions, tagged_events)
    return pairs.groupBy("user_id").agg(
        F.sum("duration_s").cast("bigint").alias("session_seconds"),
        F.count("*").alias("sessions"),
        F.countDistinct("event_day").alias("session_days"),
    )


def events_in_intervals(events: DataFrame, intervals: DataFrame, key: str, ts: str,
                        start: str, end: str,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Range join: events with ``start <= ts <= end`` of an interval of the same key.

    Intervals are spread over the time buckets they cover and joined on
    (key, bucket), so a key with many events and intervals never forms all
    pairs; each event meets only the intervals of its own bucket.
    """
    b = int(bucket_seconds) * 1_000_000
    iv = intervals.withColumn(
        "_b", F.explode(F.sequence(F.floor(epoch_micros(start) / b),
                                   F.floor(epoch_micros(end) / b))))
    ev = events.withColumn("_b", F.floor(epoch_micros(ts) / b))
    cond = [ev[key] == iv[key], ev["_b"] == iv["_b"], ev[ts] >= iv[start], ev[ts] <= iv[end]]
    return ev.join(iv, cond, "inner").drop(iv[key]).drop(ev["_b"]).drop(iv["_b"])


def stitch_sessions(stored: DataFrame, fresh: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """Merge freshly computed sessions into stored ones.

    Sessions of a device are ordered by start; one continues the previous
    group when it starts no more than the gap after the latest end seen so
    far, so overlapping and adjoining intervals merge and a re-read session
    is never inserted twice. Session numbers are recomputed. The window is
    per device over sessions, whose count is bounded by time, not by rows.
    """
    cols = ["idfv", "start_ts", "end_ts", "event_day", "device_model"]
    both = stored.select(*cols).unionByName(fresh.select(*cols))
    w = Window.partitionBy("idfv").orderBy("start_ts", "end_ts")
    prev_end = F.max(epoch_micros("end_ts")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = prev_end.isNull() | ((epoch_micros("start_ts") - prev_end) > int(gap_seconds) * 1_000_000)
    both = both.withColumn("_new", F.when(starts, 1).otherwise(0))
    both = both.withColumn("_grp", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    s = both.groupBy("idfv", "_grp").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.min("event_day").alias("event_day"), F.max("device_model").alias("device_model"))
    s = (s.withColumn("duration_s", whole_seconds_between("start_ts", "end_ts").cast("bigint"))
         .withColumn("platform", os_from_model("device_model"))
         .withColumn("device_type", device_type_from_model("device_model")))
    w2 = Window.partitionBy("idfv", "event_day").orderBy("start_ts")
    return s.withColumn("session", F.row_number().over(w2).cast("int")).select(*SESSION_COLUMNS)


def present_sessions(stored: DataFrame) -> DataFrame:
    """Sessions as readers see them: single events dropped, described and numbered within the device day."""
    s = stored.withColumn("duration_s", whole_seconds_between("start_ts", "end_ts").cast("bigint")).filter(F.col("duration_s") > 0)
    s = s.withColumn("device_model", F.substring("device_model", 1, 80))
    s = s.withColumn("platform", os_from_model("device_model")).withColumn("device_type", device_type_from_model("device_model"))
    w = Window.partitionBy("idfv", "event_day").orderBy("start_ts")
    return s.withColumn("session", F.row_number().over(w).cast("int")).select(*SESSION_COLUMNS)
