"""Property checks against brute-force versions on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from playerlake.operators import sessions

T0 = dt.datetime(2026, 3, 1)


def brute(times, gap):
    out, start, prev = [], None, None
    for t in sorted(times):
        if prev is None or t - prev > gap:
            if start is not None:
                out.append((start, prev))
            start = t
        prev = t
    out.append((start, prev))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=20000), min_size=1, max_size=60),
       st.sampled_from([300, 900, 1200]), st.sampled_from([600, 3600]))
def test_sessions_match_brute_force(spark, secs, gap, bucket):
    rows = [("K", T0 + dt.timedelta(seconds=s)) for s in secs]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    tagged = sessions.assign_sessions(df, ["k"], "t", gap, bucket_seconds=bucket)
    got = sorted(((r.a - T0).total_seconds(), (r.b - T0).total_seconds()) for r in
                 tagged.groupBy("session_start_us").agg(F.min("t").alias("a"), F.max("t").alias("b")).collect())
    assert got == [(float(a), float(b)) for a, b in brute(secs, gap)]
