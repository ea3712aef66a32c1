"""From click to cost, linked accounts, email campaigns and adaptive histograms, against plain SQL or Python."""

import csv
import datetime as dt
import io
import math
import random
import zipfile
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from playerlake.operators import acquisition as acq
from playerlake.operators.graphs import connected
from playerlake.operators.identity import first_resolvable
from playerlake.plans import acquisition_jobs
from playerlake.plans.result_sql import load_result_sql

from helpers import same_rows

SQL = load_result_sql()


def test_later_pairs_never_change_a_resolved_touch(spark):
    at = lambda day, hour=0: dt.datetime(2026, 3, day, hour)
    touches = spark.createDataFrame([("iOS", "A", "V", at(1).date()), ("ios", "B", None, at(1).date()), ("android", "A", "D", at(10).date()), (None, "A", "V", at(1).date())],
                                    "platform string, id1 string, id2 string, click_day date")
    pairs = [("V", "x", "user_id", at(4)), ("W", "A", "idfa", at(4, 5)), ("U", "A", "idfa", at(5)), ("Q", "B", "idfa", at(17)), ("T", "D", "android_id", at(2))]
    found = lambda rows: [tuple(r)[4:] for r in first_resolvable(touches, spark.createDataFrame(rows, "idfv string, id string, id_type string, first_seen timestamp_ntz")).collect()]
    expected = Counter([("W", "advertising", at(4).date()), (None, None, None), ("T", "vendor", at(10).date()), (None, None, None)])
    assert Counter(found(pairs)) == expected
    pairs[3] = ("Q", "B", "idfa", at(16))  # just within 15 days
    assert ("Q", "advertising", at(16).date()) in found(pairs)
    assert Counter(found(pairs[:3] + [("A0", "A", "idfa", at(6))] + pairs[4:])) == expected


def test_rules_name_networks_before_the_clean_up(spark, sf001):
    day = dt.date.fromisoformat
    rows = [("gem_league", "PixelNest - iOS", "iOS", day("2026-04-01")), ("other", "pixelnest", "ios", day("2026-04-01")), ("gem_league", "Rewards Search", "a", day("2026-03-31")),
            ("x", "Big Rewards", "a", day("2026-03-31")), ("x", "Big Rewards", "a", day("2026-04-01"))]
    spend = spark.createDataFrame([(*r, 1.5, 1, 2, 3) for r in rows], "app string, source string, platform string, start_date date, adn_cost double, adn_impressions long, adn_clicks long, adn_installs long")
    found = {(r.canonical_network, r.rule_no) for r in acq.rule_mapped_spend(spend).collect()}
    assert found == {("PIXELNESTGEMS", 3), ("PIXELNEST", 0), ("SEARCHADS", 1), ("LEGACYREWARDS", 2), ("BIGREWARDS", 0)}
    own = acq.rule_mapped_spend(spend, [acq.NameRule("ALL", {"source": "%"}, first_day="2026-04-01")])
    assert {(r.canonical_network, r.rule_no) for r in own.filter("rule_no > 0").collect()} == {("ALL", 1)}
    assert "NEST" in {r.canonical_network for r in acq.canonical_names(spend, [acq.NameRule("NEST", {"source": "pixel%"})]).collect()}
    with pytest.raises(ValueError):
        acq.canonical_names(spend, acq.NETWORK_RULES)
    total = lambda df, *c: tuple(df.agg(*(F.round(F.sum(x), 4) for x in c)).first())
    assert total(acquisition_jobs.rule_mapped_spend(spark, sf001), "cost", "clicks") == total(acquisition_jobs.spend_import(spark, sf001), "adn_cost", "adn_clicks")


def test_ad_return_of_each_side(spark):
    """One campaign with both sides, one with only cost, one with only installs."""
    day = dt.date(2026, 6, 10)
    clicks = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "feed_row_id long, campaign string")
    first = spark.createDataFrame([(i, f"d{i}", dt.datetime(2026, 6, 10, i)) for i in range(1, 6)], "feed_row_id long, synthetic_id string, install_date timestamp_ntz")
    horizon = spark.createDataFrame([("d1", 5.0, 9.0), ("d4", 7.0, 7.0)], "idfv string, deposits_d7 double, deposits_d30 double")
    spend = spark.createDataFrame([("a", day, 4.0), ("a", day, 6.0), ("c", day, 3.0)], "adn_campaign_id string, start_date date, adn_cost double")
    found = acq.return_on_ad_spend(clicks, first, horizon, spend, "2026-06-30").collect()
    assert same_rows(found, [("a", day, 10.0, 2, 5.0, None, 5.0, 0.5, None), ("b", day, 0.0, 1, 0.0, None, 0.0, None, None), ("c", day, 3.0, 0, 0.0, None, None, 0.0, None)])


def brute_groups(pairs):
    label = {n: n for p in pairs for n in p}
    for _ in label:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_groups_of_any_shape(spark):
    random.seed(4)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(500 + i, 500) for i in range(80)] + [(random.randrange(1000, 1100), random.randrange(1000, 1100)) for _ in range(70)] + [(7, 7)]
    found = {r.node: r.group_id for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == brute_groups([p for p in pairs if p[0] != p[1]])
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0
