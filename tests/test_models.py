"""Stored models score as their terms say, and nothing after a run changes its scores."""

import datetime as dt
import math
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from playerlake.operators import models
from playerlake.plans import model_jobs as jobs
from playerlake.session import scratch_dir
from playerlake.sources.tables import Tables

from helpers import same_rows


def terms(spark, paths):
    return spark.createDataFrame([(p, t, float(w)) for p, own in paths.items() for t, w in own.items()], "model_filepath string, term string, weight double")


def test_the_newest_model_of_the_highest_version_scores(spark):
    path = "models/churn/x_v{}_c30_a30_i30_{}.bin".format
    df = terms(spark, {path(1, "2026-05-20"): {"intercept": 9}, path(2, "2026-04-01"): {"intercept": 8}, path(2, "2026-05-01"): {"intercept": 0, "a": 2, "edge_low": 0.5, "edge_medium": 0.7},
                       path(3, "2026-07-01"): {"intercept": 7}, "models/other.bin": {"intercept": 6}})
    model = models.current_models(df, "churn", "2026-06-30")
    assert [(r.model_version, r.model_date) for r in model.collect()] == [(2, dt.date(2026, 5, 1))]
    assert models.current_models(df, "churn", "2026-01-01").count() == 0 == models.current_models(df, "ltv", "2026-06-30").count()
    rows = spark.createDataFrame([(0.0,), (0.3,), (None,), (5.0,)], "a double").crossJoin(model)
    p = models.probability(models.linear_score(["a"]))
    found = {r.a: (r.p, r.band) for r in rows.withColumn("p", p).withColumn("band", models.stored_band(F.col("p"))).collect()}
    assert found == {0.0: (0.5, "low"), None: (0.5, "low"), 0.3: (1 / (1 + math.exp(-0.6)), "medium"), 5.0: (1 / (1 + math.exp(-10)), "high")}
    with pytest.raises(Exception, match="no feature for the model terms a"):
        rows.withColumn("b", F.lit(1)).select(models.linear_score(["b"])).collect()


def test_revenue_modes(spark):
    """Scores -1 and 4 with 10 observed; the batch's lowest value is taken off but in plain mode."""
    schema = "days_observation int, days_horizon int, score double, iap_revenue double, weights map<string,double>"
    rows = spark.createDataFrame([(1, h, s, 10.0, w) for h, w in ((90, {}), (180, {"cutoff_1": 5.0}), (365, {"multiplier_1": 0.6, "multiplier_2": 0.2}))
                                  for s in (-1.0, 4.0)], schema)
    found = {(r.mode, r.score): r.predicted for r in jobs.predicted_revenue(rows, models.revenue_mode(), quantile=0.0).collect()}
    assert found == pytest.approx({("plain", -1.0): -1, ("plain", 4.0): 4, ("residual", -1.0): 0, ("residual", 4.0): 4, ("multiplier", -1.0): 0, ("multiplier", 4.0): 5})


def test_unknown_revenue_mode(spark, sf001):
    with pytest.raises(ValueError, match="unknown mode"):
        jobs.score_ltv(spark, sf001, mode="nonsense")


def test_device_revenue_and_retention_runs(spark, sf001):
    ltv = jobs.score_ltv(spark, sf001).groupBy("days_observation", "days_horizon", "mode").count().collect()
    assert {(r.days_observation, r.days_horizon) for r in ltv} == {(o, h) for o in (1, 3, 7, 14) for h in (90, 180, 365)} and len(ltv) == 12
    kept = jobs.score_retention(spark, sf001)
    assert kept.count() > 0 == kept.filter("not p_retained between 0 and 1 or band is null").count()
    assert kept.count() == kept.select("user_id", "cohort", "days_observation", "days_horizon").distinct().count()


def test_churn_deciles_equal_brute_force(spark, sf001):
    scores = jobs.score_churn(spark, sf001).select("user_id", "p_churn")
    labels = dict(map(tuple, jobs.churn_truth(Tables(spark, sf001), jobs.CHECKED_RUN).collect()))
    ranked = sorted(((-round(r.p_churn, 9), r.user_id, r.p_churn) for r in scores.collect()))
    n, lost, expected, so_far = len(ranked), sum(labels.values()), [], 0
    assert n == len(labels) > 0
    for decile in range(1, 11):
        own = [r for i, r in enumerate(ranked, 1) if math.ceil(10 * i / n) == decile]
        gone = sum(labels[u] for _, u, _ in own)
        so_far += gone
        if own:
            expected.append((decile, len(own), gone, sum(p for *_, p in own) / len(own), gone / len(own), gone / len(own) / (lost / n), so_far / lost))
    assert same_rows(jobs.churn_backtest(spark, sf001).collect(), expected)


def test_later_rows_change_no_features(spark, sf001):
    t = Tables(spark, sf001)
    early = SimpleNamespace(players=t.players, tournaments=t.tournaments, game_plays=t.game_plays.filter("start_time < '2026-05-31'"),
                            ledger=t.ledger.filter("trans_date < '2026-05-31'"))
    found = jobs.churn_features(t, "2026-05-31").collect()
    assert found and same_rows(found, jobs.churn_features(early, "2026-05-31").collect())


def test_trained_churn_model(spark, data_root):
    """Good enough on the next month, and a reloaded model gives the same scores."""
    folder, root = f"{data_root}/sf0.1", scratch_dir(spark, "models-test")
    scores = jobs.train_churn_model(spark, folder, root)
    t = Tables(spark, folder)
    again = jobs.score_with(PipelineModel.load(jobs.model_path(root, 1, jobs.CHECKED_RUN)), jobs.churn_features(t, jobs.CHECKED_RUN))
    known = scores.join(jobs.churn_truth(t, jobs.CHECKED_RUN), "user_id").toPandas()
    assert len(known) >= 1000 and known.p_churn.between(0, 1).all()
    assert sorted(map(tuple, again.collect())) == sorted(zip(known.user_id, known.p_churn))
    lost = known.churned == 1
    auc = (known.p_churn.rank()[lost].sum() - lost.sum() * (lost.sum() + 1) / 2) / (lost.sum() * (~lost).sum())
    assert auc >= 0.65 and abs(known.p_churn.mean() - lost.mean()) < 0.1
