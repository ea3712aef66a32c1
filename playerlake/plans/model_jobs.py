"""Scoring runs with stored models, training of the churn model, and its check against what happened."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.functions.columns import is_deposit
from playerlake.functions.ordering import exact_percentiles, rank_and_running_sum
from playerlake.operators import features as fe
from playerlake.operators import models
from playerlake.plans import base
from playerlake.session import scratch_dir
from playerlake.sources.records import read_records
from playerlake.sources.tables import Tables

RUN_DATE = "2026-06-30"
#: The run whose following 30 days are over, so that its scores can be checked.
CHECKED_RUN = "2026-05-31"
CHURN_DAYS = 30


def day(date: str, days: int = 0) -> str:
    return str(dt.date.fromisoformat(date) + dt.timedelta(days=days))


# --- churn ------------------------------------------------------------------------------

CHURN_FEATURES = ("days_played", "recency_days", "age_days", "plays", "distinct_games", "free_entries", "paid_entries", "mean_fee")


def churn_features(t: Tables, run_date: str) -> DataFrame:
    """CHURN_FEATURES of all veterans of the 30 days before ``run_date``; nothing later is read."""
    start = day(run_date, -CHURN_DAYS)
    before = lambda column: F.col(column) < F.lit(run_date).cast("timestamp_ntz")
    games, ledger = t.game_plays.filter(before("start_time")), t.ledger.filter(before("trans_date"))
    cohort = fe.veteran_cohort(t.players, games, start, CHURN_DAYS, 30)
    entries = fe.entry_features(cohort, games, t.tournaments, ledger, start, run_date)
    groups = {"mix": (fe.game_mix(cohort, games, start, run_date), None), "entries": (entries, None)}
    return fe.assemble_features(cohort, "user_id", groups).select("user_id", *CHURN_FEATURES)


def score_churn(spark: SparkSession, data_dir: str, run_date: str = CHECKED_RUN) -> DataFrame:
    """Churn probability and band of each veteran of the 30 days before the run, by the model that was current then."""
    model = models.current_models(read_records(spark, data_dir, "model_terms"), "churn", run_date)
    scored = (churn_features(Tables(spark, data_dir), run_date).withColumn("_run", F.lit(1))
              .join(F.broadcast(model.withColumn("_run", F.lit(1))), "_run")  # a single row
              .withColumn("p_churn", models.probability(models.linear_score(CHURN_FEATURES))))
    return scored.select("user_id", "p_churn", models.stored_band(F.col("p_churn")).alias("category"), F.lit("veteran").alias("predict_type"),
                         F.lit(day(run_date, 1)).cast("date").alias("predict_date"), "model_version", "model_filepath")


def churn_scoring_job(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Scores of the daily churn run, stamped for the score history."""
    return score_churn(spark, data_dir, run_date).withColumn("updated_at", F.lit(run_date).cast("timestamp_ntz"))


def churn_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players and probability range per churn band of the daily churn run."""
    return churn_scoring_job(spark, data_dir).groupBy("category").agg(
        F.count("*").alias("players"), F.min("p_churn").alias("p_min"), F.max("p_churn").alias("p_max"), F.avg("p_churn").alias("p_mean"))


def churn_truth(t: Tables, run_date: str) -> DataFrame:
    """``churned`` of each veteran of the run: 1 without a game in the 30 days from the run on."""
    cohort = fe.veteran_cohort(t.players, t.game_plays, day(run_date, -CHURN_DAYS), CHURN_DAYS, 30)
    return fe.churn_labels(cohort, t.game_plays, run_date, day(run_date, CHURN_DAYS))


def churn_backtest(spark: SparkSession, data_dir: str, run_date: str = CHECKED_RUN) -> DataFrame:
    """Per decile of churn probability, highest first: how many players really left, and the lift over all players."""
    scores = score_churn(spark, data_dir, run_date).select("user_id", F.round("p_churn", 9).alias("p"), "p_churn")
    known = scores.join(churn_truth(Tables(spark, data_dir), run_date), "user_id")
    ranked = rank_and_running_sum(known, [], "p", ["user_id"], descending=True)
    totals = known.agg(F.count("*").alias("n"), F.sum("churned").alias("lost")).withColumn("_one", F.lit(1))
    decile = F.ceil(10 * F.col("_rank") / F.col("n")).cast("int")
    groups = (ranked.withColumn("_one", F.lit(1)).join(F.broadcast(totals), "_one").groupBy(decile.alias("decile"), "n", "lost")
              .agg(F.count("*").alias("players"), F.sum("churned").alias("churned"), F.avg("p_churn").alias("mean_p")))
    until = groups.select(F.explode(F.sequence("decile", F.lit(10))).alias("decile"), F.col("churned").alias("so_far")).groupBy("decile").agg(F.sum("so_far").alias("so_far"))
    rate = F.col("churned") / F.col("players")
    return groups.join(until, "decile").select(
        "decile", "players", "churned", "mean_p", rate.alias("churn_rate"), F.when(F.col("lost") > 0, rate / (F.col("lost") / F.col("n"))).alias("lift"),
        F.when(F.col("lost") > 0, F.col("so_far") / F.col("lost")).alias("captured"))


def fit_churn_model(rows: DataFrame) -> PipelineModel:
    """A logistic regression on CHURN_FEATURES of ``rows`` and their ``churned``."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
        LogisticRegression(featuresCol="scaled", labelCol="churned", regParam=0.01, maxIter=50)]).fit(rows)


def model_path(root: str, version: int, trained: str) -> str:
    return f"{root}/churn/v{version}/{trained}"


def score_with(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``p_churn`` per user, to six decimals, as sums in another order change the last digits."""
    return model.transform(rows).select("user_id", F.round(vector_to_array("probability")[1], 6).alias("p_churn"))


def train_churn_model(spark: SparkSession, data_dir: str, root: str | None = None, version: int = 1, trained: str = CHECKED_RUN) -> DataFrame:
    """Train on the month before last, whose outcome is known on the day of training, store the model and score the last month with it.

    The model lies below ``root`` by version and training date and is read back before it scores.
    Where all known players stayed or all left there is nothing to learn; their rate then is the score.
    """
    t = Tables(spark, data_dir)
    learned = day(trained, -CHURN_DAYS)
    rows = churn_features(t, learned).join(churn_truth(t, learned), "user_id")
    path = model_path(root or scratch_dir(spark, "models"), version, trained)
    now = churn_features(t, trained)
    known, lost = rows.agg(F.count("*"), F.sum("churned")).first()
    if not lost or lost == known:
        return now.select("user_id", F.lit(float(bool(lost))).alias("p_churn"))
    fit_churn_model(rows).write().save(path)
    return score_with(PipelineModel.load(path), now)


# --- retention --------------------------------------------------------------------------

RETENTION_FEATURES = ("play_days", "games", "login_days", "deposits")
ANCHORS = {"reg": "createdate", "ftd": "real_money_date"}


def retention_features(t: Tables, observations: list[int], run_date: str, cohort_days: int = 30) -> DataFrame:
    """Play, logins and deposits in the first days after registration or first deposit, per cohort and observation.

    Players count whose observation ended in the ``cohort_days`` before the run.
    """
    run = F.lit(run_date).cast("date")
    players = reduce(DataFrame.unionByName, [
        t.players.select("user_id", F.lit(name).alias("cohort"), F.col(anchor).alias("anchor")).filter(F.col("anchor").isNotNull())
        for name, anchor in ANCHORS.items()])
    players = players.withColumn("days_observation", F.explode(F.array(*map(F.lit, observations))))
    over = F.date_add(F.to_date("anchor"), F.col("days_observation"))
    players = players.filter((over <= run) & (over > F.date_sub(run, cohort_days)))
    first = F.date_sub(run, cohort_days + max(observations)).cast("timestamp_ntz")
    # One row per player and day before the join, so no account brings all its rows.
    days = lambda df, at, *sums: df.filter((F.col(at) >= first) & (F.col(at) < run.cast("timestamp_ntz"))).groupBy("user_id", F.to_date(at).alias("day")).agg(*sums)
    facts = (days(t.game_plays, "start_time", F.count("*").alias("games"))
             .unionByName(days(t.logins, "activity_date", F.count("*").alias("logins")), True)
             .unionByName(days(t.ledger.filter(is_deposit()), "trans_date", F.sum("amount").alias("paid")), True))
    inside = (F.col("day") >= F.to_date("anchor")) & (F.col("day") < F.date_add(F.to_date("anchor"), F.col("days_observation")))
    seen = lambda c: F.when(inside, F.col(c))
    return players.join(facts, "user_id", "left").groupBy("user_id", "cohort", "days_observation").agg(
        F.count(seen("games")).alias("play_days"), F.sum(seen("games")).alias("games"), F.count(seen("logins")).alias("login_days"),
        F.sum(seen("paid")).alias("deposits"))


def score_retention(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Retention probability and band of new players and new depositors, per observation and horizon with a stored model."""
    current = models.current_models(read_records(spark, data_dir, "model_terms"), "retention", run_date)
    observations = [r[0] for r in current.select("days_observation").distinct().collect()] or [1]
    scored = (retention_features(Tables(spark, data_dir), observations, run_date).join(F.broadcast(current), ["cohort", "days_observation"])
              .withColumn("p_retained", models.probability(models.linear_score(RETENTION_FEATURES))))
    return scored.select("user_id", "cohort", "days_observation", "days_horizon", "p_retained", models.stored_band(F.col("p_retained")).alias("band"),
                         F.lit(day(run_date, 1)).cast("date").alias("predict_date"), "model_version", "model_filepath")


# --- revenue ----------------------------------------------------------------------------

LTV_FEATURES = ("active_days", "sessions", "play_hours", "iap_revenue")


def ltv_features(t: Tables, observations: list[int], run_date: str) -> DataFrame:
    """Per device and observation: activity and deposits in its first days, once they are over."""
    devices = base.app_devices(t).select("idfv", "install_day")
    played = base.app_device_days(t).select("idfv", F.col("event_day").alias("day"), F.lit(1).alias("active"), "sessions", "play_duration_s")
    paid = base.deposit_events(t).groupBy("idfv", F.col("event_day").alias("day")).agg(F.sum("amount").alias("paid"))
    facts = played.unionByName(paid, allowMissingColumns=True).join(devices, "idfv")
    since = F.datediff("day", "install_day")
    windows = F.filter(F.array(*map(F.lit, observations)), lambda n: (since < n) & (F.date_add("install_day", n) <= F.lit(run_date).cast("date")))
    return (facts.filter(since.between(0, max(observations) - 1)).withColumn("days_observation", F.explode(windows))
            .groupBy("idfv", "install_day", "days_observation").agg(
                F.count("active").alias("active_days"), F.sum("sessions").alias("sessions"), (F.sum("play_duration_s") / 3600).alias("play_hours"),
                F.coalesce(F.sum("paid"), F.lit(0.0)).cast("double").alias("iap_revenue")))


def predicted_revenue(rows: DataFrame, mode: Column, quantile: float = 0.001) -> DataFrame:
    """``rows`` with ``predicted``: their ``score``, and in the other modes the observed revenue and what is still to come.

    Residual: the score, at least 0, is added to the observed revenue; the batch's low quantile is taken off, down to 0.
    Multiplier: the score grows by the observed revenue times all multipliers first, and the result may be below 0.
    """
    more = F.aggregate(F.map_values(F.map_filter("weights", lambda t, w: t.startswith("multiplier_"))), F.lit(0.0), lambda a, b: a + b)
    observed, batch = F.col("iap_revenue"), ["days_observation", "days_horizon"]
    rows = rows.withColumn("mode", mode)
    rest = F.greatest(F.lit(0.0), F.col("score") + F.when(F.col("mode") == "multiplier", observed * more).otherwise(0.0))
    rows = rows.withColumn("total", F.when(F.col("mode") == "plain", F.col("score")).otherwise(observed + rest))
    low = exact_percentiles(rows, batch, "total", [quantile], ["low"]).select(*batch, "low")
    left = F.col("total") - F.col("low")
    return rows.join(F.broadcast(low), batch).withColumn("predicted", F.when(F.col("mode") == "plain", F.col("total"))
                                                        .when(F.col("mode") == "residual", F.greatest(left, F.lit(0.0))).otherwise(left))


def score_ltv(spark: SparkSession, data_dir: str, mode: str | None = None, run_date: str = RUN_DATE) -> DataFrame:
    """Per device, observation and horizon: predicted revenue by the current model, in the mode that its terms ask for or in ``mode``."""
    if mode is not None and mode not in models.MODES:
        raise ValueError(f"unknown mode: {mode}")
    current = models.current_models(read_records(spark, data_dir, "model_terms"), "ltv", run_date)
    observations = [r[0] for r in current.select("days_observation").distinct().collect()] or [1]
    scored = (ltv_features(Tables(spark, data_dir), observations, run_date).join(F.broadcast(current), "days_observation")
              .withColumn("score", models.linear_score(LTV_FEATURES)))
    chosen = models.revenue_mode() if mode is None else F.lit(mode)
    return predicted_revenue(scored, chosen).select(F.col("idfv").alias("subject_id"), "install_day", "days_observation", "days_horizon", "predicted",
                                                    "mode", "model_version", "model_filepath")


def ltv_scoring_job(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE) -> DataFrame:
    """Scores of all devices with the models that made them, stamped for the score history."""
    return score_ltv(spark, data_dir, run_date=run_date).select(
        "subject_id", F.lit("idfv").alias("subject_id_type"), F.lit(day(run_date, 1)).cast("date").alias("predict_date"),
        F.col("install_day").alias("install_date"), "days_observation", "days_horizon", F.col("predicted").alias("predicted_iap_revenue"),
        F.lit(run_date).cast("timestamp_ntz").alias("updated_at"), "model_version", "model_filepath")
