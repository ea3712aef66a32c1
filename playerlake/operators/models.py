"""Stored linear models: picking them from their terms, and scoring features with them.

A model is a set of rows ``(model_filepath, term, weight)``; its kind, version and date are in
the path. Any model whose terms name feature columns can score, without code of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.bin$"
#: Per kind the form of its paths, and what the groups stand for.
PATHS = {
    "churn": (rf"^models/churn/.*_v([0-9]+)_c[0-9]+_a[0-9]+_i[0-9]+_{DATE}", ("model_version", "model_date")),
    "retention": (rf"^models/retention/skill-([a-z]+)_ltr_model_v([0-9]+)_([0-9]+)_([0-9]+)_{DATE}",
                  ("cohort", "model_version", "days_observation", "days_horizon", "model_date")),
    "ltv": (rf"^models/ltv/v([0-9]+)/obs([0-9]+)_h([0-9]+)_{DATE}", ("model_version", "days_observation", "days_horizon", "model_date")),
}
#: Terms that aren't features: the constant, band edges and settings of a revenue mode.
SETTINGS = r"^(intercept|(edge|cutoff|multiplier)_.*)$"
MODES = ("plain", "residual", "multiplier")


def current_models(terms: DataFrame, kind: str, run_date: str) -> DataFrame:
    """One row per cohort, observation and horizon of a kind: the highest version, of it the newest model dated on or before the run.

    ``weights`` maps its terms to their weights; a model has a few dozen terms at most.
    """
    pattern, names = PATHS[kind]
    types = {"cohort": "string", "model_date": "date"}
    parts = [F.regexp_extract("model_filepath", pattern, i).cast(types.get(n, "int")).alias(n) for i, n in enumerate(names, 1)]
    models = (terms.filter(F.col("model_filepath").rlike(pattern)).groupBy("model_filepath")
              .agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("weights"))
              .select("model_filepath", "weights", *parts).filter(F.col("model_date") <= F.lit(run_date).cast("date")))
    keys = [n for n in names if n not in ("model_version", "model_date")]
    best = models.groupBy(*keys).agg(F.max_by(F.struct(*models.columns), F.struct("model_version", "model_date", "model_filepath")).alias("m"))
    return best.select("m.*").filter("model_filepath is not null")


def linear_score(features: Sequence[str]) -> Column:
    """The intercept plus all weighted ``features``; a missing feature counts as 0, a term without a column is an error."""
    weights = F.col("weights")
    unknown = F.filter(F.map_keys(weights), lambda t: ~t.rlike(SETTINGS) & ~t.isin(*features))
    total = F.coalesce(F.try_element_at(weights, F.lit("intercept")), F.lit(0.0))
    for name in features:
        total = total + F.coalesce(F.col(name).cast("double"), F.lit(0.0)) * F.coalesce(F.try_element_at(weights, F.lit(name)), F.lit(0.0))
    return F.when(F.size(unknown) == 0, total).otherwise(
        F.raise_error(F.concat(F.lit("no feature for the model terms "), F.array_join(unknown, ", "))).cast("double"))


def probability(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def stored_band(p: Column) -> Column:
    """Low, medium or high by the model's own upper edges, which belong to the lower band."""
    edge = lambda name: F.try_element_at("weights", F.lit(f"edge_{name}"))
    return F.when(p <= edge("low"), "low").when(p <= edge("medium"), "medium").when(p.isNotNull(), "high")


def revenue_mode() -> Column:
    """The mode that a revenue model's terms ask for."""
    has = lambda prefix: F.exists(F.map_keys("weights"), lambda t: t.startswith(prefix))
    return F.when(has("multiplier_"), "multiplier").when(has("cutoff_"), "residual").otherwise("plain")
