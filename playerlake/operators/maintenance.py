"""Incremental table maintenance as pure functions of (target, batch).

Each returns the new contents; writers in :mod:`playerlake.sources.store`
stage and swap them. Merges are joins and unions, so a rerun with the same
batch returns the same table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_per_key(batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The greatest row per key by ``order`` (a ``max(struct)`` aggregate)."""
    other = [c for c in batch.columns if c not in keys]
    names = [f"_o{i}" for i in range(len(order))]
    b = batch.select(*keys, *[o.alias(n) for o, n in zip(order, names)], *other)
    g = b.groupBy(*keys).agg(F.max(F.struct(*names, *other)).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in other]).select(*batch.columns)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the newest batch row per key, then replace or insert it."""
    b = newest_per_key(batch, keys, order)
    return target.join(b.select(*keys), list(keys), "left_anti").unionByName(b)


def merge_keyless(target: DataFrame, batch: DataFrame) -> DataFrame:
    """All columns form the key: add distinct batch rows not already present.

    Matching is null-safe, so a row holding a null is not added twice.
    """
    cols = target.columns
    b = batch.select(*cols).distinct()
    cond = [b[c].eqNullSafe(target[c]) for c in cols]
    new = b.join(target, cond, "left_anti")
    return target.unionByName(new)


def upsert_recent(target: DataFrame, batch: DataFrame, key: str, time_col: str, as_of: str,
                  days: int = 90) -> DataFrame:
    """Replace a matching target row only when its time is after
    ``as_of - days``; older versions survive next to the new row."""
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS")
    keys = batch.select(F.col(key).alias("_k")).distinct()
    t = target.join(keys, target[key] == keys["_k"], "left")
    keep = F.col("_k").isNull() | ~(F.col(time_col) > cutoff) | F.col(time_col).isNull()
    return t.filter(keep).drop("_k").unionByName(batch.select(*target.columns))


def replace_range(target: DataFrame, batch: DataFrame, scope: Column, skip_empty: bool = False) -> DataFrame:
    """Delete the rows in scope and insert the batch; rows whose scope test is
    null are outside. With ``skip_empty`` an empty batch leaves the target."""
    if skip_empty and batch.isEmpty():
        return target
    return target.filter(~F.coalesce(scope, F.lit(False))).unionByName(batch.select(*target.columns))


def replace_groups(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace every target row of a group present in the batch."""
    groups = batch.select(*keys).distinct()
    cond = [target[k].eqNullSafe(groups[k]) for k in keys]
    return target.join(groups, cond, "left_anti").unionByName(batch.select(*target.columns))


def append_new(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the batch whose key is not in the target (the rows to append)."""
    return batch.join(target.select(*keys), list(keys), "left_anti")


def append_history(batch: DataFrame, loaded_at: str) -> DataFrame:
    """Staged rows stamped with their load time, for an append-only history."""
    return batch.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Current row of an append-only table: greatest ``order`` per key."""
    return newest_per_key(df, keys, order)


def refresh_changed(target: DataFrame, source: DataFrame, keys: Sequence[str], changed: DataFrame,
                    rebuild: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Recompute only the keys touched by new data, from their full history,
    and merge them back; equal to a full rebuild when ``rebuild`` is."""
    touched = changed.select(*keys).distinct()
    fresh = rebuild(source.join(touched, list(keys), "left_semi"))
    return target.join(touched, list(keys), "left_anti").unionByName(fresh.select(*target.columns))


def expire_before(snapshots: DataFrame, ds_col: str, as_of: str, keep_days: int = 7) -> DataFrame:
    """Snapshots that survive expiry: everything newer than ``as_of - keep_days``."""
    return snapshots.filter(F.col(ds_col) > F.date_sub(F.lit(as_of).cast("date"), keep_days))


def rank_rows(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str = "rn") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
