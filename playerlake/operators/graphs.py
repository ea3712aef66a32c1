"""Groups of nodes that chains of links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlake.session import shared_root


def connected(links: DataFrame) -> DataFrame:
    """``group_id``, the smallest node of its group, for each ``node`` in the long columns ``a`` and ``b`` of ``links``.

    Each round hangs the larger neighbours of every node below its smallest one, then does the same
    for the smaller neighbours, until all groups are stars. The rounds grow with the logarithm of the longest chain, and
    neighbours are only aggregated, never gathered. Links of a node to itself are ignored. The result of each
    round is checkpointed, so a lost executor costs one round.
    """
    def smallest(rows: DataFrame) -> DataFrame:
        """Every node with its neighbours and the least node among these and itself."""
        return rows.join(rows.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low")), "a")

    def state(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    shared_root(links.sparkSession)  # names the folder for checkpoints
    # Each link points from the larger node to the smaller.
    rows = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := state(rows)) != before:
        before = now
        both = rows.unionByName(rows.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = smallest(large)
        rows = (small.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(small.select("a", F.col("low").alias("b")))
                .filter("a != b").distinct().checkpoint())
    tops = rows.select(F.col("b").alias("node"), F.col("b").alias("group_id")).distinct()
    return rows.select(F.col("a").alias("node"), F.col("b").alias("group_id")).unionByName(tops)
