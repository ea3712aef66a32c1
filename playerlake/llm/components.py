"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlake.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for the long columns ``a`` and ``b``.

    Every round ties each node's larger neighbours to its smallest one, then its smaller
    neighbours, until all edges are stars; the rounds grow with the logarithm of a
    component's diameter, and no node's neighbours are ever gathered.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def tied(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        return moved.filter("a != b").distinct()

    links = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = mark(links)
    while before[0]:
        links = staged(tied(tied(links, True), False), "links")
        after = mark(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("label"))).distinct()
