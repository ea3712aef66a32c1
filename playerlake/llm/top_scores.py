"""Exact search for the highest inner products between some rows' vectors and all others.

Every score is computed, none is stored. A histogram of each query's scores over the whole
table shows in which bin its k-th highest score lies; finer histograms of that bin follow
until the score itself is known. A last pass returns the rows that reach it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlake.llm.staging import staged

#: A histogram has two to this power bins.
BIN_BITS = 10
#: Blocks that the rows are dealt into at least, and the most rows of a block.
BLOCKS, BLOCK_ROWS = 32, 1 << 16
#: Scores and queries that a task handles at once.
SCORES, QUERIES = 1 << 21, 512


def whole_vectors(df: DataFrame, asks: Column, key: str, vector: str, scale: int) -> DataFrame:
    """``key``, ``asks``, the vector's scaled and floored components as 32-bit integers, and its length ``norm``.

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = np.cumsum([n or 0 for n in pa.compute.list_value_length(lists).to_pylist()])
            values = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
            parts = np.split(values, ends[:-1]) if len(ends) else []
            usable = [i for i, (part, known) in enumerate(zip(parts, lists.is_valid().to_pylist())) if known and np.isfinite(part).all()]
            if any(len(parts[i]) and np.abs(parts[i]).max() >= 1 << 31 for i in usable):
                raise OverflowError(f"a component times {scale} exceeds 32 bits")
            rows = batch.take(pa.array(usable, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([parts[i].astype("<i4").tobytes() for i in usable], pa.binary()),
                 pa.array([float(np.sqrt(parts[i] @ parts[i])) for i in usable], pa.float64())], names=["key", "asks", "vector", "norm"])

    return (df.select(df[key].cast("long").alias("key"), F.coalesce(asks, F.lit(False)).alias("asks"), df[vector].cast("array<double>").alias("vector"))
            .mapInArrow(run, "key long, asks boolean, vector binary, norm double"))


class Block:
    """The candidates of one task, in the order in which ties are broken."""

    def __init__(self, rows: pa.Table, size: int, bound: int):
        self.keys, self.rows = rows.column("key").to_pylist(), rows.column("row").to_numpy()
        self.size, self.bound = size, bound
        # Floats hold whole numbers exactly up to their mantissa, and no partial sum exceeds the bound.
        self.kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
        self.matrix = self.numbers(rows).T.copy()
        self.by_row = np.argsort(self.rows)

    def numbers(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """One line per vector; shorter ones are filled up with zeros."""
        data = b"".join([v.ljust(4 * self.size, b"\0") for v in rows.column("vector").to_pylist()])
        return np.frombuffer(data, "<i4").reshape(rows.num_rows, self.size).astype(self.kind)

    def scores(self, queries: pa.RecordBatch) -> np.ndarray:
        """Scores of the queries with all candidates; their own rows get one below all others."""
        found = (self.numbers(queries) @ self.matrix).astype(np.int32 if self.bound < 1 << 24 else np.int64)
        own = queries.column("row").to_numpy()
        at = np.minimum(np.searchsorted(self.rows, own, sorter=self.by_row), len(self.rows) - 1)
        mine = np.flatnonzero(self.rows[self.by_row[at]] == own)
        found[mine, self.by_row[at[mine]]] = -self.bound - 1
        return found


def count_bins(shift: int) -> Callable[[Block, pa.RecordBatch], pa.RecordBatch]:
    """A step that counts each query's scores in bins of ``2 ** shift`` from its ``low`` on.

    Bins below the one in which the block alone holds enough scores can't matter and are left out.
    """
    def step(block: Block, queries: pa.RecordBatch) -> pa.RecordBatch:
        low, need = queries.column("low").to_numpy(), queries.column("need").to_numpy()
        scores = block.scores(queries)
        bins = (scores - low.astype(scores.dtype)[:, None]) >> shift
        inside = (bins >= 0) & (bins < 1 << BIN_BITS)
        bins += (np.arange(len(low), dtype=bins.dtype) << BIN_BITS)[:, None]
        counts = np.bincount(bins[inside], minlength=len(low) << BIN_BITS).reshape(len(low), -1)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, which = np.nonzero((counts > 0) & (above < need[:, None]))
        return pa.RecordBatch.from_pydict({"row": queries.column("row").to_numpy()[query], "low": low[query], "need": need[query],
                                           "bin": which, "n": counts[query, which]})
    return step


def take_best(block: Block, queries: pa.RecordBatch) -> pa.RecordBatch:
    """All candidates that score above a query's ``low``, and the first ``need`` that reach it exactly."""
    low, need = queries.column("low").to_numpy(), queries.column("need").to_numpy()
    scores = block.scores(queries)
    query, found = np.nonzero(scores >= low.astype(scores.dtype)[:, None])
    value = scores[query, found].astype(np.int64)
    tied = value == low[query]
    ties = np.cumsum(tied)
    before = np.concatenate([[0], ties])[np.searchsorted(query, query)]
    keep = ~tied | (ties - before <= need[query])
    query, found, value = query[keep], found[keep], value[keep]
    keys = queries.column("key").to_pylist()
    return pa.RecordBatch.from_arrays(
        [pa.array(queries.column("row").to_numpy()[query]), pa.array([keys[i] for i in query.tolist()], pa.int64()),
         pa.array([block.keys[i] for i in found.tolist()], pa.int64()), pa.array(block.rows[found]), pa.array(value)],
        names=["row", "query", "key", "found", "score"])


def over_blocks(vectors: DataFrame, queries: DataFrame, blocks: int, size: int, bound: int,
                step: Callable[[Block, pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``step`` to every block of vectors and all queries, which stream past it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, block = [], None
        for batch in batches:
            candidates = batch.column("need").null_count
            if candidates:
                waiting.append(batch.slice(0, candidates))
            if waiting and candidates < batch.num_rows:
                block = block or Block(pa.Table.from_batches(waiting), size, bound)
                at_once = min(QUERIES, max(1, SCORES // len(block.keys)))
                for start in range(candidates, batch.num_rows, at_once):
                    yield step(block, batch.slice(start, at_once))

    dealt = vectors.select(F.pmod("row", F.lit(blocks)).cast("int").alias("block"), "key", "row", "vector",
                           F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("need"))
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "key", "row", "vector", "low", "need")
    return (dealt.unionByName(asked).repartitionById(blocks, "block")
            .sortWithinPartitions(F.col("need").isNotNull(), F.isnull("key"), "key", "row").mapInArrow(run, schema))


def top_scores(df: DataFrame, asks: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """Per row with ``asks`` the ``k`` other rows with the highest inner products, as ``query``, ``rank``, ``key`` and ``score``.

    Components count as ``floor(scale * x)``, so scores are whole numbers and exact. Ties go to
    the smaller key, null keys last. Rows whose vector is null or has a null or non-finite
    component take no part; shorter vectors are filled up with zeros. Rows that repeat a key
    or a vector are rows of their own. With fewer than ``k`` others all are returned; an empty
    table gives no rows, other columns are not read.
    """
    vectors = staged(whole_vectors(df, asks, key, vector, scale).withColumn("row", F.monotonically_increasing_id()), "vectors")
    rows, longest, size = vectors.agg(F.count("*"), F.max("norm"), F.max(F.octet_length("vector"))).first()
    bound = math.ceil((longest or 0) ** 2 * (1 + 1e-9)) + 1
    if bound >= 1 << 62:
        raise OverflowError("inner products exceed 64 bits")
    blocks = max(BLOCKS, -(-rows // BLOCK_ROWS))
    shape = (blocks, (size or 0) // 4, bound)
    queries = vectors.filter("asks").select("key", "row", "vector")
    # The k-th highest score of a query is the need-th highest of those from low on.
    state = queries.select("row", F.lit(-bound).cast("long").alias("low"), F.lit(min(k, max(0, rows - 1))).cast("long").alias("need")).filter("need > 0")
    highest = Window.partitionBy("row").orderBy(F.desc("bin"))
    for shift in reversed(range(0, (2 * bound + 1).bit_length(), BIN_BITS)):
        counts = over_blocks(vectors, queries.join(state, "row"), *shape, count_bins(shift), "row long, low long, need long, bin long, n long")
        state = staged(counts.groupBy("row", "low", "need", "bin").agg(F.sum("n").alias("n"))
                       .withColumn("above", F.sum("n").over(highest) - F.col("n")).filter("above < need and above + n >= need")
                       .select("row", (F.col("low") + F.shiftleft("bin", shift)).alias("low"), (F.col("need") - F.col("above")).alias("need")), "histogram")
    best = over_blocks(vectors, queries.join(state, "row"), *shape, take_best, "row long, query long, key long, found long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.isnull("key"), "key", "found")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query", "rank", "key", "score")
