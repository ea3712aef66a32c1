"""Groups of documents whose word n-gram sets are nearly equal, by an exact Jaccard join over prefix trees.

Sets that differ in at most d members agree wholly in all but d of any ranges of hash values.
A set that shares fewer of its ranges than that with others has no partner; the rest are
candidates by the ranges that fewest sets share, so common passages tie no strangers
together. Candidates that hang together form a cluster. The sets of a cluster, in one global order, form a prefix tree; each set walks it,
counts the overlap of a shared prefix once, and leaves branches that can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlake.llm.bpe import text_chunks
from playerlake.llm.components import components
from playerlake.llm.memory import release_memory
from playerlake.llm.staging import GROUP_BYTES, group_count, staged
from playerlake.llm.substrings import Words, by_bucket, flat, mixed, sums_before

#: Members compared at the first level of a tree; each level below has twice as many.
FIRST_LEVEL = 16


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Per text its distinct ``words``-grams as sorted hashes; a shorter text counts as one gram."""
    own = Words([t.lower() for t in texts])
    hashes, short = own.windows(words), {n: own.windows(n) for n in range(1, words)}
    found = []
    for a, b in zip(own.firsts, own.firsts[1:]):
        n = b - a
        found.append(np.unique(hashes[a:b - words + 1]) if n >= words else mixed(short[n][a:a + 1] + np.uint64(n)) if n else hashes[:0])
    return found


@lru_cache(maxsize=4)
def size_bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First set size of each band, most members in which linked sets of a band differ, and its ranges.

    Sets that can reach the threshold lie in the same band or in neighbouring ones. Beyond one
    range more than differences, there are about as many as will have no members, and a quarter
    more: linked sets agree in all of these too, which sets with a third in common don't.
    """
    starts = [1]
    while starts[-1] <= largest:
        starts.append(starts[-1] * 100 // percent + 1)
    top = np.array(starts[1:]) - 1
    differences = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
    empty = (differences + 1) * np.exp(-np.array(starts[:-1]) / (differences + 1))
    return np.array(starts), differences, differences + 1 + (differences + 1) // 4 + np.where(differences > 0, np.ceil(1.5 * empty + 4 * np.sqrt(empty)), 0).astype(int)


def signatures(members: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """A hash of the members in each range, for the set's own band and the one below, and how many must agree.

    Linked sets agree in all ranges but one for each differing member. If these are more than a
    set has empty ones, they agree in some with members, and the empty ranges can be left out.
    A set with more empty ones sends them too, but its partner may not: one hash must agree then.
    The last bit of a hash, and of the number that must agree, tells the two bands apart.
    """
    starts, differences, ranges = size_bands(percent, 1 << max(16, len(members).bit_length()))
    band = int(np.searchsorted(starts, len(members), "right")) - 1
    sums = sums_before(mixed(members))
    found, needs = [], []
    for b in range(max(0, band - 1), band + 1):
        edges = (np.arange(1, ranges[b], dtype=np.uint64) << np.uint64(32)) // np.uint64(ranges[b]) << np.uint64(32)
        at = np.concatenate([[0], np.searchsorted(members, edges), [len(members)]])
        signs = mixed((sums[at[1:]] - sums[at[:-1]]) + mixed(np.arange(ranges[b], dtype=np.uint64) + np.uint64((b + 1) << 32)))
        signs = signs & ~np.uint64(1) | np.uint64(b & 1)
        filled = at[1:] > at[:-1]
        agree, empty = int(ranges[b] - differences[b]), int((~filled).sum())
        found.append(signs[filled] if empty < agree else signs)
        needs.append(max(agree - empty, 1) << 1 | b & 1)
    return np.concatenate(found), needs


def shared_signs(signs: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For hashes that several sets have: each set, the first of these sets, and their number with the band's bit."""
    order = np.lexsort((ids, signs))
    signs, ids = signs[order], ids[order]
    once = np.ones(len(ids), bool)
    once[1:] = (signs[1:] != signs[:-1]) | (ids[1:] != ids[:-1])
    signs, ids = signs[once], ids[once]
    starts = np.flatnonzero(np.append(True, signs[1:] != signs[:-1])[:len(signs)])
    sizes = np.diff(np.append(starts, len(signs)))
    firsts, counts = np.repeat(ids[starts], sizes), np.repeat(sizes, sizes)
    some = counts > 1
    return ids[some], firsts[some], (np.minimum(counts[some], 1 << 29) << 1 | signs[some] & 1)


def rarest_ties(ids: np.ndarray, firsts: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Pairs of a set and the first one with the same hash, by the rarest hashes that a link can't do without.

    ``marks`` are those of ``shared_signs``; a negative one tells how many hashes of a set must agree.
    If that is k, a partner shares k of them, so the k - 1 most common ones can be left out. Both sides
    keep the rarest hash they share, and hashes as common as the last one kept stay too.
    """
    band, counts = np.abs(marks) & 1, np.maximum(marks, 0) >> 1
    order = np.lexsort((counts, band, ids))
    ids, firsts, marks, band, counts = ids[order], firsts[order], marks[order], band[order], counts[order]
    if not len(ids):
        return np.zeros((2, 0), np.int64)
    starts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (band[1:] != band[:-1])))
    sizes = np.diff(np.append(starts, len(ids)))
    needs = np.abs(marks[starts]) >> 1
    enough = np.add.reduceat((counts > 0).astype(np.int64), starts) >= needs
    most = np.where(enough, counts[np.where(enough, starts + sizes - needs, 0)], 0)
    kept = (counts > 0) & (counts <= np.repeat(most, sizes)) & (ids != firsts)
    return np.unique(np.stack([ids[kept], firsts[kept]]), axis=1)


class PrefixTree:
    """Sorted sets as a tree: at each level a node is a distinct prefix, with the members it adds."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.levels = []
        names, start, width = np.zeros(len(sets), np.int64), 0, FIRST_LEVEL
        left = np.arange(len(sets))
        while len(left):
            rows = np.zeros((len(left), width), np.uint64)
            for i, s in enumerate(left):
                part = sets[s][start:start + width]
                rows[i, :len(part)] = part
            key = np.concatenate([names[left, None].astype(np.uint64), rows], axis=1)
            order = np.lexsort(key.T[:8])  # equal prefixes meet; others may stand between them, which only costs sharing
            new = np.ones(len(left), bool)
            new[1:] = (key[order][1:] != key[order][:-1]).any(axis=1)
            node = np.zeros(len(sets), np.int64)
            node[left[order]] = np.cumsum(new) - 1
            self.levels.append((start + width, node, rows[order][new]))
            names, start, width = node, start + width, width * 2
            left = left[self.sizes[left] > start]

    def linked(self, members: np.ndarray, among: np.ndarray, percent: int) -> np.ndarray:
        """Those of the sets ``among`` whose overlap with ``members`` reaches ``percent`` of the union."""
        both = self.sizes[among] + len(members)
        ratio = np.minimum(self.sizes[among], len(members)) * 100 >= np.maximum(self.sizes[among], len(members)) * percent
        among, both = among[ratio], both[ratio]
        overlap = np.zeros(len(among), np.int64)
        for end, node, rows in self.levels:
            going = self.sizes[among] > end - rows.shape[1]
            if not going.any():
                break
            nodes, back = np.unique(node[among[going]], return_inverse=True)
            values = rows[nodes]
            at = np.minimum(np.searchsorted(members, values), len(members) - 1)
            overlap[going] += ((members[at] == values) & (values != 0)).sum(axis=1)[back]
            most = overlap + np.maximum(self.sizes[among] - end, 0)
            alive = most * (100 + percent) >= both * percent
            among, both, overlap = among[alive], both[alive], overlap[alive]
        return among


def tree_links(sets: list[np.ndarray], labels: np.ndarray, asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the sets' components. Sets with equal labels are joined already; only ``asks`` walk the tree."""
    tree, links = PrefixTree(sets), []
    labels, waiting = labels.copy(), np.ones(len(sets), bool)
    for x in np.flatnonzero(asks):
        waiting[x] = False
        among = np.flatnonzero((labels != labels[x]) & (waiting | ~asks))
        if not len(among):
            continue
        for y in tree.linked(sets[x], among, percent):
            if labels[y] != labels[x]:
                links.append((x, y))
                labels[labels == labels[y]] = labels[x]
    return links


def join_clusters(rows: DataFrame, percent: int, tasks: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each ``cluster`` and ``block`` (columns id, label, asks, members)."""
    def run(table: pa.Table) -> pa.Table:
        release_memory()  # of the group before
        cluster, block = table["cluster"].to_numpy(), table["block"].to_numpy()
        order = np.lexsort((block, cluster))
        cuts = np.flatnonzero((np.diff(cluster[order]) != 0) | (np.diff(block[order]) != 0)) + 1
        ids, labels, asks = table["id"].to_numpy(), table["label"].to_numpy(), table["asks"].to_numpy()
        members, found = table["members"], []
        for some in np.split(order, cuts):
            sets = [np.frombuffer(members[int(i)].as_buffer(), np.uint64) for i in some]
            found += [(ids[some[x]], ids[some[y]]) for x, y in tree_links(sets, labels[some], asks[some], percent)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    spread = rows.withColumn("_task", F.pmod(F.xxhash64("cluster", "block"), F.lit(tasks)))
    return spread.groupBy("_task").applyInArrow(run, "a long, b long")


def similar_documents(df: DataFrame, percent: int = 80, words: int = 5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row its key, ``n_shingles`` and ``component_id``, the smallest key that links lead to.

    Documents link when the intersection of their sets of ``words``-word shingles (A-Z in
    lower case) holds ``percent`` of their union or more. A text with fewer words is one
    shingle; null and empty texts have none, link with nothing and keep their own key. Equal
    sets are joined first and stand for one another. Shingles are compared by 64-bit hashes.
    Null keys count only where a component has no other.
    """
    buckets = group_count(df, text)
    rows = df.select(df[key].alias("_key"), F.xxhash64(F.coalesce(df[text], F.lit(""))).alias("_content"), df[text].alias("_text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches, "_text"):
            sets = shingle_sets(texts, words)
            ids = np.array([mixed(sums_before(mixed(s))[-1:] + np.uint64(len(s)))[0] for s in sets], np.uint64).view(np.int64)
            signs, needs = zip(*[signatures(s, percent) if len(s) else (s, []) for s in sets])
            signs = [s.view(np.int64) for s in signs]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(ids), pa.array([len(s) for s in sets], pa.int64()),
                                              pa.array(signs, pa.list_(pa.int64())), pa.array(needs, pa.list_(pa.int64()))],
                                             names=["_key", "_content", "id", "n_shingles", "signs", "needs"])

    schema = rows.drop("_text").schema.add("id", "long").add("n_shingles", "long").add("signs", T.ArrayType(T.LongType())).add("needs", T.ArrayType(T.LongType()))
    described = staged(rows.mapInArrow(describe, schema), "shingles")
    first = described.filter("n_shingles > 0").groupBy("id").agg(F.min(F.struct("_key", "_content")).alias("first"), F.min("_key").alias("least"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = pa.compute.list_value_length(table["signs"]).to_numpy()
            ids, signs = np.repeat(table["id"].to_numpy(), sizes), flat(table, "signs")
            once = np.unique(np.stack([signs, ids]), axis=1)  # equal sets count once
            yield from by_bucket(0, buckets, once[0].view(np.uint64), ids=once[1]).to_batches()

    def require(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            ids = np.repeat(table["id"].to_numpy(), pa.compute.list_value_length(table["needs"]).to_numpy())
            yield from by_bucket(0, buckets, ids.view(np.uint64), firsts=ids, marks=-flat(table, "needs")).to_batches()

    def meet(table: pa.Table) -> pa.Table:
        release_memory()  # of the group before
        ids, firsts, marks = shared_signs(flat(table, "hashes"), flat(table, "ids"))
        return by_bucket(0, buckets, ids.view(np.uint64), firsts=firsts, marks=marks)

    def choose(table: pa.Table) -> pa.Table:
        release_memory()
        pairs = rarest_ties(flat(table, "hashes"), flat(table, "firsts"), flat(table, "marks"))
        return pa.table({"a": pairs[0], "b": pairs[1]})

    filled = described.filter("n_shingles > 0")
    sent = filled.select("id", "signs").mapInArrow(send, "group long, bucket long, hashes array<long>, ids array<long>")
    marked = "group long, bucket long, hashes array<long>, firsts array<long>, marks array<long>"
    shared = sent.groupBy("bucket").applyInArrow(meet, marked).unionByName(filled.select("id", "needs").mapInArrow(require, marked))
    clusters = components(shared.groupBy("bucket").applyInArrow(choose, "a long, b long"))
    clusters = clusters.select(F.col("node").alias("id"), F.col("label").alias("cluster"))

    wanted = clusters.join(first, "id").select("id", "cluster", F.col("first._key").alias("_k"), F.col("first._content").alias("_c"))
    texts = rows.join(wanted, F.col("_content").eqNullSafe(F.col("_c")) & F.col("_key").eqNullSafe(F.col("_k")))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in text_chunks(batches, "_text"):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array([s.tobytes() for s in shingle_sets(found, words)], pa.binary())],
                                             names=["id", "cluster", "members"])

    sets = staged(texts.select("id", "cluster", "_text").mapInArrow(members, "id long, cluster long, members binary")
                  .dropDuplicates(["id"]), "clusters")
    sizes = sets.groupBy("cluster").agg(F.ceil(F.sum(F.octet_length("members")) / GROUP_BYTES).alias("blocks"))
    sets = sets.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pivots = sets.filter("id = cluster and blocks > 1").withColumn("_own", F.col("block")).withColumn("block", everywhere).filter("block != _own")
    tasks = group_count(sets, "members")
    asked = sets.unionByName(pivots.drop("_own")).withColumn("label", F.col("id")).withColumn("asks", F.lit(True))
    links = staged(join_clusters(asked, percent, tasks), "set-links")

    # Clusters in several blocks: sets that aren't joined with the cluster's first one also ask all other blocks.
    large = sets.filter("blocks > 1")
    if not large.isEmpty():
        labels = components(links)
        large = staged(large.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id")), "large-clusters")
        main = large.filter("id = cluster").select("cluster", F.col("label").alias("_main"))
        apart = (large.join(main, "cluster").filter("label != _main").drop("_main").withColumn("_own", F.col("block"))
                 .withColumn("block", everywhere).filter("block != _own").drop("_own"))
        asked = large.withColumn("asks", F.lit(False)).unionByName(apart.withColumn("asks", F.lit(True)))
        links = links.unionByName(join_clusters(asked, percent, group_count(asked, "members")))
    joined = components(links).withColumnRenamed("node", "id")
    least = (first.select("id", "least").join(joined, "id", "left").withColumn("label", F.coalesce("label", "id")))
    smallest = least.groupBy("label").agg(F.min("least").alias("component_id"))
    named = least.join(smallest, "label").select("id", "component_id")
    return described.join(named, "id", "left").select(
        F.col("_key").alias(key), "n_shingles", F.when(F.col("n_shingles") == 0, F.col("_key")).otherwise(F.col("component_id")).alias("component_id"))
