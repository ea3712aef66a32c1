"""The trie of all conversations: which opening turns they share, and what sharing them saves.

Conversations are sorted by the digests of their turns, so those with a common beginning are
neighbours. Union-find joins neighbours in descending order of how many turns they share; each
join at a new depth is a branching node. A partition can finish all nodes but those that its
first or last conversation belongs to; these few are joined across the partitions afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlake.llm.staging import staged

#: Bytes of a turn's digest, and ids of conversations that are put together in one row at most.
DIGEST, ID_RANGE = 16, 8192
ITEM = "path binary, sizes array<long>, n_convs long, conv_id long, ends string, n_children long, n_leaves long, saved_tokens long"
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
FOUND = f"{NODE}, parent_path binary, path binary, sizes array<long>"


def conversation_paths(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """One row per ``conv_id``: its ``path``, the digests of its turns in order, and their texts' ``sizes`` in characters.

    ``turns`` has the columns conv_id, turn, role and text. A null role or text is empty; null
    turns come first, and turns with the same number are ordered by their digests. ``others``
    names conversations that may have no turns. Rows without conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * DIGEST)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.char_length(text).cast("long").alias("size")).alias("said"))
    if others is not None:
        rows = rows.unionByName(others.select("conv_id"), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    return (rows.filter("conv_id is not null").groupBy("conv_id").agg(said.alias("said"))
            .select("conv_id", F.unhex(F.array_join("said.digest", "")).alias("path"), F.col("said.size").alias("sizes")))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per path: how many conversations have it, the smallest of them, and as ``ends`` the SHA-256 of their ids.

    The ids are hashed in ascending order with commas between them. A path's conversations are
    put together by ranges of ids, which then stream through the hash, so common ones need no memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if last and last["path"] == row["path"]:
                    last["hash"].update(b"," + row["ids"].encode())
                    last["n_convs"] += row["n_convs"]
                else:
                    done.append(last)
                    last = row | {"hash": hashlib.sha256(row["ids"].encode())}
            yield table(done)
        yield table([last])

    def table(rows: list[dict | None]) -> pa.RecordBatch:
        full = [r | {"ends": r["hash"].hexdigest(), "n_children": 0, "n_leaves": 0, "saved_tokens": 0} for r in rows if r]
        return pa.RecordBatch.from_pylist(full, schema=ITEM_ARROW)

    ids = F.sort_array(F.collect_list("conv_id"))
    return (paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
            .agg(F.first("sizes").alias("sizes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                 F.array_join(ids.cast("array<string>"), ",").alias("ids"))
            .repartition("path").sortWithinPartitions("path", "range").mapInArrow(run, ITEM))


LONGS = pa.list_(pa.int64())
ITEM_ARROW = pa.schema([("path", pa.binary()), ("sizes", LONGS), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string()),
                        *((c, pa.int64()) for c in ("n_children", "n_leaves", "saved_tokens"))])
FOUND_ARROW = pa.schema([*((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
                         ("ends", pa.string()), ("parent_path", pa.binary()), ("path", pa.binary()), ("sizes", LONGS)])


def shared_turns(a: bytes, b: bytes) -> int:
    """How many leading turns two paths share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // DIGEST
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) // DIGEST


class Node:
    """A node where paths end or part, with what hangs below it so far."""

    __slots__ = ("depth", "path", "sizes", "n", "first", "children", "leaves", "saved", "ends", "open", "parent")

    def __init__(self, depth: int, path: bytes, sizes: list[int]):
        self.depth, self.path, self.sizes, self.open = depth, path, sizes, False
        self.n = self.children = self.leaves = self.saved = 0
        self.first = self.ends = self.parent = None

    def add(self, n: int, first: int | None, children: int, leaves: int, saved: int) -> None:
        self.n, self.children, self.leaves, self.saved = self.n + n, self.children + children, self.leaves + leaves, self.saved + saved
        self.first = first if self.first is None else self.first if first is None else min(self.first, first)

    def hang(self, parent: Node) -> None:
        """Put this finished node below ``parent``. An open one is finished elsewhere and adds nothing yet."""
        self.parent = parent
        if self.open:
            parent.open = True
        else:
            parent.add(self.n, self.first, 1, self.leaves or 1, self.saved + (self.n - 1) * sum(self.sizes[parent.depth:self.depth]))

    def rows(self) -> Iterator[dict]:
        """This node and those above it up to its parent, which lead only to it."""
        top, saved = self.parent.depth if self.parent else -1, self.saved
        for depth in range(self.depth, top, -1):
            lowest, highest = depth == self.depth, depth == top + 1
            saved += (self.n - 1) * self.sizes[depth - 1] if depth else 0
            above = self.parent if highest else self
            yield {"conv_id": self.first, "depth": depth, "n_convs": self.n, "n_children": self.children if lowest else 1,
                   "parent_conv_id": None if above is None or above.open or not depth else above.first,
                   "parent_path": above.path[:DIGEST * above.depth] if above and above.open else None,
                   "n_leaves": self.leaves or 1, "saved_tokens": saved, "ends": self.ends if lowest else None,
                   "path": self.path[:DIGEST * depth] if lowest else None}


def join_neighbours(rows: Iterator[dict], whole: bool) -> list[Node]:
    """All branching and ending nodes over rows sorted by path.

    Unless the rows are the ``whole`` table, nodes of the first and last path stay open.
    """
    nodes: list[Node] = []
    for row in rows:
        if not nodes or nodes[-1].path != row["path"]:
            nodes.append(Node(len(row["path"]) // DIGEST, row["path"], row["sizes"]))
        nodes[-1].add(row["n_convs"], row["conv_id"], row["n_children"], row["n_leaves"], row["saved_tokens"])
        nodes[-1].ends = nodes[-1].ends or row["ends"]
    if nodes and not whole:
        nodes[0].open = nodes[-1].open = True
    group, top = list(range(len(nodes))), list(nodes)

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    shared = np.array([shared_turns(a.path, b.path) for a, b in zip(nodes, nodes[1:])], int)
    for i in np.argsort(-shared, kind="stable").tolist():
        left, right, depth = find(i), find(i + 1), int(shared[i])
        if top[left].depth > depth:
            parent = Node(depth, top[left].path, top[left].sizes)
            nodes.append(parent)
            top[left].hang(parent)
            top[left] = parent
        top[right].hang(top[left])
        group[right] = left
    if whole and nodes and top[find(0)].depth:
        root = Node(0, b"", [])
        top[find(0)].hang(root)
        nodes.append(root)
    return nodes


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """Every node of the trie over ``distinct_paths``: each distinct sequence of first turns, the empty one included.

    ``conv_id`` is the smallest conversation that starts with it, ``n_convs`` their number,
    ``n_leaves`` the childless nodes in its subtree, and ``saved_tokens`` the characters saved there if
    each turn were stored once. ``ends`` comes from the path that ends in the node, null if none does.
    An empty table has no nodes. The turns of one conversation have to fit into a row.
    """
    def finish(whole: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting = []
            for node in join_neighbours((row for batch in batches for row in batch.to_pylist()), whole):
                if not node.open:
                    waiting.extend(node.rows())
                elif node.n:
                    waiting.append({"path": node.path[:DIGEST * node.depth], "sizes": node.sizes[:node.depth], "n_convs": node.n, "conv_id": node.first,
                                    "ends": node.ends, "n_children": node.children, "n_leaves": node.leaves, "saved_tokens": node.saved})
                if len(waiting) > 10_000:
                    yield pa.RecordBatch.from_pylist(waiting, schema=FOUND_ARROW)
                    waiting = []
            yield pa.RecordBatch.from_pylist(waiting, schema=FOUND_ARROW)
        return run

    sequences = staged(sequences, "paths")
    found = staged(sequences.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(finish(False), FOUND), "trie")
    # What is left per partition: the nodes along its first and last path from which something else hangs.
    left = found.filter("depth is null").select(*ITEM_ARROW.names)
    joined = staged(left.repartition(1).sortWithinPartitions("path").mapInArrow(finish(True), FOUND), "trie-top")
    columns = NODE.replace(" long", "").replace(" string", "").split(", ")
    closed = found.filter("depth is not null")
    parents = joined.filter("path is not null").select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent"))
    below = closed.filter("parent_path is not null").join(parents, "parent_path").withColumn("parent_conv_id", F.col("parent"))
    return closed.filter("parent_path is null").select(*columns).unionByName(below.select(*columns)).unionByName(joined.select(*columns))
