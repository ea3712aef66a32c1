"""Removal of long passages that repeat within or across documents.

A passage of ``length`` words that occurs twice shares an aligned anchor, wherever it starts:
of any two positions, some common shift below the period lands both on the difference cover.
So only anchors at cover positions are compared first; whole windows are formed and compared
just where such an anchor occurs more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlake.llm.memory import release_memory
from playerlake.llm.staging import group_count

#: Every distance modulo PERIOD is a difference of two members of COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: Random values of bytes, and odd multipliers with their inverses, for rolling hashes modulo 2^64.
BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
BYTE_STEP, WORD_STEP = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Bytes hashed at a time; longer documents are hashed alone.
HASH_BYTES = 1 << 20
#: Powers of each multiplier that a worker keeps.
POWERS = 1 << 10


def powers(step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the first ``n`` powers of an odd number and of its inverse modulo 2^64.

    They are products of few that are kept, so that no worker holds a table as long as its longest text.
    """
    return tuple(np.multiply.outer(first_powers(pow(x, POWERS, 1 << 64), -(-n // POWERS)), kept_powers(x)).ravel()
                 for x in (step, pow(step, -1, 1 << 64)))


def first_powers(x: int, n: int) -> np.ndarray:
    factors = np.full(n, x, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


@lru_cache(maxsize=4)
def kept_powers(x: int) -> np.ndarray:
    return first_powers(x, POWERS)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sums_before(values: np.ndarray) -> np.ndarray:
    """The sum of all values before each place, and of all, modulo 2^64."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=sums[1:])
    return sums


class Words:
    """Words of several texts in one row: their hashes, places, and the document of each."""

    def __init__(self, texts: list[bytes]):
        joined = b" ".join(texts) + b" "
        codes = np.frombuffer(joined, np.uint8)
        space = SPACE[codes]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.begins, self.ends = edges[::2], edges[1::2]
        up, down = powers(BYTE_STEP, len(codes) + 1)
        sums = sums_before(BYTES[codes] * up[:len(codes)])
        self.hashes = mixed((sums[self.ends] - sums[self.begins]) * down[self.begins])
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        self.firsts = np.searchsorted(self.begins, offsets)  # of each text, and the end

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; those that cross texts have no meaning."""
        n = len(self.hashes)
        if n < length:
            return np.zeros(0, np.uint64)
        up, down = powers(WORD_STEP, n + 1)
        sums = sums_before(self.hashes * up[:n])
        return mixed((sums[length:] - sums[:-length]) * down[:n - length + 1])

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Per word the index of its text and its place there, and the words left in the text."""
        counts = np.diff(self.firsts)
        text = np.repeat(np.arange(len(counts)), counts)
        return text, np.arange(len(text)) - self.firsts[text]


def pieces(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about HASH_BYTES bytes."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= HASH_BYTES or i + 1 == len(texts):
            yield start, i + 1
            start, size = i + 1, 0


def anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Word indices at cover positions of their texts, and the hashes of the anchors there."""
    size = length - PERIOD + 1
    hashes = words.windows(size)
    text, place = words.places()
    place = place[:len(hashes)]
    inside = words.firsts[text[:len(hashes)] + 1] - np.arange(len(hashes)) >= size
    at = np.flatnonzero(inside & np.isin(place % PERIOD, COVER))
    return at, hashes[at]


def candidates(words: Words, length: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that hold a shared anchor, and the hashes of these windows."""
    hashes = words.windows(length)
    at, own = anchors(words, length)
    at = at[contained(own, shared)]
    text, _ = words.places()
    marks = np.zeros(len(text) + 1, np.int64)
    np.add.at(marks, np.maximum(at - PERIOD + 1, words.firsts[text[at]]), 1)
    np.add.at(marks, at + 1, -1)
    starts = np.flatnonzero(np.cumsum(marks[:-1])[:len(hashes)] > 0)
    starts = starts[words.firsts[text[starts] + 1] - starts >= length]
    return starts, hashes[starts]


def contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return among[at] == values


def lists(sizes_or_cuts: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(sizes_or_cuts.astype(np.int32)), pa.array(values.astype(np.int64, copy=False)))


def by_bucket(group: int, buckets: int, hashes: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """A row for each bucket of hashes, with the arrays that go there."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(cuts))
    cuts = np.append(cuts[used], len(order))
    arrays = {name: lists(cuts, values[order]) for name, values in {"hashes": hashes.view(np.int64), **columns}.items()}
    return pa.table({"group": np.full(len(used), group, np.int64), "bucket": used.astype(np.int64), **arrays})


def flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of arrays, one after another."""
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in table[name].chunks)])


def answer(table: pa.Table, chosen: np.ndarray) -> pa.Table:
    """Per group those of the hashes it sent that are chosen."""
    sizes = pa.compute.list_value_length(table["hashes"]).to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)[chosen]
    return pa.table({"group": table["group"], "hashes": lists(np.searchsorted(row, np.arange(len(sizes) + 1)), flat(table, "hashes")[chosen])})


def heads(order: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For hashes in the given order, where the run of equal ones begins that each belongs to."""
    ordered = hashes[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order[np.flatnonzero(new)[np.cumsum(new) - 1]]


def encoded_texts(table: pa.Table, column: str) -> list[bytes]:
    """The texts of a group (null: empty), once the memory of the group before is given back."""
    release_memory()
    return [t or b"" for t in table[column].cast(pa.large_binary()).to_pylist()]


class Places:
    """The candidate windows of one group of documents."""

    def __init__(self, texts: list[bytes], ids: pa.ChunkedArray, shared: np.ndarray, length: int):
        keys = ids.cast(pa.int64()).fill_null(-1 << 63).to_numpy()
        parts = []
        for a, b in pieces(texts):
            words = Words(texts[a:b])
            starts, hashes = candidates(words, length, shared)
            doc, place = words.places()
            parts.append((hashes, keys[a + doc[starts]], place[starts], a + doc[starts]))
        self.hashes, self.keys, self.starts, self.rows = map(np.concatenate, zip(*parts))
        self.first, self.later = earliest(self.hashes, self.keys, self.starts)


def earliest(hashes: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest place of each hash, and which places come after the earliest of their hash."""
    order = np.lexsort((starts, keys, hashes))
    head = heads(order, hashes)
    later = np.zeros(len(order), bool)
    later[order] = (keys[order] != keys[head]) | (starts[order] != starts[head])
    return np.unique(head), later


def cut_words(text: bytes, covered: np.ndarray) -> bytes:
    """The text without the words at the covered places; white space stays."""
    codes = np.frombuffer(text + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[codes], prepend=True))
    begins, ends = edges[::2], edges[1::2]
    change = np.diff(covered.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1
    return b"".join(text[a:b] for a, b in zip([0, *ends[last]], [*begins[first], len(text)]))


def remove_repeats(df: DataFrame, length: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``df`` with repeated passages cut from ``text``, and the longs ``n_words`` (before) and ``n_removed``.

    A word goes if it lies in a window of ``length`` words whose sequence also starts earlier: in
    a smaller key, or before it in the same document. Words are what ASCII white space
    separates; the white space around removed ones stays. Windows are compared by 64-bit hashes.
    Null texts have no words and become empty; null keys come before all others; of rows with
    equal keys neither is earlier at the same place. An empty table stays empty.
    """
    if length < PERIOD:
        raise ValueError(f"passages must have {PERIOD} words or more")
    groups = group_count(df, text)
    own = F.pmod(F.xxhash64(df[key], df[text]), F.lit(groups))
    kept = [c for c in df.columns if c not in ("n_words", "n_removed")]
    # All three steps over the texts group these same rows in one query, so Spark shuffles the texts once.
    whole = df.select(*kept, own.alias("_group"))

    def send_anchors(group: tuple, table: pa.Table) -> pa.Table:
        texts = encoded_texts(table, text)
        found = np.concatenate([anchors(Words(texts[a:b]), length)[1] for a, b in pieces(texts)])
        found, counts = np.unique(found, return_counts=True)
        return by_bucket(group[0].as_py(), groups, found, times=np.minimum(counts, 2))

    def shared_anchors(table: pa.Table) -> pa.Table:
        _, name = np.unique(flat(table, "hashes"), return_inverse=True)
        return answer(table, np.bincount(name, flat(table, "times"))[name] > 1)

    def send_windows(group: tuple, table: pa.Table, back: pa.Table) -> pa.Table:
        if not len(table):
            return by_bucket(0, groups, np.zeros(0, np.uint64), keys=np.zeros(0), starts=np.zeros(0))
        found = Places(encoded_texts(table, text), table[key], np.sort(flat(back, "hashes").view(np.uint64)), length)
        return by_bucket(group[0].as_py(), groups, found.hashes[found.first], keys=found.keys[found.first], starts=found.starts[found.first])

    def later_windows(table: pa.Table) -> pa.Table:
        return answer(table, earliest(flat(table, "hashes"), flat(table, "keys"), flat(table, "starts"))[1])

    def cut(table: pa.Table, back: pa.Table) -> pa.Table:
        texts = encoded_texts(table, text)
        of = {kind: np.sort(flat(back.filter(pa.compute.equal(back["windows"], kind)), "hashes").view(np.uint64)) for kind in (False, True)}
        found = Places(texts, table[key], of[False], length)
        gone = found.later | contained(found.hashes, of[True])
        order = np.argsort(found.rows[gone], kind="stable")
        rows, starts = found.rows[gone][order], found.starts[gone][order]
        edges = np.searchsorted(rows, np.arange(len(table) + 1))
        n_words, n_removed = [], []
        for i, t in enumerate(texts):
            n_words.append(len(t.split()))
            at = starts[edges[i]:edges[i + 1]]
            marks = np.bincount(at, minlength=n_words[-1] + 1) - np.bincount(at + length, minlength=n_words[-1] + 1)
            covered = np.cumsum(marks)[:-1] > 0
            n_removed.append(int(covered.sum()))
            if len(at):
                texts[i] = cut_words(t, covered)
        columns = {c: table[c] for c in kept} | {text: pa.array(texts, pa.binary()).cast(pa.string())}
        return pa.table(columns | {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    sent = whole.groupBy("_group").applyInArrow(send_anchors, "group long, bucket long, hashes array<long>, times array<long>")
    shared = sent.groupBy("bucket").applyInArrow(shared_anchors, "group long, hashes array<long>")
    windows = whole.groupBy("_group").cogroup(shared.groupBy("group")).applyInArrow(
        send_windows, "group long, bucket long, hashes array<long>, keys array<long>, starts array<long>")
    later = windows.groupBy("bucket").applyInArrow(later_windows, "group long, hashes array<long>")
    back = shared.withColumn("windows", F.lit(False)).unionByName(later.withColumn("windows", F.lit(True)))
    back = back.withColumnRenamed("group", "_group")
    schema = whole.select(*kept).schema.add("n_words", "long").add("n_removed", "long")
    return whole.groupBy("_group").cogroup(back.groupBy("_group")).applyInArrow(cut, schema)
