"""Files of raw token ids with constant-time access by document key.

Documents lie in ascending key order in shards. A shard is a ``.ids`` file, the ids one
after another, and an ``.index`` file: a minimal perfect hash sends every key of the shard
to a slot of its own, which holds a fingerprint of the key and the place of its document.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playerlake.llm.bpe import codec, text_chunks
from playerlake.llm.staging import group_count, staged
from playerlake.session import scratch_dir

#: Text bytes whose ids fill one shard.
SHARD_TEXT_BYTES = 32 << 20
MANIFEST = "shard int, file string, width int, n_docs long, n_tokens long, first_key long, last_key long"


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of integer keys."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Sends n distinct keys to the slots 0 to n - 1.

    Each level hashes the keys that are left into twice as many bits. Keys alone on their
    bit stay there, the others go on. A key's slot is the number of set bits before its own.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.first = np.cumsum([0, *sizes // 64])
        counts = np.bitwise_count(words).astype(np.int64)
        self.ranks = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, words = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = (mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(words) if words else np.zeros(0, "<u8"))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or any slot for keys that were not there."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = (mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.first[level] + at // 64, (at % 64).astype(np.uint64)
            here = (self.words[word] >> bit & np.uint64(1)).astype(bool)
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[here]] = (self.ranks[word] + np.bitwise_count(below))[here]
            left = left[~here]
        return found


class ShardIndex:
    """Where the documents of one shard lie. Rows without a key come first and have no slot."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.keys, self.starts = parts["keys"], parts["starts"]
        self.prints, self.rows, self.repeats = parts["prints"], parts["rows"], parts["repeats"]
        self.hash = PerfectHash(parts["sizes"], parts["words"])

    @staticmethod
    def parts(keys: np.ndarray, starts: np.ndarray, n_null: int) -> dict[str, np.ndarray]:
        distinct, rows, repeats = np.unique(keys[n_null:], return_index=True, return_counts=True)
        hashed = PerfectHash.build(distinct)
        order = np.argsort(hashed.slots(distinct))
        return {"keys": keys, "starts": starts, "sizes": hashed.sizes, "words": hashed.words, "rows": rows[order] + n_null,
                "prints": (mixed(distinct[order], 99) >> np.uint64(32)).astype("<u4"), "repeats": repeats[order]}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of each key; -1 and 0 where the shard lacks it."""
        if not len(self.rows):
            return np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        slots = self.hash.slots(keys)
        there = (slots >= 0) & (self.prints[slots] == (mixed(keys, 99) >> np.uint64(32)).astype("<u4"))
        return np.where(there, self.rows[slots], -1), np.where(there, self.repeats[slots], 0)


def write_store(df: DataFrame, path: str, tokenizer: str, end_id: int | None = None, text: str = "text",
                key: str = "doc_id", shard_text_bytes: int = SHARD_TEXT_BYTES) -> DataFrame:
    """Encode all whole texts into shards below ``path``; returns the manifest, one row per shard.

    A null text is empty. Null keys come first and are reached only by reading in order;
    rows that share a key stay together and are found together. The texts go to their shards
    first and are encoded as they are written, so the ids lie on disk once. Each attempt of a task
    writes files of its own, and the manifest names those of the attempt that succeeded.
    """
    width = 2 if codec(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
    shards = group_count(df, text, shard_text_bytes)
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths, shard, n_null = [], [], 0, 0
        name = f"shard-{uuid.uuid4().hex}"
        files, folder = FileSystem.from_uri(path)
        files.create_dir(folder, recursive=True)
        with files.open_output_stream(f"{folder}/{name}.ids") as out:
            for rows, texts in text_chunks(batches, "_text"):
                shard = rows.column(2)[0].as_py()
                n_null += rows.column(0).null_count
                keys.append(rows.column(0).fill_null(0).to_numpy(zero_copy_only=False))
                for ids in codec(tokenizer).encode(texts):
                    lengths.append(len(ids + end) // 4)
                    out.write(np.frombuffer(ids + end, "<u4").astype(f"<u{width}").tobytes())
        if not lengths:
            return
        starts = np.cumsum([0, *lengths])
        packed, keys = io.BytesIO(), np.concatenate(keys)
        np.savez(packed, **ShardIndex.parts(keys, starts, n_null))
        with files.open_output_stream(f"{folder}/{name}.index") as out:
            out.write(packed.getvalue())
        named = [int(k) for k in keys[n_null:][[0, -1]]] if n_null < len(keys) else [None, None]
        row = {"shard": shard, "file": name, "width": width, "n_docs": len(lengths), "n_tokens": int(starts[-1]), "first_key": named[0], "last_key": named[1]}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("file", pa.string()), ("width", pa.int32()),
                                                           *((c, pa.int64()) for c in ("n_docs", "n_tokens", "first_key", "last_key"))]))

    texts = df.select(df[key].cast("long").alias("_key"), df[text].alias("_text"))
    ordered = texts.repartitionByRange(shards, "_key").sortWithinPartitions("_key")
    return staged(ordered.select("_key", "_text", F.spark_partition_id().alias("_shard")).mapInArrow(write, MANIFEST), "manifest")


def open_shard(path: str, name: str) -> tuple[ShardIndex, pa.NativeFile]:
    """The index of a shard and its ids file, open for random reads."""
    files, folder = FileSystem.from_uri(path)
    with files.open_input_stream(f"{folder}/{name}.index") as found:
        index = ShardIndex(dict(np.load(io.BytesIO(found.read()))))
    return index, files.open_input_file(f"{folder}/{name}.ids")


def read_document(path: str, manifest: DataFrame, key: int) -> list[np.ndarray]:
    """The ids of every document stored under ``key``, read by place from the one shard that can hold it."""
    found = []
    for row in manifest.filter(F.lit(key).between(F.col("first_key"), F.col("last_key"))).collect():
        index, ids = open_shard(path, row["file"])
        first, count = (int(x[0]) for x in index.find(np.array([key])))
        if count and index.keys[first] == key:  # another key can share the fingerprint
            for start, end in zip(index.starts[first:first + count], index.starts[first + 1:first + count + 1]):
                ids.seek(int(start) * row["width"])
                found.append(np.frombuffer(ids.read(int(end - start) * row["width"]), f"<u{row['width']}"))
    return found


def stored_documents(spark: SparkSession, path: str, manifest: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per stored document its key, ``start`` in the whole store, ``n_tokens`` and ``ids_crc32``.

    Every key is looked up through the index of its shard. The checksum is that of the ids
    as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            index, ids = open_shard(path, row["file"])
            n_null = len(index.keys) - int(index.repeats.sum())
            first, count = index.find(np.unique(index.keys[n_null:]))
            rows = np.concatenate([np.arange(n_null), *(np.arange(a, a + n) for a, n in zip(first, count))]).astype(np.int64)
            for some in np.array_split(rows, len(rows) // 4096 + 1):
                sums = []
                for r in some:
                    a, b = int(index.starts[r]), int(index.starts[r + 1])
                    ids.seek(a * row["width"])
                    own = np.frombuffer(ids.read((b - a) * row["width"]), f"<u{row['width']}")
                    sums.append(zlib.crc32(own.astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(index.keys[some], pa.int64(), mask=some < n_null), pa.array(index.starts[some] + row["base"], pa.int64()),
                     pa.array(np.diff(index.starts)[some], pa.int64()), pa.array(sums, pa.int64())],
                    names=[key, "start", "n_tokens", "ids_crc32"])

    return based.repartition(max(1, manifest.count())).mapInArrow(read, f"{key} long, start long, n_tokens long, ids_crc32 long")


def new_store_path(spark: SparkSession) -> str:
    """A folder for a new store on storage that driver and executors share."""
    return scratch_dir(spark, "llm-token-store")
