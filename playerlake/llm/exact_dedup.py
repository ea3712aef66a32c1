"""Exact de-duplication as a stream with keyed state that never expires.

The state lies on disk and holds, per digest of a normalised text, the row that stays, where
its content is, and the number of copies. Texts that share a digest are compared byte by byte.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlake.llm.staging import staged
from playerlake.session import scratch_dir

#: State on disk, without disk space reserved ahead in each of many small stores. An executor's stores share
#: one bounded cache, and those of ended queries are closed soon.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.maintenanceInterval": "10s",
}


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all else unchanged; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def update_groups(contents: str, schema, folder: str, session) -> None:
    """Bring the groups table in ``folder`` up to date with the files added to ``contents``."""
    def save(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number)).write.parquet(f"{folder}/groups/{number:08d}-{uuid.uuid4().hex}")

    groups = (session.readStream.schema(schema).parquet(contents).groupBy("digest")
              .agg(F.max(F.struct("key", "file", "place")).alias("stays"), F.count("*").alias("group_size")))
    (groups.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", f"{folder}/state")
     .trigger(availableNow=True).start().awaitTermination())


def mark_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", normal: Callable[[Column], Column] = ascii_lower,
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per row its key, ``keep_id``, ``group_size``, ``kept``, ``digest`` and its ``file`` and ``place`` there.

    Rows are copies if their normalised texts are equal; the one with the largest key stays,
    the later one in the files if keys repeat. A null text equals an empty one, null keys
    come before all others. ``docs`` must be read from files, where its content is found again.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "llm-exact-dedup")
    located = docs.select(docs[key].alias("key"), docs[text].alias("_text"), F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.row_index").alias("place"))
    (located.select("key", "file", "place", digest(normal(F.col("_text"))).alias("digest"))
     .write.parquet(f"{folder}/contents"))
    contents = spark.read.parquet(f"{folder}/contents")
    session = spark.newSession()
    for name, value in {**STATE_STORE, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(name, value)
    update_groups(f"{folder}/contents", contents.schema, folder, session)
    if contents.isEmpty():
        groups = contents.select("digest", F.struct("key", "file", "place").alias("stays"), F.lit(0).cast("long").alias("group_size"))
    else:
        groups = (spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/groups").groupBy("digest")
                  .agg(F.max(F.struct("batch", "group_size", "stays")).alias("last")).select("digest", "last.stays", "last.group_size"))
    marked = contents.join(groups, "digest")

    hits = marked.filter("group_size > 1").select("digest", "file", "place")
    texts = located.join(hits, ["file", "place"]).select("digest", "key", "file", "place", normal(F.col("_text")).alias("_text"))
    equal = texts.groupBy("digest", "_text").agg(F.max(F.struct("key", "file", "place")).alias("stays"), F.count("*").alias("group_size"))
    equal = staged(equal.groupBy("digest").agg(F.count("*").alias("texts")).filter("texts > 1"), "shared-digests")
    if not equal.isEmpty():  # different texts met in one digest: group these by their whole bytes
        clashing = texts.join(equal.select("digest"), "digest", "left_semi")
        exact = clashing.groupBy("_text").agg(F.max(F.struct("key", "file", "place")).alias("stays"), F.count("*").alias("group_size"))
        regrouped = clashing.join(exact, "_text").select("digest", "key", "file", "place", "stays", "group_size")
        marked = marked.join(equal, "digest", "left_anti").select(*regrouped.columns).unionByName(regrouped)
    stays = (F.col("stays.file") == F.col("file")) & (F.col("stays.place") == F.col("place"))
    return marked.select(F.col("key").alias(key), F.col("stays.key").alias("keep_id"), "group_size", stays.alias("kept"),
                         "digest", "file", "place")


def drop_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with all their columns."""
    kept = mark_copies(docs, **options).filter("kept").select(F.col("file").alias("_file"), F.col("place").alias("_place"))
    located = docs.select(F.struct("*").alias("_row"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return located.join(kept, ["_file", "_place"], "left_semi").select("_row.*")
