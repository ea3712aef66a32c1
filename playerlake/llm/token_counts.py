"""Token counts of documents, encoding each distinct new content once and caching its count."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlake.llm.bpe import codec, text_chunks
from playerlake.llm.staging import staged

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def read_cache(spark, path: str) -> DataFrame:
    """The stored counts; an empty table before the first run."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def with_token_counts(df: DataFrame, tokenizer: str, cache: str, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    Contents are known by the SHA-256 of the text, where null is the same as empty, and
    tokenizers by that of their file. Counts missing from the Parquet table ``cache`` are
    made for one row of each distinct content and appended; a run that fails before the
    append leaves the cache as it was, and an entry written twice is harmless. Repeated
    rows and null keys keep their rows; an empty table gives an empty result.
    """
    spark = df.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    content = F.coalesce(df[text], F.lit(""))
    rows = df.select(df[key].alias("_key"), F.unhex(F.sha2(content, 256)).alias("digest"), content.alias("_text"))
    narrow = staged(rows.select("_key", "digest", F.octet_length("_text").cast("long").alias("n_bytes")), "contents")
    known = read_cache(spark, cache).filter(F.col("tokenizer") == version).select("digest")
    chosen = (narrow.groupBy("digest").agg(F.min("_key").alias("_key"))
              .join(known, "digest", "left_anti").withColumnRenamed("digest", "_digest"))
    misses = rows.join(chosen, F.col("digest").eqNullSafe(F.col("_digest"))
                       & rows["_key"].eqNullSafe(chosen["_key"]), "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for part, texts in text_chunks(batches, "_text"):
            counts = pa.array([len(ids) // 4 for ids in own.encode(texts)], pa.int64())
            versions = pa.array([version] * len(texts), pa.string())
            yield pa.RecordBatch.from_arrays([versions, part.column(0), counts], names=["tokenizer", "digest", "n_tokens"])

    misses.select("digest", "_text").mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counts = (read_cache(spark, cache).filter(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")))
    return narrow.join(counts, "digest", "left").select(F.col("_key").alias(key), "n_bytes", "n_tokens")
