"""From raw documents to packed training sequences, in five stages.

Each stage is written as Parquet in the shared folder and read again by the next one, so a
failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.llm.bpe import tokenizer_file
from playerlake.llm.exact_dedup import drop_copies
from playerlake.llm.packing import pack
from playerlake.llm.quality import good_documents
from playerlake.llm.similarity import similar_documents
from playerlake.llm.staging import documents, staged
from playerlake.llm.substrings import remove_repeats


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the combined quality rules accept."""
    return good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact copies."""
    return drop_copies(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, the first in the files if ids repeat.

    Rows are told apart by their place in the files, so ids may repeat or be missing; those without one come last.
    """
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("place"))
    named = docs.select(place.alias("_row"), F.col("text").alias("_body"))
    others = similar_documents(named, text="_body", key="_row").filter("_row != component_id").select("_row.file", "_row.place")
    located = docs.select(F.struct("*").alias("_whole"), F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return located.join(others.toDF("_file", "_place"), ["_file", "_place"], "left_anti").select("_whole.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words and more that appeared before; emptied ones go."""
    others = F.struct(*(c for c in docs.columns if c != "text"))
    cut = remove_repeats(docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_body"), others.alias("_others")), 50, "_body", "_id")
    new = {"text": F.col("_body"), "n_chars": F.char_length("_body").cast("long")}
    return cut.filter("n_words > n_removed").select(*(new.get(c, F.col("_others")[c]).alias(c) for c in docs.columns))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens with a steady mixture of sources."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=49407)


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", keep_distinct),
    ("near copies", keep_unlike),
    ("repeated passages", cut_repeats),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
