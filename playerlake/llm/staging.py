"""Tables written once in the shared folder, so later steps don't repeat the work before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlake.session import scratch_dir

#: Text bytes that one group of documents holds when a Python step takes groups whole.
GROUP_BYTES = 16 << 20


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The copy survives lost executors and is computed once, however often it is read.
    """
    path = scratch_dir(df.sparkSession, f"llm-{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def group_count(df: DataFrame, column: str, group_bytes: int = GROUP_BYTES) -> int:
    """How many groups of about ``group_bytes`` the values of a text column fill."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, -(-total // group_bytes))
