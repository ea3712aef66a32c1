"""Tables stored by day, whose days are replaced with one atomic switch.

A table is a folder of immutable versions plus an append-only manifest of
``(ds, path, action, at)`` rows. A write puts the new rows into a fresh folder
and then appends one manifest file that points all its days there, so a
reader sees either the old or the new days, never a mix. Expiry and days
left without rows append ``expire`` rows. Nothing is deleted here: superseded
and expired versions stay unreferenced for the storage lifecycle to reclaim.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = "ds DATE, path STRING, action STRING, at TIMESTAMP_NTZ, seq BIGINT"


class SnapshotTable:
    """A table rooted at a shared folder and stored by the days of its ``day`` column.

    With a ``schema`` an unwritten table reads as an empty one.
    """

    def __init__(self, spark: SparkSession, root: str, day: str = "ds", schema: T.StructType | str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.day = day
        self.schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
        self._seq = 0

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _append_manifest(self, rows: DataFrame) -> None:
        at, seq = self._stamp()
        stamped = rows.select("ds", "path", "action", F.lit(at).cast("timestamp_ntz").alias("at"), F.lit(seq).cast("bigint").alias("seq"))
        stamped.coalesce(1).write.mode("append").parquet(self.manifest_path)

    def _stamp(self) -> tuple[dt.datetime, int]:
        self._seq += 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        return now, int(now.timestamp() * 1_000_000) * 1000 + self._seq

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def _write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version; its days with their paths."""
        version = f"{self.root}/v={uuid.uuid4().hex}"
        df.hint("rebalance", self.day).write.partitionBy(self.day).parquet(version)
        days = self.spark.read.schema(df.schema).parquet(version).select(F.col(self.day).cast("date").alias("ds")).distinct()
        return days.select("ds", F.concat(F.lit(f"{version}/{self.day}="), F.date_format("ds", "yyyy-MM-dd")).alias("path"),
                           F.lit("publish").alias("action"))

    def publish(self, df: DataFrame) -> None:
        """Write every day present in ``df`` as a new version and repoint those days.

        Days not in ``df`` keep their current version; publishing a day again
        replaces it, never appends to it.
        """
        self._append_manifest(self._write(df))

    def replace(self, df: DataFrame, days: Iterable[dt.date] | None = None, skip_empty: bool = False) -> None:
        """Replace ``days`` (default: all) by the rows of ``df``; a day without rows is cleared.

        With ``skip_empty`` an empty ``df`` leaves the table as it is. A row of
        another day is an error, found before any reader sees it.
        """
        written = self._write(df).collect()  # one row per day
        if skip_empty and not written:
            return
        scope = {r["ds"] for r in (self.live().collect())} | {r["ds"] for r in written} if days is None else set(days)
        strays = {r["ds"] for r in written} - scope
        if strays:
            raise ValueError(f"rows outside the replaced days: {sorted(strays)}")
        empty = scope - {r["ds"] for r in written}
        rows = [tuple(r) for r in written] + [(d, None, "expire") for d in sorted(empty)]
        if rows:
            self._append_manifest(self.spark.createDataFrame(rows, "ds DATE, path STRING, action STRING"))

    def expire(self, as_of: str, keep_days: int = 7) -> None:
        """Drop every live day at least ``keep_days`` old, so a missed run leaves nothing behind."""
        cutoff = F.date_sub(F.lit(as_of).cast("date"), keep_days)
        self._append_manifest(self.live().filter(F.col("ds") <= cutoff).withColumn("action", F.lit("expire")))

    def live(self) -> DataFrame:
        """Current (ds, path) of every day whose latest manifest action is a publish."""
        m = self.manifest()
        w = Window.partitionBy("ds").orderBy(F.col("seq").desc())
        cur = m.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        return cur.filter(F.col("action") == "publish").select("ds", "path")

    def read(self, days: Iterable[dt.date] | None = None) -> DataFrame | None:
        """All live days, or those of ``days``, in one scan; null for an unwritten table without a schema.

        The manifest holds one row per day and write, so listing the live paths on the
        driver is bounded by the number of days, not by the data.
        """
        wanted = None if days is None else set(days)
        paths = [r["path"] for r in self.live().collect() if wanted is None or r["ds"] in wanted]
        reader = self.spark.read if self.schema is None else self.spark.read.schema(self.schema)
        if paths:
            found = reader.option("basePath", self.root).parquet(*paths).drop("v")
            return found.select(*self.schema.names) if self.schema else found
        return None if self.schema is None else self.spark.createDataFrame([], self.schema)

    def superseded(self) -> DataFrame:
        """(ds, path) of stored versions that no reader uses any more, for the storage owner to remove, at once after an erasure."""
        written = self.manifest().filter(F.col("action") == "publish").select("ds", "path").distinct()
        return written.join(self.live(), ["ds", "path"], "left_anti")

    def row_counts(self) -> DataFrame:
        data = self.read()
        if data is None:
            return self.spark.createDataFrame([], "ds DATE, row_count BIGINT")
        return data.groupBy(F.col(self.day).alias("ds")).agg(F.count("*").alias("row_count"))
