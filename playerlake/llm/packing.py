"""Packing of encoded documents into training sequences with a steady mixture of sources.

Every source has a queue. Per window each queue earns credit in proportion to its target
share and serves that many tokens; what is left of a token stays as deficit for the next
window. The credit earned by the end of a window is known from its number alone, so each
document finds its windows by its place in the queue, in whatever partition it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playerlake.llm.bpe import codec, encode_texts
from playerlake.llm.staging import staged

#: Most groups of windows whose token totals are summed in one place.
WINDOW_GROUPS = 4096


def totals_before(df: DataFrame, group: str, size: str, by: list[str]) -> DataFrame:
    """Per ``by`` and ``group`` the sum of ``size`` over all earlier groups, as ``_before``."""
    sums = df.groupBy(*by, group).agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    return sums.select(*by, group, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))


def widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the 16-bit ``ids`` of each row into 32-bit ones."""
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        ids = [np.frombuffer(i.as_buffer(), "<u2").astype("<u4").tobytes() for i in batch.column(at)]
        yield batch.set_column(at, "ids", pa.array(ids, pa.binary()))


def pack(df: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, window_sequences: int = 32,
         shares: dict[str, float] | None = None, text: str = "text", key: str = "doc_id",
         source: str = "source") -> DataFrame:
    """Pieces of all documents, laid end to end into sequences of ``capacity`` tokens.

    Returns key, ``start`` (place in its document), ``length``, ``ids`` (binary, unsigned
    32-bit), ``doc_tokens`` (with the closing ``end_id``), ``sequence_id`` and ``offset``.
    Windows of ``window_sequences`` sequences hold the sources in the target ``shares``,
    by default those of the whole corpus, so that all queues end together; a source without
    a share fills up like the mean of the others. Only the last sequence is short. A null
    text is an empty document of one token, a null source is a source of its own, repeated
    rows are packed each; an empty table gives no pieces.
    """
    named = df.select(df[key].alias("_key"), F.coalesce(F.concat(F.lit("="), df[source].cast("string")), F.lit("")).alias("_queue"),
                      F.coalesce(df[text], F.lit("")).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    id_bytes = 2 if codec(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4  # bytes of an id until it is returned
    docs = staged(encode_texts(named, tokenizer, "_text", ("_key", "_queue", "_row"), end_id=end_id, width=id_bytes), "encoded")
    sizes = docs.select("_row", "_queue", F.shiftright("_row", 33).alias("_part"),
                        (F.octet_length("ids") / id_bytes).cast("long").alias("n"))
    queues = sizes.groupBy("_queue").agg(F.sum("n").alias("tokens"))
    whole = queues.agg(F.sum("tokens"), F.count("*")).first()
    if not whole[0]:
        whole = (1, 1)
    share = F.col("tokens") / F.lit(whole[0])
    if shares:
        mean = sum(shares.values()) / len(shares)
        given = F.create_map(*[F.lit(x) for name, s in shares.items() for x in (f"={name}", float(s))])
        share = F.coalesce(F.try_element_at(given, F.col("_queue")), F.lit(mean))
    credit = queues.select("_queue", (share * capacity * window_sequences).alias("credit"))

    in_part = Window.partitionBy("_queue", "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    queued = (sizes.withColumn("_here", F.coalesce(F.sum("n").over(in_part), F.lit(0)))
              .join(totals_before(sizes, "_part", "n", ["_queue"]), ["_queue", "_part"])
              .join(credit, "_queue")
              .select("_row", "_queue", "n", "credit", (F.col("_here") + F.col("_before")).alias("at")))

    def earned(windows: Column) -> Column:
        return F.floor(windows * F.col("credit"))

    def window_of(position: Column) -> Column:
        """The first window by whose end more than ``position`` tokens are earned; the quotient may be rounded."""
        near = F.ceil((position + 1) / F.col("credit")) - 1
        return near + F.when(earned(near) > position, -1).when(earned(near + 1) <= position, 1).otherwise(0)

    # A rare source is served a single token every few windows: its tokens are listed, not the windows between them.
    rare, last = F.col("credit") < 0.5, F.col("at") + F.col("n") - 1
    steps = F.sequence(F.when(rare, F.col("at")).otherwise(window_of(F.col("at"))), F.when(rare, last).otherwise(window_of(last)))
    served = (queued.withColumn("_step", F.explode(steps))
              .withColumn("window", F.when(rare, window_of(F.col("_step"))).otherwise(F.col("_step")))
              .withColumn("low", F.greatest("at", earned(F.col("window"))))
              .withColumn("high", F.least(F.col("at") + F.col("n"), earned(F.col("window") + 1)))
              .filter("high > low")
              .select("_row", "_queue", "n", "window", "low", (F.col("low") - F.col("at")).alias("start"),
                      (F.col("high") - F.col("low")).alias("size")))
    served = staged(served, "windows")
    width = (served.agg(F.max("window")).first()[0] or 0) // WINDOW_GROUPS + 1
    served = served.withColumn("_group", F.floor(F.col("window") / width))
    in_group = Window.partitionBy("_group").orderBy("window", "_queue", "low").rowsBetween(Window.unboundedPreceding, -1)
    placed = (served.withColumn("_here", F.coalesce(F.sum("size").over(in_group), F.lit(0)))
              .join(totals_before(served, "_group", "size", []), "_group")
              .withColumn("at", F.col("_here") + F.col("_before")))
    first, last = F.floor(F.col("at") / capacity), F.floor((F.col("at") + F.col("size") - 1) / capacity)
    pieces = (placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
              .withColumn("low", F.greatest(F.col("at"), F.col("sequence_id") * capacity))
              .withColumn("high", F.least(F.col("at") + F.col("size"), (F.col("sequence_id") + 1) * capacity))
              .select("_row", "n", "sequence_id", (F.col("start") + F.col("low") - F.col("at")).alias("start"),
                      (F.col("high") - F.col("low")).alias("length"),
                      (F.col("low") - F.col("sequence_id") * capacity).alias("offset")))
    cut = F.substring(F.col("ids"), (F.col("start") * id_bytes + 1).cast("int"), (F.col("length") * id_bytes).cast("int"))
    packed = (docs.select("_row", "_key", "ids").join(pieces, "_row")
              .select(F.col("_key").alias(key), "start", "length", cut.alias("ids"), F.col("n").alias("doc_tokens"),
                      "sequence_id", "offset"))
    return packed.mapInArrow(widened, packed.schema) if id_bytes == 2 else packed
