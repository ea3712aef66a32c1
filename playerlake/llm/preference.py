"""Preference pairs for training: one prompt, and a chosen and a rejected completion with loss masks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlake.llm.bpe import codec


def shared_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns two conversations have in common from the start."""
    different = F.array_position(F.zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(different > 0, different - 1).otherwise(F.size(chosen)).cast("int")


def preference_examples(pairs: DataFrame, tokenizer: str, end_id: int, keep: tuple[str, ...] = ("conv_id",)) -> DataFrame:
    """Examples from ``chosen`` and ``rejected``, both arrays of turns (structs of role and text).

    The longest common prefix of turns is rendered once, as ``prompt``. What follows on each
    side becomes its completion: ``*_ids``, and ``*_mask`` with 1 for the tokens to learn, which
    are the texts and ends of assistant turns, and 0 for turn headers and other roles. A turn is
    its role and a colon, its text, and ``end_id``. Null texts are empty, a null role is
    ``unknown``, a null conversation has no turns; equal conversations give empty completions.
    """
    turns = {side: F.coalesce(F.transform(side, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("unknown")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))), F.array())
        for side in ("chosen", "rejected")}
    known = pairs.select(*keep, turns["chosen"].alias("_chosen"), turns["rejected"].alias("_rejected"))
    known = known.withColumn("prompt_turns", shared_turns(F.col("_chosen"), F.col("_rejected")))
    parts = known.select(*keep, "prompt_turns", F.slice("_chosen", F.lit(1), F.col("prompt_turns")).alias("prompt"), *(
        F.slice(f"_{side}", F.col("prompt_turns") + 1, F.size(f"_{side}")).alias(side) for side in ("chosen", "rejected")))
    schema = parts.select(*keep, "prompt_turns").schema
    for name in ("prompt_ids", "chosen_ids", "chosen_mask", "rejected_ids", "rejected_mask"):
        schema = schema.add(name, "binary")

    def render(turns: list[dict], own, end: bytes) -> tuple[bytes, bytes]:
        texts = own.encode([x.encode() for t in turns for x in (f"{t['role']}:", t["text"])])
        ids, mask = b"", b""
        for turn, head, body in zip(turns, texts[::2], texts[1::2]):
            ids += head + body + end
            mask += bytes(len(head) // 4) + bytes([turn["role"] == "assistant"]) * (len(body) // 4 + 1)
        return ids, mask

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = codec(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            prompt, chosen, rejected = ([render(t, own, end) for t in c.to_pylist()] for c in batch.columns[-3:])
            columns = [[p[0] for p in prompt], *zip(*chosen), *zip(*rejected)] if len(batch) else [[]] * 5
            yield pa.RecordBatch.from_arrays([*batch.columns[:-3], *(pa.array(c, pa.binary()) for c in columns)], names=schema.names)

    return parts.mapInArrow(run, schema)
