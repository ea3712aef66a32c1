"""Quality filtering by weak supervision: rules vote, their accuracies are estimated, documents get a probability.

Each rule calls a document good, bad, or abstains. Expectation-maximisation over all vote
patterns finds, without labels, how often each rule is right; the posterior probability
of good quality then replaces the demand that every rule passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playerlake.llm.bpe import text_chunks
from playerlake.llm.staging import staged

SYMBOLS = b"#*$%&|<>"
FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks",
            "n_stops", "word_bytes", "n_echoes", "n_distinct")
REPEAT_WINDOW = 8
#: Share of good documents before any vote, accuracy of a rule before the first estimate, and
#: the weight of both in documents' terms, which keeps rules that seldom vote from extremes.
PRIOR_GOOD, PRIOR_RIGHT, PRIOR_WEIGHT = 0.8, 0.9, 0.001


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of ``window`` words that the text holds twice or more.

    Windows are named by pairs of half as long ones, so equal names mean equal words.
    """
    if len(words) < window + 1:
        return 0
    seen: dict[bytes, int] = {}
    names = np.array([seen.setdefault(w, len(seen)) for w in words])
    length = 1
    while length < window:
        names = names[:-length] * len(words) + names[length:]
        _, names, counts = np.unique(names, return_inverse=True, return_counts=True)
        if counts.max() == 1:
            return 0
        length *= 2
    starts = np.flatnonzero(counts[names] > 1)
    edges = np.zeros(len(words) + 1, int)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_features(text: bytes) -> tuple[int, ...]:
    """The FEATURES of one text. Words are what ASCII white space separates."""
    words = text.split()
    joined = b"".join(words)
    lines, dup = set(), 0
    if b"\n" in text:
        for line in text.split(b"\n"):
            if line in lines:
                dup += not line.isspace() and line != b""
            lines.add(line)
    chars = len(joined) if joined.isascii() else len(joined.decode("utf-8", "replace"))
    upper = len(joined) - len(joined.translate(None, UPPER))
    letters = len(joined) - len(joined.translate(None, LETTERS))
    return (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), dup, repeated_words(words), text.count(b"\n") + 1,
            upper, letters, text.count(b"!"), text.count(b".") + text.count(b"?"), len(joined),
            sum(map(eq, words, words[1:])), len(set(words)))


UPPER = bytes(range(65, 91))
#: Letters, digits and all bytes of characters outside ASCII.
LETTERS = b"0123456789" + UPPER + bytes(range(97, 123)) + bytes(range(128, 256))


def with_features(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default all) and one long column per feature of the whole text; null counts as empty."""
    kept = [c for c in (df.columns if keep is None else keep) if c not in FEATURES]
    schema = df.select(*kept).schema
    for name in FEATURES:
        schema = schema.add(name, "long")

    own = text in kept  # then the text need not be sent twice

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches, text if own else "_text"):
            values = np.array([text_features(t) for t in texts], np.int64).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*(rows.columns if own else rows.columns[:-1]), *(pa.array(v) for v in values.T)], names=schema.names)

    return df.select(*kept, *([] if own else [df[text].alias("_text")])).mapInArrow(run, schema)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, -1 bad, 0 abstains."""
    words, letters = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("n_letters"), F.lit(1))

    def bad(test: Column) -> Column:
        return F.when(test, -1).otherwise(0)

    return {
        "symbols": bad(F.col("n_symbols") > 0.1 * words),
        "capitals": bad(F.col("n_upper") > 0.4 * letters),
        "exclamations": bad(F.col("n_marks") > 0.2 * words),
        "repeated_lines": bad(F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        "few_letters": bad(F.col("n_letters") < 0.9 * F.col("word_bytes")),
        "echoes": bad(F.col("n_echoes") > 0.4 * words),
        "word_length": bad(F.abs(F.col("word_chars") / words - 6.5) > 4.5),
        "few_distinct": bad(F.col("n_distinct") < 2 * F.sqrt(words)),
        "sentences": F.when((F.col("n_stops") >= 0.03 * words) & (F.col("n_stops") <= 0.4 * words), 1).otherwise(0),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Share of good documents, and per quality (bad, good) and rule the chance of each vote (-1, 0, 1).

    ``patterns`` holds the distinct votes (documents by rule), ``counts`` their documents. A
    rule's accuracy is the chance of its right vote among its votes.
    """
    votes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    first = np.array([[PRIOR_RIGHT, 1, 1 - PRIOR_RIGHT], [1 - PRIOR_RIGHT, 1, PRIOR_RIGHT]])[:, None] / 2
    first = first * (votes.any(axis=0) | np.array([False, True, False]))  # a vote never cast takes no chance
    share, chances = PRIOR_GOOD, first / first.sum(axis=2, keepdims=True)
    start, weight = chances, PRIOR_WEIGHT * counts.sum()
    for _ in range(rounds):
        good = posterior(patterns, share, chances)
        share = (counts @ good + weight * PRIOR_GOOD) / (counts.sum() + weight)
        mass = np.stack([counts * (1 - good), counts * good])
        cast = np.einsum("qp,prv->qrv", mass, votes)
        chances = (cast + weight * start) / (mass.sum(axis=1)[:, None, None] + weight)
    return share, chances


def posterior(patterns: np.ndarray, share: float, chances: np.ndarray) -> np.ndarray:
    """Probability of good quality for each vote pattern."""
    with np.errstate(divide="ignore"):
        logs = np.log(chances)
    rules = np.arange(patterns.shape[1])
    bad, good = (logs[quality][rules, patterns + 1].sum(axis=1) for quality in (0, 1))
    return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)) * (1 - share) / share)


def with_quality(df: DataFrame, text: str = "text", keep: list[str] | None = None, min_words: int = 20,
                 max_repeat_percent: int = 30, threshold: float = 0.5) -> DataFrame:
    """The ``keep`` columns (default all) with the text's features, ``base_failed``, ``quality`` (probability of good) and ``kept``.

    Texts under ``min_words`` words or with more than ``max_repeat_percent`` of their words
    in repeated passages fail outright; the rest is kept at a ``quality`` of ``threshold`` or more. The
    estimate rests on the documents that don't fail outright and gathers the counts of all vote patterns, at most three to the power of the
    rules. Null and empty texts fail; an empty table stays empty.
    """
    rows = staged(voted(df, text, keep, min_words, max_repeat_percent), "quality-votes")
    return judged(rows, pattern_qualities(rows), threshold)


def good_documents(df: DataFrame, text: str = "text", min_words: int = 20, max_repeat_percent: int = 30, threshold: float = 0.5) -> DataFrame:
    """The rows of ``df`` that ``with_quality`` keeps, unchanged, whatever their columns are called.

    Features are computed once for the estimate and again to pick the rows, so that no text is stored or shuffled.
    """
    limits = (min_words, max_repeat_percent)
    table = pattern_qualities(voted(df, text, [], *limits))
    others = F.struct(*(c for c in df.columns if c != text)).alias("_others")
    rows = voted(df.select(others, df[text].alias("_body")), "_body", ["_others", "_body"], *limits)
    kept = judged(rows, table, threshold).filter("kept")
    return kept.select(*(F.col("_body" if c == text else f"_others.`{c}`").alias(c) for c in df.columns))


def voted(df: DataFrame, text: str, keep: list[str] | None, min_words: int, max_repeat_percent: int) -> DataFrame:
    """``with_features`` with the votes of all rules and ``base_failed``."""
    rows = with_features(df, text, keep).withColumn("_votes", F.concat_ws(",", *rule_votes().values()))
    return rows.withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent))


def pattern_qualities(rows: DataFrame) -> DataFrame:
    """The probability of good quality for each pattern of votes in ``rows``."""
    found = rows.groupBy("_votes").agg(F.count(F.when(~F.col("base_failed"), 1))).collect()
    patterns = np.array([[int(v) for v in r[0].split(",")] for r in found]).reshape(-1, len(rule_votes()))
    counts = np.array([r[1] for r in found], float)
    good = posterior(patterns, *estimate(patterns, counts)) if found else []
    return rows.sparkSession.createDataFrame([(r[0], float(g)) for r, g in zip(found, good)], "_votes string, quality double")


def judged(rows: DataFrame, table: DataFrame, threshold: float) -> DataFrame:
    return (rows.drop("quality").join(F.broadcast(table), "_votes").drop("_votes")
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
