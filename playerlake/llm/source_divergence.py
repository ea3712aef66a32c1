"""How far the word use of each source of a language lies from that of its other sources and of the language.

Only terms in several documents count. They are found by growing prefixes: prefixes of a few
bytes that too few documents hold are discarded, longer ones are counted only where their
beginning was kept, until whole terms remain. The kept prefixes reach the next scan as a table
of bits of fixed size; a clash of bits lets a rare term through to the exact count that follows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playerlake.llm.bpe import text_chunks
from playerlake.llm.staging import staged

#: Bytes that become spaces between terms; A-Z turn into a-z, all other bytes stay.
BREAKS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TERM_BYTES = bytes(range(256)).lower().translate(bytes.maketrans(BREAKS, b" " * len(BREAKS)))
#: Prefix lengths in bytes before whole terms are counted.
PREFIXES = (6, 12)
#: Bits, as a power of two, of the table of kept prefixes.
TABLE_BITS = 27
#: Terms that are counted together, and the bytes of text that stand for one.
HELD_TERMS, TERM_SIZE = 2 << 20, 6
#: Terms that one task compares between all sources, and those it handles at once.
GROUP_TERMS, CHUNK_TERMS = 50_000, 2048
SCALE = 1_000_000_000


def gathered(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Table, pa.DictionaryArray, np.ndarray]]:
    """The ``lang`` and ``source`` of texts with about ``most`` terms, their terms, and the row of each term."""
    rows, terms, texts, size, n = [], [], [], 0, 0
    for part, found in text_chunks(batches, "text"):
        split = pa.compute.ascii_split_whitespace(pa.array([t.translate(TERM_BYTES) for t in found], pa.large_string()))
        terms.append(split.flatten().dictionary_encode())
        texts.append(pa.compute.list_parent_indices(split).to_numpy() + n)
        rows.append(part.select(["lang", "source"]))
        size += sum(map(len, found)) // TERM_SIZE + len(found)
        n += len(found)
        if size >= most:
            yield pa.Table.from_batches(rows), pa.chunked_array(terms).unify_dictionaries().combine_chunks(), np.concatenate(texts)
            rows, terms, texts, size, n = [], [], [], 0, 0
    if rows:
        yield pa.Table.from_batches(rows), pa.chunked_array(terms).unify_dictionaries().combine_chunks(), np.concatenate(texts)


def uses_by_group(terms: pa.DictionaryArray, text: np.ndarray, group: np.ndarray, length: int | None) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms, cut to ``length`` bytes, and for each group and term of it their numbers, texts and occurrences.

    ``text`` has the text of each term, ``group`` the number of each text's group. All is summed up in place, as terms are many.
    """
    names, code = terms.dictionary.cast(pa.large_binary()), terms.indices.to_numpy()
    if length is not None:
        short = pa.compute.binary_slice(names, 0, length).dictionary_encode()
        names, code = short.dictionary, short.indices.to_numpy()[code]
    full = (pa.compute.binary_length(names).to_numpy() > 0)[code]  # white space at either end of a text leaves an empty term
    uses = group[text]
    uses *= len(names)
    uses += code
    uses *= len(group)
    uses += text
    uses = uses[full]
    uses.sort()
    new = np.diff(uses, prepend=-1) != 0
    uses //= max(len(group), 1)
    starts = np.flatnonzero(np.diff(uses, prepend=-1))
    if not len(starts):
        return names, starts, starts, starts, starts
    return names, *np.divmod(uses[starts], len(names)), np.add.reduceat(new, starts, dtype=np.int64), np.diff(np.append(starts, len(uses)))


def marked(heads: list[bytes], lang: np.ndarray, names: pa.Array, term: np.ndarray, before: int, marks: np.ndarray) -> np.ndarray:
    """Whether the first ``before`` bytes of each term are marked in its language, whose hash goes on from its ``heads``."""
    coded = pa.compute.binary_slice(names, 0, before).dictionary_encode()
    prefixes = coded.dictionary.to_pylist()
    pairs, back = np.unique(lang * len(prefixes) + coded.indices.to_numpy()[term], return_inverse=True)
    which, prefix = (x.tolist() for x in np.divmod(pairs, max(len(prefixes), 1)))
    bits = len(marks).bit_length() + 2
    spots = np.array([zlib.crc32(prefixes[p], heads[w]) for w, p in zip(which, prefix)], np.int64) >> 32 - bits
    return (marks[spots >> 3] >> (spots & 7).astype(np.uint8) & 1).astype(bool)[back]


def counted(docs: DataFrame, length: int | None, before: int, kept: np.ndarray | None) -> DataFrame:
    """Per ``lang`` (and ``source``, for whole terms) the documents that hold each ``term``, and its occurrences ``n``.

    ``length`` bytes of each term count, all if none are given. With ``kept``, only terms whose first ``before`` bytes are
    marked there are returned. Counts come in parts to be summed.
    """
    table = docs.sparkSession.sparkContext.broadcast(kept) if kept is not None else None
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("docs", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found, text in gathered(batches, HELD_TERMS):
            langs, sources = (rows[c].combine_chunks().dictionary_encode() for c in ("lang", "source"))
            apart = len(sources.dictionary) if length is None else 1
            pairs = langs.indices.to_numpy().astype(np.int64) * apart + (sources.indices.to_numpy() if length is None else 0)
            pairs, group = np.unique(pairs, return_inverse=True)
            names, groups, term, texts, n = uses_by_group(found, text, group, length)
            lang, source = np.divmod(pairs[groups], apart)
            if table is not None:
                heads = [zlib.crc32(x.encode() + b"\0") for x in langs.dictionary.to_pylist()]
                some = marked(heads, lang, names, term, before, table.value)
                lang, source, term, texts, n = (x[some] for x in (lang, source, term, texts, n))
            for start in range(0, len(term), 100_000):
                part = slice(start, start + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(lang[part])),
                     sources.dictionary.take(pa.array(source[part])) if length is None else pa.nulls(len(term[part]), pa.string()),
                     names.take(pa.array(term[part])).cast(pa.binary()), pa.array(texts[part]), pa.array(n[part])], schema=schema)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term binary, docs long, n long")


def kept_prefixes(docs: DataFrame, min_docs: int) -> tuple[int, np.ndarray | None]:
    """The last prefix length and a table of bits that marks its prefixes in ``min_docs`` or more documents of a language."""
    before, kept = 0, None
    for length in PREFIXES:
        enough = counted(docs, length, before, kept).groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
        spot = F.shiftrightunsigned(F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), "term")), 32 - TABLE_BITS)
        words = enough.withColumn("spot", spot).selectExpr("shiftright(spot, 5) at", "shiftleft(1L, cast(spot & 31 as int)) bit")
        marked = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()  # as many rows as the table has words at most
        kept = np.zeros(1 << TABLE_BITS - 5, "<u4")
        kept[marked.column("at").to_numpy()] = marked.column("bits").to_numpy()
        before, kept = length, kept.view(np.uint8)
    return before, kept


def term_counts(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Occurrences ``n`` per lang, source and term, with ``total`` of the language and ``first`` on one row per term.

    Only terms in ``min_docs`` documents of the language are there.
    """
    parts = counted(docs, None, *kept_prefixes(docs, min_docs)).repartition("lang", "term")
    term = Window.partitionBy("lang", "term")
    return (parts.groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
            .withColumns({"docs": F.sum("docs").over(term), "total": F.sum("n").over(term),
                          "first": F.row_number().over(term.orderBy("source")) == 1})
            .filter(F.col("docs") >= min_docs).drop("docs"))


def scaled_share(count: str, total: str) -> str:
    """SQL for one plus the share of ``count`` in ``total`` terms in billionths, as if each term of the vocabulary had occurred once more."""
    return f"1 + (cast({count} + 1 as decimal(28, 0)) * {SCALE}) div ({total} + vocabulary)"


def pair_values(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums over the terms of the divergence of each source from each other one; terms that a source lacks have its ``p0``."""
    names, p0 = sources.column("source").to_pylist(), sources.column("p0").to_numpy()
    sums = np.zeros((len(names), len(names)), np.int64)
    if terms.num_rows:
        coded = terms.column("term").combine_chunks().dictionary_encode()
        row = coded.indices.to_numpy()
        column = pa.compute.index_in(terms.column("source"), pa.array(names, pa.string())).to_numpy()
        order, p = np.argsort(row, kind="stable"), terms.column("p").to_numpy()
        row, column, p = row[order], column[order], p[order]
        for start in range(0, len(coded.dictionary), CHUNK_TERMS):
            part = slice(*np.searchsorted(row, [start, start + CHUNK_TERMS]))
            shares = np.tile(p0, (min(CHUNK_TERMS, len(coded.dictionary) - start), 1))
            shares[row[part] - start, column[part]] = p[part]
            for i in range(len(names)):
                away = shares[:, i, None] - shares
                sums[i] += (away * away // shares).sum(axis=0)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = sources.column("lang")[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": pa.array([names[i] for i in a], pa.string()),
                     "item": pa.array([names[i] for i in b], pa.string()), "value": sums[a, b]})


def divergence_report(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Per ``lang`` and ``source`` how far it lies from each other source, and the terms that it uses more than its language.

    ``docs`` has lang, source and text; nulls count as ''. Terms are runs of letters and of
    characters outside ASCII, A-Z in lower case, in at least ``min_docs`` documents of a language. With p and q the
    smoothed shares of a term in billionths, its divergence is ``floor((p - q) ** 2 / q)``. Rows of ``part`` 'pair'
    name another source as ``item`` and sum up all terms; those of 'term' name the ``top_terms`` terms with the highest
    divergence from the language. Ties are ranked by item. Sources without terms have pairs too; an empty table has
    no rows. All sources of a language are compared with each other, so a task holds a table of them.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = staged(term_counts(docs, min_docs), "term-counts")
    langs = counts.groupBy("lang").agg(F.count_if("first").alias("vocabulary"), F.sum("n").alias("all_words"))
    uses = counts.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = (docs.select("lang", "source").distinct().join(uses, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["vocabulary", "all_words", "words"]).withColumn("p0", F.expr(f"if(vocabulary = 0, 1, {scaled_share('0', 'words')})"))
              .withColumn("parts", F.floor(F.col("vocabulary") / GROUP_TERMS) + 1))
    groups = staged(groups, "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumns(
        {"p": F.expr(scaled_share("n", "words")), "q": F.expr(scaled_share("total", "all_words")), "item": F.col("term").cast("string")})

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    terms = (shares.filter("p > q").withColumn("value", F.expr("((p - q) * (p - q)) div q")).withColumn("rank", F.row_number().over(order))
             .filter(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns))
    left = shares.select("lang", F.pmod(F.xxhash64("term"), F.col("parts")).alias("part"), "source", "term", "p").groupBy("lang", "part")
    right = groups.select("lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "source", "p0").groupBy("lang", "part")
    sums = left.cogroup(right).applyInArrow(pair_values, "lang string, source string, item string, value long")
    pairs = (sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))
             .withColumn("part", F.lit("pair")).select(*columns))
    return pairs.unionByName(terms)
