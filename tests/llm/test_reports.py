"""Top scores, conversation tries and source divergence against brute force on small made-up rows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playerlake.llm import prefix_trie, source_divergence, top_scores

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def vectors(seed, n=300, size=8):
    """Vectors of few distinct values, so that many scores tie, and odd ones."""
    rng = np.random.default_rng(seed)
    rows = [(int(i), (rng.integers(-3, 4, size) / 8).tolist(), "x") for i in rng.permutation(n)]
    common = rows[0][1]
    rows += [(i, common, None) for i in range(n, n + 60)] + [(20, common, "again"), (20, common, "again"), (None, common, "no id")]
    return rows + [(40, None, "none"), (60, [1.0, None], "gap"), (80, [float("nan")], "nan"), (100, [float("inf")] * size, "inf"), (120, [0.5], "short"), (140, [], "")]


@pytest.mark.parametrize("bits, factor", [(10, 1), (3, 1), (10, 5000.0), (10, 1e7)])
def test_top_scores(spark, monkeypatch, bits, factor):
    """Few bins take many refinements; large components need wider numbers."""
    monkeypatch.setattr(top_scores, "BIN_BITS", bits)
    rows = [(i, v and [x and x * factor for x in v], r) for i, v, r in vectors(bits)]
    whole = [(i, [int(np.floor(64 * x)) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    expected = Counter()
    for at, (query, own) in enumerate(whole):
        if query is not None and query % 20 == 0:
            scores = [(-sum(a * b for a, b in zip(own, v)), i is None, i or 0, i) for k, (i, v) in enumerate(whole) if k != at]
            expected.update((query, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores, key=lambda r: r[:3])[:7], 1))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string").repartition(3)
    found = top_scores.top_scores(df, F.col("vec_id") % 20 == 0, k=7)
    assert Counter(map(tuple, found.collect())) == expected
    assert top_scores.top_scores(df.limit(0), F.lit(True)).count() == 0


def test_top_scores_with_fewer_rows_than_asked(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_scores.top_scores(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 8192)]
    assert top_scores.top_scores(df.filter("vec_id = 0"), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="exceeds 32 bits"):
        top_scores.top_scores(spark.createDataFrame([(0, [1e30])], "vec_id long, embedding array<float>"), F.lit(True)).count()


def brute_trie(conversations):
    """All nodes of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    leaves, saved, children = Counter(), Counter(), Counter(node[:-1] for node in members if node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
               hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_prefix_trie(spark, monkeypatch, partitions):
    """Invented chat turns: copies, conversations that open others, a common first turn, and one without turns."""
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 7)
    rng = np.random.default_rng(partitions)
    turns = [("user", "hi"), ("user", "é" * 3), ("", ""), (None, "ok"), ("user", "x" * 2000), ("us", "er")]
    said = {int(c): [turns[i] for i in rng.integers(0, 6, rng.integers(1, 7))] for c in range(-5, 200)}
    said |= {c: said[0] for c in range(200, 260)} | {c: [turns[0]] * (c - 259) for c in range(260, 280)} | {1000: [turns[1]] * 300, 1001: [turns[1]] * 300 + [turns[0]]}
    rows = [(c, t or None, role, text or None, "x") for c, own in said.items() for t, (role, text) in enumerate(own)] + [(None, 1, "user", "lost", "y")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(5)
    others = spark.createDataFrame([(2000,), (3,)], "conv_id long")
    expected = Counter(brute_trie({c: [(r or "", t) for r, t in own] for c, own in said.items()} | {2000: []}))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie.prefix_trie(prefix_trie.distinct_paths(prefix_trie.conversation_paths(df, others)))
        assert Counter(map(tuple, found.collect())) == expected
        assert prefix_trie.prefix_trie(prefix_trie.distinct_paths(prefix_trie.conversation_paths(df.limit(0)))).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def brute_divergence(rows, min_docs, top):
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(UPPER) for t in TERM.findall(text or "")]
        docs[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
    for lang, found in docs.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        groups = {s: c for (g, s), c in uses.items() if g == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}
        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for source in groups:
            pairs = [(-sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in groups if o != source]
            terms = [(-((p[source][t] - q[t]) ** 2 // q[t]), t) for t in kept if groups[source][t] and p[source][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda r: (r[0], r[1].encode()))[:limit]
                yield from ((lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1))


@pytest.mark.parametrize("held, bits", [(1 << 20, 27), (50, 8)])
def test_divergence_report(spark, monkeypatch, held, bits):
    """Small memory and a crowded table of prefixes must not change the result."""
    for name, value in {"HELD_TERMS": held, "TABLE_BITS": bits, "GROUP_TERMS": held, "CHUNK_TERMS": 16}.items():
        monkeypatch.setattr(source_divergence, name, value)
    rng = np.random.default_rng(held)
    words = ["Wort", "WORT", "straße", "Straßenbahnen", "Straßenbahnhof", "naïve", "a1b", "don't", "x" * 5000, "日本語の長い単語です", "ÄPFEL", "äpfel", *(f"term{chr(97 + i)}" for i in range(26))]
    rows = [(["de", "en", None][i % 3], [f"s{i % 5}", None][i % 7 == 0], " ".join(rng.choice(words, rng.integers(0, 30)))) for i in range(200)]
    rows += [("fr", "only", "un deux trois"), ("fr", "empty", None), ("it", "one", "ciao ciao " * 3)] + [("es", "a", "hola\0hola"), ("es", "b", "HOLA"), ("es", "a", "hola mundo")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, term int").repartition(3)
    found = source_divergence.divergence_report(df, top_terms=9)
    assert Counter(map(tuple, found.collect())) == Counter(brute_divergence(rows, 3, 9))
    assert source_divergence.divergence_report(df.limit(0)).count() == 0


def test_terms_are_counted_once_per_text_and_group():
    """Equal terms of many texts leave one row per group, however the texts are spread over batches."""
    texts = ["Tee tee  Kaffee ", None, "kaffee", " Tee-Kaffeetasse", ""]
    batch = pa.record_batch({"lang": pa.array(["de"] * 5), "source": pa.array(["web"] * 5), "text": pa.array(texts)})
    [(rows, terms, text)] = source_divergence.gathered([batch, batch], 1000)
    assert rows.num_rows == 10
    for length, expected in [(None, {(0, b"tee"): (2, 4), (0, b"kaffee"): (2, 2), (1, b"kaffee"): (2, 2), (1, b"tee"): (2, 2), (1, b"kaffeetasse"): (2, 2)}),
                             (6, {(0, b"tee"): (2, 4), (0, b"kaffee"): (2, 2), (1, b"kaffee"): (4, 4), (1, b"tee"): (2, 2)})]:
        names, *counts = source_divergence.uses_by_group(terms, text, np.array([0, 0, 1, 1, 1] * 2), length)
        assert {(g, names[int(t)].as_py()): (docs, n) for g, t, docs, n in np.stack(counts, axis=1).tolist()} == expected
