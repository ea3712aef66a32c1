"""Corpus operators against brute force on small hand-made rows, odd ones included."""

import re
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playerlake.llm import exact_dedup, packing, preference, quality, similarity, substrings, token_counts, token_store
from playerlake.llm.bpe import FragmentCodec, encode_texts, tokenizer_file
from playerlake.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, source string, n_words string, ids string, shard string, quality string"


def made_up_texts():
    """Invented texts: distinct ones, copies, near copies, a shared passage, repeats, junk and odd cases."""
    rng = np.random.default_rng(3)
    words = np.array([f"w{i}" for i in range(400)])
    texts = [" ".join(rng.choice(words, n)) for n in (30, 60, 90, 200, 3000)]
    passage = " ".join(rng.choice(words, 40))
    base = list(rng.choice(words, 300))
    texts += [f"{a}\n{passage}\t{b}" for a, b in zip(texts[:3], texts[1:4])]
    texts += [" ".join(base), " ".join(base[:-2] + ["x", "y"]), " ".join(["z", *base[3:]]), " ".join(base).upper()]
    texts += [texts[0], texts[0].title(), texts[0], None, "", "  \n ", "one", "One", "two words", f"{passage} {passage}", "same " * 50]
    texts += ["É déjà vu — naïve ß", "line one\nline one\n\nline one", "a  b   c ", "<|endoftext|> don't ''s"]
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    rows = [(i, t, "ab"[i % 2] if i % 5 else None) for i, t in enumerate(texts)]
    return rows + [(None, "no id here", "a"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame([(*r, "x", None, "y", "z") for r in rows], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec(request):
    return FragmentCodec(tokenizer_file(request.param))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aAé'sS \n\t.,!<|>1　́ "), st.characters(exclude_categories=["Cs"])), max_size=40), max_size=5))
def test_codec_equals_the_library(codec, texts):
    expected = [e.ids for e in codec.tokenizer.encode_batch(texts, add_special_tokens=False)]
    found = codec.encode([t.encode() for t in texts])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == expected
    assert [codec.decode(f) for f in found] == [codec.tokenizer.decode(e, skip_special_tokens=False) for e in expected]


@pytest.fixture(scope="module")
def word_file():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(word_file):
    tokenizer = Tokenizer.from_file(word_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_use_the_cache(spark, docs, rows, empty, word_file, library, tmp_path):
    cache = str(tmp_path / "counts")
    expected = Counter((i, len((t or "").encode()), len(library(t))) for i, t, _ in rows)
    for _ in range(2):
        found = token_counts.with_token_counts(docs, word_file, cache)
        assert Counter(map(tuple, found.collect())) == expected
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, _ in rows})
    assert token_counts.with_token_counts(empty, word_file, str(tmp_path / "new")).count() == 0


def test_packing_places_every_token_once(docs, rows, empty, word_file, library):
    pieces = packing.pack(docs, word_file, end_id=2, capacity=64, window_sequences=4).toPandas().sort_values(["sequence_id", "offset"])
    assert pieces.length.sum() == sum(len(library(t)) + 1 for _, t, _ in rows)
    ends = pieces.offset + pieces.length
    same = pieces.sequence_id.shift(-1) == pieces.sequence_id
    assert (pieces.offset.shift(-1)[same] == ends[same]).all() and (ends[~same][:-1] == 64).all()
    for key, own in pieces.dropna(subset="doc_id").groupby("doc_id"):
        own = own.sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == library(dict((r[0], r[1]) for r in rows)[key]) + [2]
    assert packing.pack(empty, word_file, end_id=2).count() == 0


def test_packing_follows_given_shares(spark, word_file):
    rows = [(i, "word " * 99, "ab"[i % 4 == 0]) for i in range(400)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), word_file, end_id=2,
                          capacity=100, window_sequences=10, shares={"a": 0.5, "b": 0.5}).toPandas()
    first = pieces[pieces.sequence_id < 100]
    share = first[first.doc_id % 4 == 0].length.sum() / first.length.sum()
    assert abs(share - 0.5) < 0.02


def test_packing_keeps_sources_of_few_tokens(spark, word_file, library):
    """Sources that earn less than a token per window lose none, and wait for their turn."""
    rows = [(0, None, "null"), (1, "a few words", "few"), (2, None, "few")] + [(i, "word " * 999, "many") for i in range(3, 403)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), word_file, end_id=2).toPandas()
    assert pieces.length.sum() == sum(len(library(t)) + 1 for _, t, _ in rows) > 3 * 131072
    for key, text, _ in rows[:3]:
        own = pieces[pieces.doc_id == key].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == library(text) + [2]
    assert pieces[pieces.doc_id == 0].sequence_id.min() >= 64


def test_token_store_reads_back_by_key(spark, docs, rows, empty, library, word_file, tmp_path):
    path = str(tmp_path / "store")
    manifest = token_store.write_store(docs, path, word_file, end_id=2, shard_text_bytes=4000)
    found = token_store.stored_documents(spark, path, manifest).collect()
    start, expected = 0, Counter()
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(library(text) + [2], "<u4")
        expected[key, len(ids), zlib.crc32(ids.tobytes())] += 1
        if key is not None:
            assert any(r.doc_id == key and r.start == start for r in found)
        start += len(ids)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected and manifest.count() > 1
    known = {}
    for key, text, _ in rows:
        known.setdefault(key, []).append(library(text) + [2])
    for key in (0, 7, len(known) - 2):
        assert [ids.tolist() for ids in token_store.read_document(path, manifest, key)] == known[key]
    assert token_store.read_document(path, manifest, -5) == token_store.read_document(path, manifest, 1 << 40) == []
    twice = token_store.write_store(docs.filter("doc_id < 4").unionByName(docs.filter("doc_id = 3")), str(tmp_path / "twice"), word_file, end_id=2)
    assert [ids.tolist() for ids in token_store.read_document(str(tmp_path / "twice"), twice, 3)] == known[3] * 2
    nothing = token_store.write_store(empty, str(tmp_path / "none"), word_file)
    assert token_store.stored_documents(spark, str(tmp_path / "none"), nothing).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(-1 << 62, 1 << 62, 5000)
    index = token_store.PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(5000))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: F.substring(exact_dedup.sha256(t), 1, 0)])
def test_exact_copies(docs, rows, empty, digest):
    """The second digest is the same for all texts, so whole texts must tell them apart."""
    groups = {}
    for key, text, _ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(key)
    expected = Counter((k, max((x for x in own if x is not None), default=None), len(own)) for own in groups.values() for k in own)
    found = exact_dedup.mark_copies(docs, digest=digest)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found.collect()) == expected
    assert found.filter("kept").count() == len(groups) == exact_dedup.drop_copies(docs).count()
    assert exact_dedup.mark_copies(empty).count() == 0


def test_quality_features_and_votes(spark, docs, rows, empty):
    def repeats(words):
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        return len({i + k for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for k in range(8)})
    found = {r.doc_id: r for r in quality.with_quality(docs).collect()}
    for key, text, _ in rows[:-2]:
        words = WORD.findall(text or "")
        assert (found[key].n_words, found[key].n_repeat_words) == (len(words), repeats(words))
        assert found[key].base_failed == (len(words) < 20 or 100 * repeats(words) > 30 * len(words))
        assert not (found[key].base_failed and found[key].kept)
    assert quality.with_quality(empty).count() == 0


def test_votes_find_junk_without_labels():
    """Invented votes of four rules: two mark junk together, one errs at random, one approves."""
    rng = np.random.default_rng(5)
    bad = rng.random(20000) < 0.1
    votes = np.stack([-(bad & (rng.random(20000) < 0.9)).astype(int), -(bad & (rng.random(20000) < 0.8)).astype(int),
                      -(rng.random(20000) < 0.02).astype(int), (~bad & (rng.random(20000) < 0.9)).astype(int)], axis=1)
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = quality.posterior(patterns, *quality.estimate(patterns, counts.astype(float)))[back.ravel()] >= 0.5
    assert (good == ~bad).mean() > 0.98


def test_repeated_passages(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(substrings, "group_count", lambda df, column: 5)
    seen, expected = set(), Counter()
    for key, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    found = substrings.remove_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text))) for r in found) == expected
    assert substrings.remove_repeats(empty).count() == 0
    with pytest.raises(ValueError):
        substrings.remove_repeats(docs, length=5)


def test_repeated_passages_shuffle_the_texts_once(spark, tmp_path):
    spark.range(200).selectExpr("id AS doc_id", "repeat(concat('word', id % 7, ' '), 30) AS text").write.parquet(str(tmp_path / "docs"))
    cut = substrings.remove_repeats(spark.read.parquet(str(tmp_path / "docs")))
    assert sum(r.n_removed == 30 for r in cut.collect()) == 193
    plan = cut._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") >= 2


@pytest.mark.parametrize("block_bytes", [1 << 24, 3000])
def test_near_copies(docs, rows, empty, monkeypatch, block_bytes):
    """Small blocks split the clusters, which must not change the result."""
    monkeypatch.setattr(similarity, "GROUP_BYTES", block_bytes)
    known = [(k, WORD.findall((t or "").translate(LOWER))) for k, t, _ in rows if k is not None]
    sets = {k: {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for k, w in known}
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = similarity.similar_documents(docs, percent=90, words=3).dropna(subset="doc_id").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(sets[k]), label[k]) for k in sets}
    assert similarity.similar_documents(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 100L, 90L"))
    found = {r.node: r.label for r in components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 90: 90, 100: 90}


def test_a_long_text_leaves_no_memory_in_the_worker():
    tracemalloc.start()
    try:
        substrings.Words([b"word " * 200_000]).windows(20)
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()


def test_preference_examples(spark, word_file, library):
    """Invented chat turns."""
    ask, good, bad = ("user", "How are you?"), ("assistant", "Fine."), ("assistant", "No idea.")
    pairs = [(1, [ask, good], [ask, bad]), (2, [ask, good], [ask, good]), (3, None, [(None, None)]), (4, [ask], [ask, bad])]
    turns = "array<struct<role string, text string>>"
    df = spark.createDataFrame(pairs, f"conv_id long, chosen {turns}, rejected {turns}")
    found = {r.conv_id: r for r in preference.preference_examples(df, word_file, end_id=7).collect()}
    ids = lambda data: np.frombuffer(data, "<u4").tolist()
    assert ids(found[1].prompt_ids) == library("user:") + library(ask[1]) + [7]
    assert ids(found[1].chosen_ids) == library("assistant:") + library("Fine.") + [7]
    assert list(found[1].rejected_mask) == [0] * 2 + [1] * (len(library("No idea.")) + 1)
    assert found[2].prompt_turns == 2 and found[2].chosen_ids == b"" == found[2].rejected_ids
    assert found[3].prompt_turns == 0 and ids(found[3].rejected_ids) == library("unknown:") + [7]
    assert found[4].chosen_ids == b"" and sum(found[4].rejected_mask) > 0


def test_encoding_an_empty_table(empty, word_file):
    assert encode_texts(empty, word_file, decode=True).count() == 0


def test_a_common_passage_ties_no_strangers():
    """Sets that share a third of their members have no candidates; near copies among them still meet."""
    random = np.random.default_rng(5)
    common = random.integers(1, (1 << 64) - 1, 100, np.uint64)
    sets = [np.unique(np.concatenate([common, random.integers(1, (1 << 64) - 1, 200, np.uint64)])) for _ in range(60)]
    sets.append(np.unique(np.append(sets[7][5:], random.integers(1, (1 << 64) - 1, 5, np.uint64))))
    signs, needs = zip(*[similarity.signatures(s, 80) for s in sets])
    ids = np.repeat(np.arange(61), [len(s) for s in signs])
    found, firsts, marks = similarity.shared_signs(np.concatenate(signs).view(np.int64), ids)
    required = np.repeat(np.arange(61), [len(n) for n in needs])
    pairs = similarity.rarest_ties(np.concatenate([required, found]), np.concatenate([required, firsts]),
                                   np.concatenate([-np.concatenate(needs), marks]))
    assert (60, 7) in set(zip(*pairs.tolist()))
    assert len(set(pairs[0].tolist()) - {7, 60}) < 6


@pytest.mark.parametrize("short_first", [True, False])
def test_short_sets_with_empty_ranges_still_meet(short_first):
    """Nine members in one range and the same nine with a tenth in another range: 90 percent in common."""
    short = np.arange(1, 10, dtype=np.uint64)
    sets = [short, np.append(short, np.uint64(1 << 63))][::1 if short_first else -1]
    signs, needs = zip(*[similarity.signatures(s, 90) for s in sets])
    found, firsts, marks = similarity.shared_signs(np.concatenate(signs).view(np.int64), np.repeat([0, 1], [len(s) for s in signs]))
    required = np.repeat([0, 1], [len(n) for n in needs])
    pairs = similarity.rarest_ties(np.concatenate([required, found]), np.concatenate([required, firsts]),
                                   np.concatenate([-np.concatenate(needs), marks]))
    assert (1, 0) in set(zip(*pairs.tolist()))
