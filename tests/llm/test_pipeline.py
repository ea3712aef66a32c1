"""The corpus pipeline keeps the documents' columns and ends in packed sequences."""

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf001).write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0.7 * counts[0] < counts[-1] < counts[0]
    assert docs.select("doc_id").distinct().count() == docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_near_copies_go_by_row_not_by_id(spark, tmp_path):
    """Made-up texts whose ids repeat or are missing."""
    first, second, third = (" ".join(f"{c}{i}" for i in range(100)) for c in "abc")
    rows = [(1, first), (2, first + " end"), (2, second), (3, third), (3, third + " end"), (None, third + " stop"), (None, "no id")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.keep_unlike(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[3], rows[6]], key=str)


def test_columns_of_any_name_come_through(spark, tmp_path):
    """Made-up texts; names that the stages use for their own columns keep their values."""
    names = ["quality", "n_words", "n_removed", "ids", "_row", "_text", "_key", "_file", "_place", "_votes", "_group", "kept", "_body"]
    rows = [(i, " ".join(f"w{i}x{k}" + "." * (k % 9 == 8) for k in range(80)), *(f"{n}{i}" for n in names)) for i in range(20)]
    schema = ", ".join(f"{n} string" for n in names)
    spark.createDataFrame(rows, f"doc_id long, text string, {schema}").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, "").write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        assert sorted(map(tuple, docs.collect())) == rows, name


def test_stages_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs.write.parquet(str(tmp_path / str(i)))
        docs = stage(spark, spark.read.parquet(str(tmp_path / str(i))), "")
        assert docs.count() == 0
