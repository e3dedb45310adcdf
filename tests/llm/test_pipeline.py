"""The document pipeline on stored documents and rows made up for the test."""

import corpus_pipeline as pipeline


def test_stages_keep_their_promises(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    line = " ".join(f"p{i}" for i in range(55))
    clean = " ".join(f"c{i}" for i in range(80))
    made = [(10_001, clean + "\n" + line), (10_002, line + "\nshort end"), (10_003, clean + "\nother ending"), (10_004, "intro " + item + " end"),
            (10_005, None), (10_006, ""), (10_007, "unique words only here"), (10_007, "unique words only here"), (None, clean)]
    rows = [(i, t, None, None, None) for i, t in made]
    docs = docs.unionByName(spark.createDataFrame(rows, docs.schema))
    seen = {}
    for name, stage in pipeline.STAGES[:-1]:
        out = pipeline.stored(stage(spark, docs, sf001), "test")
        assert out.columns == docs.columns
        docs, seen[name] = out, [(r.doc_id, r.text) for r in out.collect() if r.doc_id is None or r.doc_id > 10_000]
    assert (10_002, "short end") in seen["line dedup"] and (10_001, clean + "\n" + line) in seen["line dedup"]
    last = sorted(((i or 0), t) for i, t in seen["benchmark decontamination"])
    assert [i for i, _ in last] == [0, 10_001, 10_002, 10_003, 10_005, 10_006, 10_007]
    assert pipeline.STAGES[-1][1](spark, docs, sf001).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_rows_with_one_id_are_judged_by_their_own_text(spark, sf001):
    """Made-up texts: one row of an id is a near copy or holds a benchmark item, the other is clean."""
    schema = spark.read.parquet(f"{sf001}/documents.parquet").schema
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    copied, clean, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, copied), (2, copied + " end"), (2, clean), (3, other), (3, "intro " + item)]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], schema)
    left = lambda stage: sorted((r.doc_id, r.text) for r in stage(spark, docs, sf001).collect())
    assert left(pipeline.drop_near_copies) == sorted(r for r in rows if r != rows[1])
    assert left(pipeline.drop_benchmark_leaks) == sorted(rows[:4])


def test_a_column_named_like_the_row_key_is_kept(spark, sf001):
    """Made-up rows with a column of their own called row_key."""
    schema = spark.read.parquet(f"{sf001}/documents.parquet").schema
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, None, None, None), (2, text + " end", None, None, None), (3, "other", None, None, None)], schema)
    docs = docs.selectExpr("*", "doc_id * 10 as row_key")
    for stage in (pipeline.drop_near_copies, pipeline.drop_benchmark_leaks):
        docs = pipeline.stored(stage(spark, docs, sf001), "test")
    assert sorted((r.doc_id, r.row_key) for r in docs.collect()) == [(1, 10), (3, 30)]


def test_texts_are_not_shuffled_to_leave_out_a_few_copies(spark, sf001, capsys):
    """Made-up documents, too many for a broadcast of their keys; only one is a near copy and one a repeated row."""
    schema = spark.read.parquet(f"{sf001}/documents.parquet").schema
    texts = [" ".join(f"d{i}w{k}" for k in range(12)) for i in range(3000)]
    rows = [*enumerate(texts), (3000, texts[5].upper()), (7, texts[7])]
    docs = pipeline.stored(spark.createDataFrame([(i, t, None, None, None) for i, t in rows], schema), "test")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16KB")
    try:
        out = pipeline.drop_near_copies(spark, docs, sf001)
        out.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted((r.doc_id, r.text) for r in out.collect()) == list(enumerate(texts))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
