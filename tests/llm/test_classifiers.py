"""Quality and toxicity scores: held-out accuracy, exact neighbours and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from homeledger.llm.boosting import fit_trees
from homeledger.llm.quality import score_quality
from homeledger.llm.toxicity import BlockMaxIndex, score_toxicity


def _split(spark, folder, column):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(column).alias("label"))
    return docs, labels.where("doc_id % 4 <> 0"), labels.where("doc_id % 4 = 0")


def test_quality_on_held_out_documents(spark, sf001):
    docs, known, held = _split(spark, sf001, "quality")
    rows = score_quality(docs, known).join(held, "doc_id").collect()
    assert sum(r.predicted == r.label for r in rows) > 0.93 * len(rows)


def test_toxicity_on_held_out_documents(spark, sf001):
    docs, known, held = _split(spark, sf001, "toxic")
    rows = score_toxicity(docs, known).join(held, "doc_id").collect()
    assert sum(r.predicted == r.label for r in rows) > 0.93 * len(rows)
    assert any(r.predicted and r.evidence[0].toxic == 1 for r in rows)


def test_index_finds_the_exact_nearest():
    rng = np.random.default_rng(1)
    dense = rng.random((700, 30)) * (rng.random((700, 30)) < 0.15)
    dense[5:40] = dense[4]
    row, term = np.nonzero(dense)
    index = BlockMaxIndex(row, term, dense[row, term], 700, 30)
    for query in rng.random((60, 30)) * (rng.random((60, 30)) < 0.2):
        terms = np.flatnonzero(query)
        rows, scores = index.nearest(terms, query[terms], 10)
        every = np.round(dense @ query, 12)
        best = [i for i in np.lexsort((np.arange(700), -every))[:10] if every[i] > 0]
        assert list(rows) == best
        assert np.allclose(scores, every[best])


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(2).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    trees = fit_trees(rows[:3000], labels[:3000])
    assert ((trees.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_odd_rows(spark):
    """Made-up rows: nulls, empty texts, repeated ids, a long text, columns that clash."""
    rows = [(1, "scum " * 30, 9), (1, "scum " * 30, 9), (None, "fine words here", 9), (2, None, 9), (3, "", 9), (4, "a " * 200_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, label int")
    for score in (score_quality, score_toxicity):
        out = score(docs, labels).collect()
        assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
        assert score(docs, labels.limit(0)).count() == len(rows)
        assert score(docs.limit(0), labels).count() == 0
