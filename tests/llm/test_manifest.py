"""Merkle manifests against a tree built level by level in plain Python."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from homeledger.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The root, and for each node the digests beside it on every level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for lo in range(0, len(nodes), 3):
            run = nodes[lo : lo + 3]
            for k in range(len(run)):
                for m in members[lo + k]:
                    proofs[m].append(("".join(run[:k]), "".join(run[k + 1 :])))
        nodes, members = [joined(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [sum(members[i : i + 3], []) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    trees = defaultdict(list)
    for row in rows:
        leaf = joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])
        trees[row[1]].append((row[0] is not None, row[0] or 0, leaf, row[0]))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: climb([x[2] for x in sorted(trees[s], key=lambda x: x[:3])]) for s in names}
    root, above = climb([own[s][0] for s in names])
    return Counter(
        (doc, leaf, own[s][0], root, tuple(proof + up))
        for s, up in zip(names, above) for (_, _, leaf, doc), proof in zip(sorted(trees[s], key=lambda x: x[:3]), own[s][1])
    )


@pytest.mark.parametrize("digits", [2, 6])
def test_equals_a_plain_tree(spark, monkeypatch, digits):
    """Rows made up for the test: a large tree, small ones, nulls, repeats and accents; small blocks give more levels."""
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", 3**digits)
    rows = [(i, "large", f"text {i}\n") for i in range(1000)] + [(i, f"s{i % 13}", "x") for i in range(40)]
    rows += [(1, None, None), (None, "", ""), (None, "é", "é"), (7, "large", "again"), (7, "large", "again"), (5, "~", "-")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, tree int").repartition(5)
    sealed = manifest.seal(docs, FIELDS, tree_col="source", id_col="doc_id", keep=["text", "tree"])
    got = sealed.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got) == expected(rows)
    assert all(r.folded == r.root and r.tree == 1 for r in got)
    changed = sealed.select("root", manifest.fold(manifest.row_digest(F.col("doc_id"), F.lit("other")), F.col("proof")).alias("folded"))
    assert changed.where("root = folded").count() == 0


def test_one_row_and_none(spark):
    docs = spark.createDataFrame([(1, "a", "t")], "doc_id long, source string, text string")
    row = manifest.seal(docs, FIELDS, tree_col="source", id_col="doc_id").first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert manifest.seal(docs.limit(0), FIELDS, tree_col="source", id_col="doc_id").count() == 0
