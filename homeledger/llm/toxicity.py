"""Toxicity scores from the nearest labelled examples, with those examples as evidence.

Terms that occur far more often in toxic examples than in others span the
vector space.  Each document is compared with the examples by exact TF-IDF
cosine in that space; a block-max inverted index skips the examples that cannot
be among the nearest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import slices, text_bytes, word_hashes
from .storage import stored

#: Labelled documents that serve as examples at most, chosen by a hash of their id.
MAX_EXAMPLES = 40_000
#: Terms of the vector space at most, the most telling first.
MAX_TERMS = 8_192
NEIGHBOURS = 15
BLOCK = 64

_TRIM = b".,;:!?\"'()[]{}*#%$&<>-_|/\\~`"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text column's words, with punctuation read as white space."""
    data, offsets = text_bytes(texts)
    blank = np.arange(256, dtype=np.uint8)
    blank[list(_TRIM)] = 32
    return word_hashes(blank[data], offsets)


class BlockMaxIndex:
    """Postings of unit vectors by term, with each term's largest weight in every block of vectors."""

    def __init__(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int, terms: int) -> None:
        order = np.lexsort((row, term))
        self.row, self.weight = row[order], weight[order]
        self.start = np.searchsorted(term[order], np.arange(terms + 1))
        self.blocks = -(-rows // BLOCK)
        self.bounds, self.tops = [], []
        for t in range(terms):
            own = slice(self.start[t], self.start[t + 1])
            block = self.row[own] // BLOCK
            first = np.flatnonzero(np.diff(block, prepend=-1))
            self.bounds.append((block[first], np.append(first, len(block)) + self.start[t]))
            self.tops.append(np.maximum.reduceat(self.weight[own], first) if len(first) else np.zeros(0))

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows with the largest dot product above 0, ties by row number, and those products."""
        bound = np.zeros(self.blocks)
        for t, w in zip(terms, weights):
            bound[self.bounds[t][0]] += w * self.tops[t]
        rows, found, least = np.zeros(0, dtype=np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or bound[block] < least - 1e-12:
                break
            score = np.zeros(BLOCK)
            for t, w in zip(terms, weights):
                blocks, ends = self.bounds[t]
                at = np.searchsorted(blocks, block)
                if at < len(blocks) and blocks[at] == block:
                    own = slice(ends[at], ends[at + 1])
                    score[self.row[own] - block * BLOCK] += w * self.weight[own]
            hit = np.flatnonzero(score > 0)
            rows, found = np.concatenate((rows, hit + block * BLOCK)), np.concatenate((found, score[hit]))
            best = np.lexsort((rows, -np.round(found, 12)))[:k]
            rows, found = rows[best], found[best]
            least = found[-1] if len(found) == k else 0.0
        return rows, found


class Examples:
    """The labelled examples' vectors and what is known without a neighbour."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, vectors: list[tuple], silent: tuple[int, int]) -> None:
        order = np.argsort(terms)
        self.terms, self.idf = terms[order], idf[order]
        self.ids, self.toxic = [v[0] for v in vectors], np.array([v[1] for v in vectors], dtype=float)
        parts = [self.vector(np.array(v[2], dtype=np.int64).view(np.uint64), np.array(v[3], dtype=float)) for v in vectors]
        row = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
        join = lambda i, kind: np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, dtype=kind)
        self.index = BlockMaxIndex(row, join(0, np.int64), join(1, float), len(parts), len(terms))
        self.base = (silent[1] + 0.5) / (silent[0] + 1.0) if silent[0] else 0.5 / (len(vectors) + 1.0)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.terms, terms)
        weight = (1 + np.log(counts)) * self.idf[at]
        return at, weight / max(math.sqrt(float(weight @ weight)), 1e-300)

    def score(self, words: np.ndarray) -> tuple[float, list[dict]]:
        """Votes of the nearest examples, weighted by cosine, against a small vote for the base rate."""
        if not len(self.terms):
            return self.base, []
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known, counts = np.unique(words[self.terms[at] == words], return_counts=True)
        if not len(known):
            return self.base, []
        rows, near = self.index.nearest(*self.vector(known, counts.astype(float)), NEIGHBOURS)
        score = (float(near @ self.toxic[rows]) + 0.25 * self.base) / (float(near.sum()) + 0.25)
        return score, [{"example": self.ids[r], "similarity": float(s), "toxic": int(self.toxic[r])} for r, s in zip(rows[:3], near)]


def learn_examples(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, max_terms: int = MAX_TERMS) -> Examples:
    """Choose the terms and build the index from labelled documents (doc, text) and labels (doc, label).

    A term counts if it is at least three times as frequent in toxic examples
    and if chance alone would not give one such term in the whole vocabulary.
    """
    known = labels.where("doc is not null and label is not null")
    chosen = known.orderBy(F.xxhash64("doc"), "doc").limit(max_examples)
    examples = documents.join(F.broadcast(chosen), "doc")  # at most max_examples short rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, first = _terms(batch.column("text"))
            own = [np.unique(words[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
            ends = pa.array(np.concatenate(([0], np.cumsum([len(t) for t, _ in own]))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("label").cast(pa.int32()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate([t for t, _ in own]).view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate([c for _, c in own]).astype(np.int32)))],
                ["doc", "label", "terms", "counts"],
            )

    doc_type = documents.schema["doc"].dataType.simpleString()
    counted = stored(examples.mapInArrow(count, f"doc {doc_type}, label int, terms array<long>, counts array<int>"), "examples")
    total, toxic = counted.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share, clean = toxic / max(total, 1), max(total - toxic, 1)
    by_term = counted.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n"), F.sum("label").alias("t"))
    by_term = stored(by_term, "term-counts")
    limit = 2 * math.log(max(by_term.count(), 2))
    part = lambda k, of: F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / (F.col("n") * of))).otherwise(0.0)
    telling = (
        by_term.withColumn("c", F.col("n") - F.col("t"))
        .withColumn("gain", 2 * (part("t", max(share, 1e-9)) + part("c", max(1 - share, 1e-9))))
        .where((F.col("gain") > limit) & (F.col("t") * clean >= 3 * F.col("c") * max(toxic, 1)))
        .orderBy(F.desc("gain"), "term").limit(max_terms).select("term", "n").collect()
    )
    terms = np.array([r.term for r in telling], dtype=np.int64)
    wanted = F.broadcast(counted.sparkSession.createDataFrame([(int(t),) for t in terms], "term long"))  # at most max_terms rows
    kept = (
        counted.select("doc", "label", F.explode(F.arrays_zip("terms", "counts")).alias("x"))
        .select("doc", "label", F.col("x.terms").alias("term"), F.col("x.counts").alias("n"))
        .join(wanted, "term").groupBy("doc", "label").agg(F.collect_list(F.struct("term", "n")).alias("x")).collect()
    )
    vectors = sorted(((r.doc, r.label, [x.term for x in r.x], [x.n for x in r.x]) for r in kept), key=lambda v: (v[2][:1], v[0]))
    idf = np.log((total + 1) / np.array([r.n for r in telling], dtype=float)) + 1
    return Examples(terms.view(np.uint64), idf, vectors, (total - len(vectors), toxic - sum(v[1] for v in vectors)))


def score_toxicity(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.7
) -> DataFrame:
    """Score every document; ``labels`` holds the id and the 0/1 column ``label`` to learn from.

    All columns of ``documents`` are returned, then ``score`` (0 to 1, higher
    for more likely toxic), ``predicted`` (1 from ``threshold`` on) and
    ``evidence``, the nearest examples with their cosine and label.  These
    three replace columns of the same names.

    Only the text decides a score.  A text without any telling term, such as a
    null or empty one, gets the share of toxic examples among those without
    one.  Rows with null or repeated ids are scored like any other; labels with
    a null count for nothing.
    """
    docs = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    model = documents.sparkSession.sparkContext.broadcast(
        learn_examples(docs, labels.select(F.col(id_col).alias("doc"), F.col("label")))
    )
    added = ["score", "predicted", "evidence"]
    columns = [c for c in documents.columns if c not in added]
    doc_type = documents.schema[id_col].dataType.simpleString()
    evidence = f"array<struct<example:{doc_type},similarity:double,toxic:int>>"
    whole = documents.select(*columns)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in whole.schema] + ["score double", f"evidence {evidence}"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            words, first = _terms(batch.column(text_col))
            found = [model.value.score(words[a:b]) for a, b in zip(first[:-1], first[1:])]
            kind = pa.list_(pa.struct([("example", batch.column(id_col).type), ("similarity", pa.float64()), ("toxic", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in found]), pa.array([e for _, e in found], kind)], [*columns, "score", "evidence"]
            )

    scored = whole.mapInArrow(score, schema)
    return scored.select(*columns, "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
