"""A text-quality classifier: boosted trees over statistics of each whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import Trees, fit_trees
from .hashing import shingle_hashes, slices, text_bytes, word_hashes, word_spans
from .storage import stored

#: Labelled documents that the trees are fitted on at most, chosen by a hash of their id.
MAX_EXAMPLES = 20_000

_CLASSES = [range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:", b"!?", b"#$%&*+=<>@^_~\\/", b"|", b"()[]{}\"'`-", range(194, 245)]
_BYTE_CLASS = np.array([[byte in group for group in _CLASSES] for byte in range(256)], dtype=np.float64)
N_STATISTICS = len(_CLASSES) + 12


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``N_STATISTICS`` numbers per text: character classes, word and line lengths, repetition."""
    texts = len(offsets) - 1
    hist = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])]) if texts else np.zeros((0, 256))
    size = np.maximum(np.diff(offsets), 1)[:, None]
    starts, ends, first = word_spans(data, offsets)
    words, _ = word_hashes(data, offsets)
    triples, _ = shingle_hashes(words, first, 3)
    count = np.diff(first)
    runs = np.where(count >= 3, count - 2, np.minimum(count, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    length = np.concatenate(([0], np.cumsum(ends - starts)))
    squares = np.concatenate(([0], np.cumsum((ends - starts) ** 2)))
    caps = np.concatenate(([0], np.cumsum((data[starts] >= 65) & (data[starts] <= 90)))) if len(starts) else np.zeros(1)
    own = np.maximum(count, 1)
    mean = (length[first[1:]] - length[first[:-1]]) / own
    lines = hist[:, 10] + 1
    out = np.zeros((texts, N_STATISTICS))
    out[:, : len(_CLASSES)] = hist @ _BYTE_CLASS / size
    for i in range(texts):
        mine = words[first[i] : first[i + 1]]
        if len(mine):
            kinds, times = np.unique(mine, return_counts=True)
            out[i, -1] = len(kinds) / len(mine)
            out[i, -2] = times.max() / len(mine)
            out[i, -3] = len(np.unique(triples[bounds[i] : bounds[i + 1]])) / runs[i]
    out[:, -4] = np.log1p(count)
    out[:, -5] = mean
    out[:, -6] = np.sqrt(np.maximum((squares[first[1:]] - squares[first[:-1]]) / own - mean**2, 0))
    out[:, -7] = count / lines
    out[:, -8] = (caps[first[1:]] - caps[first[:-1]]) / own
    out[:, -9] = (hist > 0).sum(1)
    share = hist / size
    out[:, -10] = -(share * np.log2(np.maximum(share, 1e-12))).sum(1)
    out[:, -11] = hist[:, 46] / own
    out[:, -12] = (hist[:, 33:48].max(1) + hist[:, 58:65].max(1)) / own
    return out


def fit_quality(statistics: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Trees:
    """Fit the trees on labelled rows of ``statistics`` (doc, stats); ``labels`` has doc and label.

    At most ``max_examples`` rows reach the driver, whatever the number of
    labels.  Without any label every score is one half.
    """
    known = labels.where("doc is not null and label is not null")
    chosen = known.orderBy(F.xxhash64("doc"), "doc").limit(max_examples)
    rows = statistics.join(chosen, "doc").orderBy(F.xxhash64("doc"), "doc").select("stats", "label").limit(max_examples).collect()
    stats = np.array([r.stats for r in rows]).reshape(len(rows), N_STATISTICS)
    return fit_trees(stats, np.array([float(r.label) for r in rows]))


def score_quality(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score every document; ``labels`` holds the id and the 0/1 column ``label`` to learn from.

    Returned per row: the id, ``score`` (probability of label 1) and
    ``predicted`` (1 from ``threshold`` on).  Only the text decides a score.
    Null and empty texts get the score of a text without words.  Rows with a
    null or repeated id are scored like any other; rows of ``labels`` with a
    null count for nothing.
    """
    id_type = documents.schema[id_col].dataType.simpleString()
    docs = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            stats = text_statistics(*text_bytes(batch.column("text")))
            ends = pa.array(np.arange(0, stats.size + 1, N_STATISTICS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.ListArray.from_arrays(ends, pa.array(stats.ravel()))], ["doc", "stats"]
            )

    statistics = stored(docs.mapInArrow(measure, f"doc {id_type}, stats array<double>"), "text-statistics")
    own = labels.select(F.col(id_col).alias("doc"), F.col("label"))
    trees = documents.sparkSession.sparkContext.broadcast(fit_quality(statistics, own, max_examples))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.asarray(batch.column("stats").flatten()).reshape(-1, N_STATISTICS)
                yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(trees.value.probability(rows))], ["doc", "score"])

    scored = statistics.mapInArrow(score, f"doc {id_type}, score double")
    return scored.select(F.col("doc").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
