"""Removal of line runs that repeat across a collection, by its suffix array.

The documents are sequences of line ids.  Distributed prefix doubling ranks
every suffix by its first 1, 2, 4, 8 ... lines: the rank over 2n lines is the
place of a pair of ranks over n lines in the sorted order of all such pairs.
Suffixes that differ from all others drop out on the way.  Runs of n lines are
equal where the ranks over their first and their last lines are, so each such
group of suffixes is an interval of the suffix array whose longest common prefix
is n lines or more.  As every line that counts holds a word, the order over as
many lines as a run must have words tells all that matters.  Runs that overlap
join to maximal repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hashing import slices, text_bytes, word_spans
from .storage import stored

_LINES = "doc long, version long, at int, line binary, runs array<struct<start:int,length:int,first:int,last:int>>"


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """SHA-256, number of words, text and number within its text of every line that holds a word."""
    texts = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, "right") - 1
    text = np.concatenate((np.arange(texts), owner))
    starts = np.concatenate((offsets[:-1], breaks + 1))
    order = np.lexsort((starts, text))
    text, starts = text[order], starts[order]
    ends = np.concatenate((starts[1:] - 1, offsets[-1:])) if texts else starts
    last = np.flatnonzero(np.diff(text, append=texts))
    ends[last] = offsets[text[last] + 1]
    begin = word_spans(data, offsets)[0]
    words = np.searchsorted(begin, ends) - np.searchsorted(begin, starts)
    number = np.arange(len(text)) - np.searchsorted(text, text)
    keep = words > 0
    digests = [sha256(data[a:b]).digest() for a, b in zip(starts[keep], ends[keep])]
    return digests, words[keep], text[keep], number[keep]


def _shortest_runs(words: np.ndarray, text: np.ndarray, texts: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line, the shortest run with ``least`` words that starts there and the one that ends there."""
    before = np.concatenate(([0], np.cumsum(words)))
    bounds = np.searchsorted(text, np.arange(texts + 1))
    at = np.arange(len(words))
    stop = np.searchsorted(before, before[:-1] + least)
    start = np.searchsorted(before, before[1:] - least, "right") - 1
    right, left = stop <= bounds[text + 1], start >= bounds[text]
    pairs = np.concatenate((np.stack((at[right], stop[right] - 1), 1), np.stack((start[left], at[left]), 1)))
    pairs = np.unique(pairs, axis=0)
    return pairs[:, 0], pairs[:, 1]


def _ranked(keys: DataFrame, *by: str) -> DataFrame:
    """Ranks, in sorted order, of the keys that occur more than once."""
    repeated = keys.groupBy(*by).agg(F.count("*").alias("n")).where("n > 1")
    return repeated.orderBy(*by).select(*by, F.monotonically_increasing_id().alias("rank"))


def suffix_ranks(lines: DataFrame, depth: int) -> DataFrame:
    """Rank every suffix of the documents by its first 1, 2, 4 ... lines, up to ``depth`` lines.

    ``lines`` has one row per ``doc``, ``version`` and place ``at`` with the
    ``line``.  Returned are ``doc``, ``version``, ``at``, ``level`` (the rank is over 2**level
    lines) and ``rank``, without the suffixes that differ from all others there.
    """
    place = ["doc", "version", "at"]
    ranks = stored(lines.join(_ranked(lines, "line"), "line").select(*place, F.lit(0).alias("level"), "rank"), "suffix-ranks")
    levels = [ranks]
    while 1 << len(levels) <= depth:
        ahead = 1 << (len(levels) - 1)
        # The window holds the one row that lies this many lines ahead.
        tail = F.max("rank").over(Window.partitionBy("doc", "version").orderBy("at").rangeBetween(ahead, ahead))
        pairs = ranks.select(*place, F.col("rank").alias("head"), tail.alias("tail")).where("tail is not null")
        pairs = stored(pairs, "suffix-pairs")
        ranks = pairs.join(_ranked(pairs, "head", "tail"), ["head", "tail"]).select(*place, F.lit(len(levels)).alias("level"), "rank")
        ranks = stored(ranks, "suffix-ranks")
        levels.append(ranks)
    return reduce(DataFrame.union, levels)


def remove_repeated_runs(
    documents: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Delete later copies of every run of whole lines that holds at least ``min_words`` words.

    A run's first copy is the one in the document with the smallest id, and
    there the topmost.  All columns are returned, with the text shortened, and
    ``removed_runs`` lists the deleted lines as (first, last), counted from 0;
    it is empty where nothing was deleted.  No row is dropped: a document made
    up of later copies ends with an empty text.

    Lines end at \\n and are compared byte by byte; lines without a word are
    passed over, and go with the run around them.  Null and empty texts stay
    as they are, as does the text of a row without an id.  Rows with the same
    id count as one document, but each loses only lines found in its own text.
    A column named ``removed_runs`` is replaced.
    """
    docs = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lines, words, text, number = _lines(*text_bytes(batch.column("text")))
            first, last = _shortest_runs(words, text, batch.num_rows, min_words)
            at = (np.arange(len(text)) - np.searchsorted(text, text)).astype(np.int32)
            whole = [at[first], (last - first + 1).astype(np.int32), number[first].astype(np.int32), number[last].astype(np.int32)]
            ends = np.searchsorted(first, np.arange(len(text) + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(x) for x in whole], ["start", "length", "first", "last"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(text)) for c in ("doc", "version")), pa.array(at),
                 pa.array(lines, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), runs)],
                ["doc", "version", "at", "line", "runs"],
            )

    # Rows that are repeated as a whole count once.
    lines = stored(docs.mapInArrow(cut, _LINES).dropDuplicates(["doc", "version", "at"]), "lines")
    ranks = suffix_ranks(lines.select("doc", "version", "at", "line"), min_words)
    level = F.length(F.bin("length")) - 1
    runs = lines.select("doc", "version", F.explode("runs").alias("run")).select("doc", "version", "run.*").withColumn("level", level)
    runs = runs.withColumn("rest", F.expr("start + length - shiftleft(1, level)"))
    own = ["doc", "version", "level"]
    named = runs.join(ranks.select(*own, F.col("at").alias("start"), F.col("rank").alias("head")), [*own, "start"])
    named = named.join(ranks.select(*own, F.col("at").alias("rest"), F.col("rank").alias("tail")), [*own, "rest"])
    # An interval's suffixes, those of one text together; these are no more than the text has lines.
    interval = ["length", "head", "tail"]
    found = stored(named.groupBy(*interval, "doc", "version").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans")), "line-runs")
    sources = found.groupBy(*interval).agg(F.min("doc").alias("source"))
    copies = F.when(F.col("doc") > F.col("source"), F.col("spans")).otherwise(F.slice("spans", 2, F.greatest(F.size("spans") - 1, F.lit(0))))
    later = found.join(sources, interval).select("doc", "version", F.explode(copies).alias("span"))
    spans = later.groupBy("doc", "version").agg(F.collect_set("span").alias("spans"))
    none = F.array().cast("array<struct<first:int,last:int>>")
    merged = F.aggregate(
        F.array_sort("spans"),
        none,
        lambda kept, s: F.when(
            (F.size(kept) > 0) & (F.element_at(kept, -1)["last"] + 1 >= s["first"]),
            F.concat(
                F.slice(kept, 1, F.size(kept) - 1),
                F.array(F.struct(F.element_at(kept, -1)["first"].alias("first"), F.greatest(F.element_at(kept, -1)["last"], s["last"]).alias("last"))),
            ),
        ).otherwise(F.concat(kept, F.array(s))),
    )
    marked = spans.select(F.col("doc").alias("__doc"), F.col("version").alias("__version"), merged.alias("__runs"))
    rest = F.filter(F.split("__text", "\n", -1), lambda line, i: ~F.exists("__runs", lambda s: i.between(s["first"], s["last"])))
    columns = [c for c in documents.columns if c != "removed_runs"]
    own = (F.col(id_col).cast("long") == F.col("__doc")) & (F.xxhash64(text_col) == F.col("__version"))
    joined = documents.select(*columns).join(marked, own, "left").withColumn("__text", F.col(text_col))
    text = F.when(F.col("__runs").isNull(), F.col("__text")).otherwise(F.array_join(rest, "\n"))
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(c) for c in columns], F.coalesce("__runs", none).alias("removed_runs")
    )
