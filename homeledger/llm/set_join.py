"""Exact Jaccard join of documents over their word shingles, through a token-group matrix.

Documents with equal shingle sets form one class.  Two classes can reach the
threshold only if they share one of their rarest shingles, so each class lists
just that prefix.  Classes that share a listed shingle are first compared with
the leading classes of that shingle's list, which joins families of near copies
into groups without pairing their members.  Each group then stores the union of
its members' shingles.  A class outside the group is compared with the members
only if its overlap with that union is large enough to allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import connected_components
from .hashing import distinct_sets, mix, shingle_hashes, slices, text_bytes, word_hashes
from .sketches import count_keys, counter_of
from .storage import stored

#: Leading classes of a shingle's list that every other class of the list is compared with at once.
PIVOTS = 6


def _documents(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def _classes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set: equal for equal sets."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(sets + np.uint64(0x9E37)), dtype=np.uint64)))
    sizes = np.diff(bounds).astype(np.uint64)
    return mix(total[bounds[1:]] - total[bounds[:-1]] + sizes * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def jaccard_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    A document's set holds its distinct runs of ``words`` words with A-Z
    lower-cased (its whole sequence if it has fewer words).  Returned per row:
    the id, ``n_shingles`` and ``component_id``, the smallest id that can be
    reached over links, the document's own included.

    Null and empty texts have an empty set and link with nothing.  A row
    without an id links with nothing and has a null component.  Repeated rows
    are returned as often as they occur.  Other columns are not read.
    """
    docs = _documents(documents, id_col, text_col)

    def all_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slices(batches, "text"):
            yield shingle_hashes(*word_hashes(*text_bytes(batch.column("text"))), words)[0]

    counts = count_keys(docs.select("text"), all_shingles)
    scale = max(1.0, float(counts.mean()) / 1024)
    rarity = docs.sparkSession.sparkContext.broadcast(np.minimum(counts / scale, 65_535).astype(np.uint16))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches, "text"):
            hashes, text = shingle_hashes(*word_hashes(*text_bytes(batch.column("text"))), words)
            sets, bounds = distinct_sets(hashes, text, batch.num_rows)
            kinds, sizes = _classes(sets, bounds), np.diff(bounds)
            order = rarity.value[counter_of(sets)]
            named = batch.column("id").is_valid().to_pylist()
            parts, ends = [], [0]
            for i, kind in enumerate(kinds.tolist()):
                n = int(sizes[i])
                if n and named[i] and kind not in seen:
                    seen.add(kind)
                    own, rank = sets[bounds[i] : bounds[i + 1]], order[bounds[i] : bounds[i + 1]]
                    parts.append(own[np.argsort(rank, kind="stable")[: n - (percent * n + 99) // 100 + 1]])
                    ends.append(ends[-1] + len(parts[-1]))
                else:
                    ends.append(ends[-1])
            if len(seen) > 1_000_000:
                seen.clear()
            tokens = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes.astype(np.int64)), pa.array(kinds), _lists(tokens, np.array(ends))],
                ["id", "n", "kind", "tokens"],
            )

    signed = stored(docs.mapInArrow(prefixes, "id long, n long, kind long, tokens array<long>"), "prefixes")
    kinds = signed.where("n > 0 and id is not null").groupBy("kind").agg(F.min("id").alias("first_id"))

    by_token = Window.partitionBy("token").orderBy("at", "kind")
    lists = (
        signed.where("id is not null").select("kind", "n", F.posexplode("tokens").alias("at", "token"))
        .repartition("token")
        .dropDuplicates(["token", "kind"])
        .withColumns({"place": F.row_number().over(by_token), "next": F.lead("kind").over(by_token)})
        .where("place > 1 or next is not null")
        .select("token", "kind", "place", "n", (F.col("n") - F.col("at")).alias("rest"))
    )
    lists = stored(lists, "token-lists")
    leading = lists.where(F.col("place") <= PIVOTS).select(
        "token", F.col("kind").alias("a"), F.col("place").alias("before"), F.col("n").alias("low"), F.col("n").alias("high"), F.col("rest").alias("most")
    )
    near = leading.join(lists, (leading.token == lists.token) & (F.col("place") > F.col("before")) & _possible(percent))
    near = stored(near.select("a", F.col("kind").alias("b")).distinct(), "pairs")
    asked = near.select(F.col("a").alias("kind")).union(near.select("b")).union(lists.where(F.col("place") > PIVOTS).select("kind"))
    sets = stored(_sets_of(docs, asked.distinct(), kinds, words), "sets")
    links = stored(_linked(near, sets, percent), "links")
    groups = connected_components(links)
    links = links.union(_across_groups(lists, sets, groups, percent))

    roots = connected_components(links)
    placed = kinds.join(roots.withColumnRenamed("node", "kind"), "kind", "left").withColumn(
        "component", F.coalesce("component", "kind")
    )
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "component").select("kind", "component_id")
    return signed.join(named, "kind", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))).alias(
            "component_id"
        ),
    )


def _sets_of(docs: DataFrame, asked: DataFrame, kinds: DataFrame, words: int) -> DataFrame:
    """The whole shingle sets of the classes asked for, each taken from the class's first document.

    The documents wanted are marked in a bit table of fixed size.  It may let
    further documents through, whose sets no pair asks for.
    """
    wanted = asked.join(kinds, "kind")

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            kind, first = (np.asarray(batch.column(c)).view(np.uint64) for c in ("kind", "first_id"))
            yield mix(kind ^ mix(first))

    bits = docs.sparkSession.sparkContext.broadcast(np.packbits(count_keys(wanted, marks) > 0))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, text = shingle_hashes(*word_hashes(*text_bytes(batch.column("text"))), words)
            sets, bounds = distinct_sets(hashes, text, batch.num_rows)
            kind, first = _classes(sets, bounds), np.asarray(batch.column("id")).astype(np.int64)
            at = counter_of(mix(kind.view(np.uint64) ^ mix(first.view(np.uint64))))
            keep = np.flatnonzero((bits.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1)
            if len(keep):
                parts = [sets[bounds[i] : bounds[i + 1]] for i in keep]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in parts])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kind[keep]), _lists(np.concatenate(parts), ends)], ["kind", "shingles"]
                )

    return docs.where("id is not null").mapInArrow(emit, "kind long, shingles array<long>")


def _possible(percent: int) -> Column:
    """Whether a class with ``n`` shingles can link with one of ``low`` to ``high`` shingles.

    ``rest`` and ``most`` bound what both can share from a common shingle on,
    counting in order of rarity; the pair's first common shingle has to pass.
    """
    low = F.greatest(100 * F.col("low"), percent * F.col("n"))
    return (
        (100 * (100 + percent) * F.least("rest", "most") >= percent * (100 * F.col("n") + low))
        & (100 * F.col("high") >= percent * F.col("n"))
        & (percent * F.col("low") <= 100 * F.col("n"))
    )


def _similar(percent: int) -> Column:
    shared = F.size(F.array_intersect("x", "y"))
    return 100 * shared >= percent * (F.size("x") + F.size("y") - shared)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose sets reach the threshold."""
    return (
        pairs
        .join(sets.select(F.col("kind").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("kind").alias("b"), F.col("shingles").alias("y")), "b")
        .where(_similar(percent))
        .select("a", "b")
    )


def _across_groups(lists: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between classes that no leading class has joined: open a group only if its union allows a link."""
    deep = (
        lists.where(F.col("place") > PIVOTS)
        .join(groups.withColumnRenamed("node", "kind"), "kind", "left")
        .select("token", "kind", "n", "rest", F.coalesce("component", "kind").alias("group"))
    )
    deep = stored(deep, "token-groups")
    matrix = deep.groupBy("token", F.col("group").alias("other")).agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.max("rest").alias("most")
    )
    asked = deep.join(matrix, (deep.token == matrix.token) & (F.col("group") != F.col("other")) & _possible(percent))
    asked = asked.select("kind", "other").distinct()
    asked = stored(asked, "queries")

    # A group of one needs no union: its only member is compared at once.
    roots = groups.select(F.col("component").alias("other")).distinct()
    alone = asked.join(roots, "other", "anti").select(F.least("kind", "other").alias("a"), F.greatest("kind", "other").alias("b"))
    asked = asked.join(roots, "other", "semi")
    members = groups.select(F.col("node").alias("kind"), F.col("component").alias("other"))
    members = members.join(asked.select("other").distinct(), "other", "semi").select("kind", "other")
    unions = members.join(sets, "kind").select("other", F.explode("shingles").alias("token")).distinct()
    overlap = (
        asked.join(sets, "kind")
        .select("kind", "other", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
        .join(unions, ["other", "token"])
        .groupBy("kind", "other")
        .agg(F.count("*").alias("shared"), F.first("n").alias("n"))
    )
    opened = overlap.where(100 * F.col("shared") >= percent * F.col("n")).select(F.col("kind").alias("a"), "other")
    member = deep.select(
        F.col("token").alias("common"), F.col("kind").alias("b"), F.col("group").alias("within"),
        F.col("n").alias("low"), F.col("n").alias("high"), F.col("rest").alias("most"),
    )
    pairs = deep.join(opened, deep.kind == opened.a).join(
        member, (F.col("token") == F.col("common")) & (F.col("other") == F.col("within")) & _possible(percent)
    )
    return _linked(pairs.select("a", "b").union(alone).distinct(), sets, percent)
