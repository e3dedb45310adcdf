"""Near duplicates among embedding vectors, by cross-polytope hashing.

Every table of hashes rotates the vectors with random signs and fast Hadamard
transforms and takes the nearest axes as the bucket.  Each vector also enters
the buckets it only just missed.  Vectors that meet in a bucket are compared
exactly; a pair that meets in several counts in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .hashing import mix
from .storage import stored

HASHES = 3
#: Buckets of each table that a vector enters: its own and the nearest others.
PROBES = 4
#: Members of a bucket that are compared as one block.
BLOCK_ROWS = 1024
_FLIPS = ((), (0,), (1,), (0, 1))


def _width(size: int) -> int:
    """Length to which vectors are padded: a power of two."""
    return 1 << max(1, (size - 1).bit_length())


def hash_tables(size: int) -> int:
    """Tables of hashes for vectors of this length: two more for each doubling, as wide vectors meet less often."""
    return max(8, 2 * _width(size).bit_length() - 6)


@lru_cache
def _signs(size: int) -> np.ndarray:
    """The Hadamard matrix of this size."""
    return np.ones((1, 1)) if size == 1 else np.kron([[1.0, 1.0], [1.0, -1.0]], _signs(size // 2))


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Hadamard transform of every row, as one of its columns and one of its rows when laid out as a rectangle."""
    width = rows.shape[1]
    high = 1 << (width.bit_length() - 1) // 2
    turned = (rows.reshape(-1, width // high) @ _signs(width // high)).reshape(-1, high, width // high)
    return (_signs(high) @ turned).reshape(-1, width) / np.sqrt(width)


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each vector: ``PROBES`` keys for each table."""
    count, size = vectors.shape
    width, tables = _width(size), hash_tables(size)
    padded = np.zeros((count, width))
    padded[:, :size] = vectors
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (tables, HASHES, 3, width))
    rows, out = np.arange(count), np.zeros((count, tables, PROBES), dtype=np.uint64)
    for table in range(tables):
        axes, gaps = np.zeros((count, HASHES, 2), dtype=np.int64), np.zeros((count, HASHES))
        for h in range(HASHES):
            turned = padded
            for flip in signs[table, h]:
                turned = _hadamard(turned * flip)
            length = np.abs(turned)
            first = length.argmax(1)
            best = length[rows, first]
            length[rows, first] = -1
            second = length.argmax(1)
            axes[:, h] = np.stack((first * 2 + (turned[rows, first] < 0), second * 2 + (turned[rows, second] < 0)), 1)
            gaps[:, h] = best - length[rows, second]
        close = np.argsort(gaps, 1, kind="stable")
        for probe, flips in enumerate(_FLIPS):
            own = axes[:, :, 0].copy()
            for f in flips:
                own[rows, close[:, f]] = axes[rows, close[:, f], 1]
            key = np.full(count, table * 1_000_003 + size, dtype=np.uint64)
            for h in range(HASHES):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + own[:, h].astype(np.uint64) + np.uint64(1))
            out[:, table, probe] = key
    return out.reshape(count, -1).view(np.int64)


def _unit(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and offsets of a list column's vectors, each scaled to length 1 in double precision."""
    offsets = np.asarray(column.offsets).astype(np.int64)
    values = np.asarray(column.flatten()).astype(np.float64)
    offsets = offsets - offsets[0]
    for power in (np.inf, 2):
        size = np.maximum.reduceat(np.abs(values), offsets[:-1]) if power == np.inf else np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
        values = values / np.repeat(size, np.diff(offsets))
    return values, offsets


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal keys from sorted batches, also where a run spans several batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        own = np.stack([np.asarray(batch.column(k)) for k in keys], 1)
        cuts = [0, *(np.flatnonzero((own[1:] != own[:-1]).any(1)) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            held.append(batch.slice(lo, hi - lo))
            if hi < batch.num_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _least_reachable(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Smallest row that each row reaches over the links (a, b)."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_vectors(vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    Returned per row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept``, whether that is the row's own id.  All links returned are exact;
    at a cosine of 0.9 about 98 of 100 pairs are found, above it more.

    Vectors that are null, empty or zero, or hold a null or non-finite number,
    link with nothing, and so do rows without an id, whose component is null.
    Vectors of different length are never linked.  Equal vectors form one
    class, so any number of copies costs one comparison; repeated rows count as
    copies.  Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    large = float("inf")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < large)) & F.exists("v", lambda x: x != 0)
    valid = rows.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)))
    classes = valid.groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 2048):
                batch = whole.slice(lo, 2048)
                values, offsets = _unit(batch.column("v"))
                sizes = np.diff(offsets)
                ends = np.concatenate(([0], np.cumsum([hash_tables(int(size)) * PROBES for size in sizes]))).astype(np.int32)
                keys = np.zeros(ends[-1], dtype=np.int64)
                for size in np.unique(sizes):
                    own = np.flatnonzero(sizes == size)
                    found = bucket_keys(values[offsets[own][:, None] + np.arange(size)])
                    keys[ends[own][:, None] + np.arange(found.shape[1])] = found
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(keys))], ["v", "rep", "copies", "keys"])

    kind = vectors.schema[vector_col].dataType.simpleString()
    known = stored(classes.mapInArrow(hashed, f"v {kind}, rep long, copies long, keys array<long>"), "vector-classes")
    entries = known.select("rep", F.explode(F.array_distinct("keys")).alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    entries = entries.join(shared, "key").withColumns({"blocks": blocks, "own": F.pmod(F.xxhash64("rep"), blocks).cast("int")})
    entries = entries.select("rep", "key", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    entries = entries.select("rep", "key", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, ["key", "i", "j"]):
            first = group.slice(0, 1).to_pylist()[0]
            values, offsets = _unit(group.column("v").chunk(0))
            sizes = np.diff(offsets)
            if len(sizes) < 2 or (sizes != sizes[0]).any():
                continue
            unit, side = values.reshape(len(sizes), -1), np.asarray(group.column("own"))
            near = np.triu(unit @ unit.T >= cosine, 1)
            if first["i"] != first["j"]:
                near &= side[:, None] != side
            a, b = np.nonzero(near)
            if not len(a):
                continue
            keys = np.asarray(group.column("keys").chunk(0).flatten()).reshape(len(sizes), -1, PROBES)
            earlier = np.zeros(len(a), dtype=bool)
            for lo in range(0, len(a), 65_536):
                own = slice(lo, lo + 65_536)
                for table in range(keys.shape[1]):
                    x, y = keys[a[own], table], keys[b[own], table]
                    for p in range(PROBES):
                        earlier[own] |= ((x[:, p : p + 1] == y) & (y < first["key"])).any(1)
            a, b = a[~earlier], b[~earlier]
            copies, rep = np.asarray(group.column("copies")), np.asarray(group.column("rep"))
            order = np.argsort(rep, kind="stable")
            place = np.argsort(order, kind="stable")
            links = np.bincount(a, copies[b], len(rep)) + np.bincount(b, copies[a], len(rep))
            least = rep[order][_least_reachable(place[a], place[b], len(rep))[place]]
            hit = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(rep[hit]), pa.array(links[hit].astype(np.int64)), pa.array(least[hit])], ["rep", "links", "least"])

    met = entries.join(known, "rep").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    found = stored(met.mapInArrow(compare, "rep long, links long, least long"), "vector-links")
    roots = connected_components(found.select(F.col("rep").alias("a"), F.col("least").alias("b")))
    linked = found.groupBy("rep").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    of_class = known.select("v", "rep", "copies").join(linked, "rep", "left").withColumnRenamed("v", "w")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "rep", "id"))
    out = rows.join(of_class, (F.col("v") == F.col("w")) & F.col("id").isNotNull(), "left")
    return out.select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
