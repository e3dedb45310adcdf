"""Alignment of the tokens that two tokenizers cut the same texts into.

Both cut a text at every space or line break after a visible character, so a
text is a row of chunks that repeat all over the collection.  Each chunk is
tokenized and aligned once per worker.  To align, the ends of both tokenizers'
tokens are merged along a path; diagonals divide it into pieces of equal work,
found by binary search, so that no piece needs another one's result.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_tokens import byte_letters, encoder
from .hashing import slices
from .storage import stored

#: Steps of a merge that one piece takes.
PIECE_STEPS = 1 << 16
#: Chunks that a worker remembers; further ones are aligned again in each batch that has them.
REMEMBERED = 200_000
#: Pairs sent to every task with their counts (13 bytes each); rarer ones are joined.
SENT_PAIRS = 1_000_000
_SEGMENT = 1 << 20
_JOINED = 500
_CUT = re.compile(r"(?<=\S)(?=[ \n])")
# What lies between two cuts.
_CHUNK = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
# A pair of ids is one number: the first id times this, plus the second.
_PAIR = 1 << 20


def split_path(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` where their merge has taken 0, ``steps``, 2 x ``steps`` ... elements, equal ones from ``a`` first."""
    diagonal = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        open_ = low < high
        middle = (low + high) // 2
        taken = np.zeros(len(diagonal), dtype=bool)
        taken[open_] = a[middle[open_]] <= b[(diagonal - middle)[open_] - 1]
        low, high = np.where(open_ & taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    return low, diagonal - low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All overlapping pairs of two rows of adjoining spans, given by their ends, which both reach the same end.

    Per piece of the merge: the spans' numbers in ``a`` and in ``b``, and
    whether both end there, which closes a group.  An end that two pieces
    share belongs to the earlier one.
    """
    at_a, at_b = split_path(a, b, steps)
    last = 0
    for lo_a, hi_a, lo_b, hi_b in zip(at_a[:-1], at_a[1:], at_b[:-1], at_b[1:]):
        ends = np.union1d(a[lo_a:hi_a], b[lo_b:hi_b])
        ends = ends[ends > last]
        if len(ends):
            i, j = lo_a + np.searchsorted(a[lo_a:hi_a], ends), lo_b + np.searchsorted(b[lo_b:hi_b], ends)
            last = ends[-1]
            yield i, j, a[i] == b[j]


class _Aligned:
    """Chunks with their groups as text, their overlapping pairs and their numbers of tokens and groups.

    Chunks are numbered in the order they were learnt; ``ends`` says where each
    one's pairs end in ``pairs``, and ``changed`` names those that a tokenizer
    does not give back byte by byte.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.encode_bytes, self.pieces = encoder(definition), SentencePieceProcessor(model_proto=model)
        letters, vocabulary = byte_letters(), json.loads(definition)["model"]["vocab"]
        parts_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            parts_a[i] = bytes(letters.get(c, 32) for c in token)
        name = self.pieces.id_to_piece
        parts_b = [bytes([int(name(i)[3:5], 16)]) if self.pieces.is_byte(i) else name(i).replace("▁", " ").encode() for i in range(self.pieces.get_piece_size())]
        self.parts = parts_a, parts_b
        self.lengths = [np.array([len(x) for x in parts]) for parts in self.parts]
        # Each id with each sign that can follow it.
        self.texts = [b"%d%c" % (i, sign) for i in range(max(map(len, self.parts))) for sign in b",|;"]
        self.known: dict[str, int] = {}
        self.changed: set[int] = set()
        self.groups: list[bytes] = []
        self.pairs, self.ends, self.numbers = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 3), np.int64)

    def forget(self, kept: int) -> None:
        """Keep only the first chunks learnt."""
        if len(self.groups) > kept:
            # The last ones learnt come out first.
            while len(self.known) > kept:
                self.known.popitem()
            self.changed = {i for i in self.changed if i < kept}
            del self.groups[kept:]
            self.ends, self.numbers = self.ends[:kept], self.numbers[:kept]
            self.pairs = self.pairs[: self.ends[-1]]

    def learn(self, chunks: set[str]) -> None:
        """Tokenize and align all chunks that are not known."""
        new = chunks.difference(self.known)
        # Chunks that end in white space would run into the next one.
        spaced = [c for c in new if c[-1].isspace()]
        self._add(list(new.difference(spaced)))
        for chunk in spaced:
            self._add([chunk])

    def _add(self, chunks: list[str]) -> None:
        """Tokenize chunks as one text, as no token reaches from one into the next, and align them in one merge."""
        if not chunks:
            return
        texts = ["".join(chunks[i : i + _JOINED]) for i in range(0, len(chunks), _JOINED)]
        text = "".join(texts)
        # The second tokenizer puts a space before what it gets: a text's own, or one to take away again.
        pieces = self.pieces.encode([x[1:] if x[0] == " " else x for x in texts], num_threads=1) if text != " " else [[self.pieces.piece_to_id("▁")]]
        tokens_b = [i for x, ids in zip(texts, pieces) for i in (ids if x[0] == " " else ids[1:])]
        tokens = np.array(self.encode_bytes(text)), np.array(tokens_b)
        if any(b"".join(map(parts.__getitem__, ids.tolist())) != text.encode() for parts, ids in zip(self.parts, tokens)):
            if len(chunks) > 1:
                self._add(chunks[: len(chunks) // 2])
                self._add(chunks[len(chunks) // 2 :])
                return
            self.changed.add(len(self.groups))
            tokens = None
        self.known.update(zip(chunks, range(len(self.groups), len(self.groups) + len(chunks))))
        groups, pairs, ends, numbers = self._align(*tokens, np.cumsum([len(c.encode()) for c in chunks])) if tokens else ([b""], np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros((1, 3), np.int64))
        self.groups += groups
        self.ends = np.concatenate([self.ends, ends + len(self.pairs)])
        self.pairs, self.numbers = np.concatenate([self.pairs, pairs]), np.concatenate([self.numbers, numbers])

    def _align(self, a: np.ndarray, b: np.ndarray, bounds: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Groups as text, pairs, and each chunk's end in the pairs and numbers, given the bytes where chunks end."""
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        at_a, at_b, closes = (np.concatenate(part) for part in zip(*overlaps(ends_a, ends_b)))
        common = ends_a[at_a[closes]]
        # All ids in the order of the text: a group's first ids, then its second ones, each with the sign after it.
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        last = np.concatenate([np.isin(ends_a, common), np.isin(ends_b, common)])[order]
        signs = np.where(~last, 0, np.where(order < len(a), 1, 2))
        texts = list(map(self.texts.__getitem__, (3 * np.concatenate([a, b])[order] + signs).tolist()))
        in_text = np.searchsorted(bounds, np.concatenate([ends_a, ends_b])[order])
        cuts = np.searchsorted(in_text, np.arange(len(bounds) + 1)).tolist()
        groups = [b"".join(texts[lo:hi])[:-1] for lo, hi in zip(cuts[:-1], cuts[1:])]
        link_ends = np.minimum(ends_a[at_a], ends_b[at_b])
        count = lambda ends: np.diff(np.searchsorted(ends, bounds, "right"), prepend=0)
        return groups, a[at_a] * _PAIR + b[at_b], np.searchsorted(link_ends, bounds, "right"), np.stack([count(ends_a), count(ends_b), count(common)], 1)


@lru_cache(maxsize=1)
def _aligned(definition: str, model: bytes) -> _Aligned:
    """One memory of chunks for each Python worker."""
    return _Aligned(definition, model)


def _chunks(text: str) -> Iterator[list[str]]:
    """A space and the text in chunks, a bounded part of the text at a time."""
    text, lo = " " + text if text else "", 0
    while lo < len(text):
        cut = _CUT.search(text, lo + _SEGMENT) if len(text) - lo > _SEGMENT else None
        hi = cut.start() if cut else len(text)
        yield _CHUNK.findall(text, lo, hi)
        lo = hi


def _texts(batches: Iterator[pa.RecordBatch], aligned: _Aligned) -> Iterator[tuple[pa.RecordBatch, Iterator[list[np.ndarray]]]]:
    """Each slice of rows with, per text, the numbers of its chunks; none if a tokenizer changes the text."""
    def numbers(texts: list[str | None], short: list[list[str]]) -> Iterator[list[np.ndarray]]:
        for text, chunks in zip(texts, short):
            parts = []
            for part in [chunks] if chunks else _chunks(text or ""):
                if not chunks:
                    aligned.learn(set(part))
                parts.append(np.fromiter(map(aligned.known.__getitem__, part), np.int64, len(part)))
            yield [] if aligned.changed and not all(aligned.changed.isdisjoint(p.tolist()) for p in parts) else parts

    for batch in slices(batches, "text"):
        aligned.forget(REMEMBERED)
        texts = batch.column("text").to_pylist()
        short = [next(_chunks(t)) if t and len(t) < _SEGMENT else [] for t in texts]
        aligned.learn(set().union(*short))
        yield batch, numbers(texts, short)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    unique, place = np.unique(keys, return_inverse=True)
    return unique, np.bincount(place, weights=counts, minlength=len(unique)).astype(np.int64)


def _pair_counts(texts: DataFrame, tokenizers: Broadcast) -> DataFrame:
    """How often each pair of ids overlaps in the whole collection, and whether its second id has no more frequent pair."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = _aligned(*tokenizers.value)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, texts in _texts(batches, aligned):
            parts = [p for text in texts for p in text]
            times = np.bincount(np.concatenate(parts), minlength=len(aligned.ends)) if parts else np.zeros(len(aligned.ends), np.int64)
            each = np.repeat(times, np.diff(aligned.ends, prepend=0))
            keys, counts = _summed(np.concatenate([keys, aligned.pairs[each > 0]]), np.concatenate([counts, each[each > 0]]))
            if len(keys) > SENT_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "n"])
                keys, counts = keys[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["pair", "n"])

    pairs = stored(texts.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    second = F.col("pair") % _PAIR
    highest = pairs.groupBy(second.alias("second")).agg(F.max("n").alias("highest"))
    return stored(pairs.withColumn("second", second).join(highest, "second").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "pairs")


def _frequent(pairs: DataFrame) -> DataFrame:
    """The most frequent pairs, at most ``SENT_PAIRS``, down to a power of two of their counts."""
    sizes = pairs.groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    least, total = 64, 0
    for power, count in sorted(sizes, reverse=True):
        total += count
        if total > SENT_PAIRS:
            break
        least = power
    return pairs.where(F.floor(F.log2("n")) >= least)


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE file and a sentencepiece file overlap in every text.

    A space goes before each text.  Byte offsets where tokens of both end cut
    them into groups.  Columns: the document's id, ``n_a`` and ``n_b`` (tokens
    of each), ``n_groups``, ``n_links`` (overlapping pairs of tokens),
    ``n_best`` (links whose pair of ids is the most frequent one of its second
    id in the whole collection, ties included), ``count_sum`` (of the pairs'
    counts in the collection, over all links) and ``groups_sha256``, the digest
    of all groups as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that a tokenizer does not give back byte
    by byte, have no tokens: zeros and an empty digest.  Repeated rows, ids
    and null ids are worked on like any other row.  Other columns are not
    read.  An empty table gives an empty result.
    """
    docs = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    with open(byte_file, encoding="utf-8") as definition, open(piece_file, "rb") as model:
        tokenizers = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))
    pairs = _pair_counts(docs, tokenizers)
    sent = _frequent(pairs).toPandas().sort_values("pair")
    # The last entry equals no pair.
    table = np.append(sent["pair"].to_numpy(np.int64), -1), np.append(sent["n"].to_numpy(np.int64), 0), np.append(sent["best"].to_numpy(bool), False)
    frequent = docs.sparkSession.sparkContext.broadcast(table)
    id_type = documents.schema[id_col].dataType.simpleString()
    fields = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "n_rare"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned, (keys, counts, best) = _aligned(*tokenizers.value), frequent.value
        row = TaskContext.get().partitionId() << 40
        values = np.zeros((0, len(fields)), np.int64)
        rare: list[np.ndarray] = []

        def extend() -> None:
            """Sum up the pairs of chunks learnt since the last time."""
            nonlocal values
            done = len(values)
            if done == len(aligned.ends):
                return
            first = aligned.ends[done - 1] if done else 0
            pairs, lengths = aligned.pairs[first:], np.diff(aligned.ends[done:], prepend=first)
            chunk, at = np.repeat(np.arange(len(lengths)), lengths), np.minimum(np.searchsorted(keys[:-1], pairs), len(keys) - 1)
            known = keys[at] == pairs
            per_chunk = lambda chosen, weights: np.bincount(chunk[chosen], weights=weights, minlength=len(lengths)).astype(np.int64)
            n_rare = per_chunk(~known, None)
            own = np.column_stack([aligned.numbers[done:], lengths, per_chunk(known, best[at[known]]), per_chunk(known, counts[at[known]]), n_rare])
            rare.extend(np.split(pairs[~known], np.cumsum(n_rare[:-1])))
            values = np.concatenate([values, own])

        for batch, texts in _texts(batches, aligned):
            values, rare = values[: min(len(values), REMEMBERED)], rare[:REMEMBERED]
            rows, digests, left = [], [], []
            for parts in texts:
                extend()
                sums, digest, others = np.zeros(len(fields), np.int64), hashlib.sha256(), []
                for i, part in enumerate(parts):
                    sums += values[part].sum(axis=0)
                    digest.update(b";" * (i > 0) + b";".join(map(aligned.groups.__getitem__, part.tolist())))
                    others += [rare[j] for j in part[values[part, 6] > 0].tolist()]
                rows.append(sums)
                digests.append(digest.hexdigest() if parts else "")
                left.append(np.concatenate(others) if others else None)
            sums = np.array(rows).reshape(-1, len(fields))
            arrays = [pa.array(range(row, row + len(rows)), pa.int64()), batch.column("doc"), *[pa.array(sums[:, i]) for i in range(len(fields))]]
            row += len(rows)
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(digests), pa.array(left, pa.list_(pa.int64()))], ["row", "doc", *fields, "groups_sha256", "rare"])

    schema = f"row long, doc {id_type}, {', '.join(f'{f} long' for f in fields)}, groups_sha256 string, rare array<long>"
    scored = stored(docs.mapInArrow(score, schema), "aligned")
    links = scored.where("rare is not null").select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times"))
    rest = links.join(pairs, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_count"))
    added = scored.join(rest, "row", "left")
    return added.select(
        F.col("doc").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256",
    )
