"""Packing of tokenized documents into fixed-length training sequences.

Lengths fall into reciprocal classes: class k holds pieces of at most 1/k of
the capacity and fills each sequence with exactly k of them.  Because documents
may be cut, most pieces are cut to exactly 1/k, so full sequences hold next to
no padding.  Every task fills its own sequences, which needs no shuffle.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_tokens import encoder
from .hashing import slices

#: Remainders from this share of the capacity on are cut to exact reciprocal lengths.
CUT_SHARE = 16
#: Chunks of text whose ids a task remembers; the most frequent ones come early.
REMEMBERED = 100_000
_SEGMENT = 1 << 20
# White space as every Unicode-aware split pattern sees it; four control characters are left out on purpose.
_WHITE = r"[^\S\x1c-\x1f]"
# Letters end a token before punctuation and white space, so common words are met again in one form.
_CHUNK = re.compile(rf"{_WHITE}*[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,;:!?\s]|\Z)|{_WHITE}*[\S\x1c-\x1f]+|{_WHITE}+")
_CUT = re.compile(rf"(?<=[\S\x1c-\x1f])(?={_WHITE})")
_PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class _Encoder(dict):
    """Token ids, as little-endian unsigned 32-bit bytes, of each chunk of text.

    No byte-level BPE token spans the end of a word followed by white space,
    so the ids of a text are those of its chunks, one after the other.  Names of
    special tokens hold no white space and stand for those tokens.
    """

    def __init__(self, definition: str) -> None:
        self.ids = encoder(definition, special=True)

    def __missing__(self, chunk: str) -> bytes:
        ids = self[chunk] = array("I", self.ids(chunk)).tobytes()
        return ids

    def forget(self) -> None:
        """Keep the chunks met first."""
        for chunk in list(islice(self, REMEMBERED, None)):
            del self[chunk]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text; texts longer than a segment are worked on piece by piece."""
        for text in texts:
            yield b"".join(self._segments(text or ""))
        self.forget()

    def _segments(self, text: str) -> Iterator[bytes]:
        lo = 0
        while lo < len(text):
            cut = _CUT.search(text, lo + _SEGMENT) if len(text) - lo > _SEGMENT else None
            hi = cut.start() if cut else len(text)
            yield b"".join(map(self.__getitem__, _CHUNK.findall(text, lo, hi)))
            lo = hi
            if len(text) > _SEGMENT:
                self.forget()


def _cuts(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Cut a document's tokens into (length, class) pieces."""
    for _ in range(length // capacity):
        yield capacity, 1
    rest = length % capacity
    while rest * CUT_SHARE >= capacity:
        share = -(-capacity // rest)
        yield capacity // share, share
        rest -= capacity // share
    if rest:
        yield rest, capacity // rest


class _Sequences:
    """One task's open sequences, by class."""

    def __init__(self, capacity: int, first: int) -> None:
        self.capacity, self.next = capacity, first
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.next, offset)
            offset += piece[2]
        self.next += 1

    def add(self, piece: tuple, share: int) -> Iterator[tuple]:
        held = self.open[share]
        held.append(piece)
        if len(held) == share:
            del self.open[share]
            yield from self._close(held)

    def finish(self) -> Iterator[tuple]:
        """Put what unfilled sequences hold together, longest pieces first."""
        bins: list[list] = []
        for piece in sorted((p for held in self.open.values() for p in held), key=lambda p: -p[2]):
            at = next((b for b in bins if b[0] + piece[2] <= self.capacity), None)
            if at is None:
                bins.append(at := [0, []])
            at[0] += piece[2]
            at[1].append(piece)
        for _, pieces in bins:
            yield from self._close(pieces)


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 1024, separator: int = 0,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Pack every document's token ids, each followed by ``separator``, into sequences of ``capacity`` ids.

    One row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``doc_tokens`` (all its ids, separator included),
    ``sequence_id`` and ``offset`` (ids before the piece in the sequence);
    with ``with_ids`` also ``token_ids``.  Each id lies in exactly one piece.

    Null and empty texts consist of the separator alone.  Rows with a null or
    repeated id are packed like any other.  Columns besides the id and the
    text are not read.  An empty table gives no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([separator], dtype="<u4").tobytes()
    id_type = documents.schema[id_col].dataType.simpleString()
    schema = f"doc {id_type}, {_PIECE}" + ", token_ids array<int>" * with_ids
    names = [x.split()[0] for x in schema.split(", ")]

    def batch_of(rows: list[tuple], doc_type: pa.DataType) -> pa.RecordBatch:
        doc, start, length, ids, total, sequence, offset = zip(*rows) if rows else [()] * 7
        crcs = [x if isinstance(x, int) else zlib.crc32(x) for x in ids]
        columns = [pa.array(doc, doc_type)] + [pa.array(x, pa.int64()) for x in (start, length, crcs, total, sequence, offset)]
        if with_ids:
            columns.append(pa.array([np.frombuffer(x, dtype="<u4").astype(np.int32) for x in ids], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(columns, names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The task's own: Spark reuses its Python workers, and later stages need their memory.
        encode = _Encoder(definition.value).encode
        bins = _Sequences(capacity, TaskContext.get().partitionId() << 40)
        doc_type = pa.int64()
        for batch in slices(batches, "text"):
            doc_type, rows = batch.column("doc").type, []
            for doc, ids in zip(batch.column("doc").to_pylist(), encode(batch.column("text").to_pylist())):
                data = ids + end
                total, start = len(data) // 4, 0
                for length, share in _cuts(total, capacity):
                    ids = data[4 * start : 4 * (start + length)]
                    rows += bins.add((doc, start, length, ids if with_ids else zlib.crc32(ids), total), share)
                    start += length
            yield batch_of(rows, doc_type)
        yield batch_of(list(bins.finish()), doc_type)

    docs = documents.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    return docs.mapInArrow(pack, schema).withColumnRenamed("doc", id_col)
