"""Hashes of words, lines and word shingles, taken from whole Arrow text columns at once.

Every hash is a polynomial over the bytes of a span, modulo 2**64, finished
with a bit mixer.  One running sum over the bytes gives the hash of any span
in constant time, so no Python string is ever built for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; longer spans are joined from their parts.
PIECE = 1 << 17
#: Text bytes that one step of a task works on (a longer single text is taken alone).
SLICE_BYTES = 2 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(20_260_301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _LETTERS.copy()
_FOLDED[65:91] = _LETTERS[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power_tables() -> list[np.ndarray]:
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(PIECE + 1, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.cumprod(table, dtype=np.uint64))
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = _LETTERS) -> np.ndarray:
    """Hashes of the byte spans ``[start, end)``, which lie in order and don't overlap."""
    up, down = _power_tables()
    out = np.zeros(len(starts), dtype=np.uint64)
    for lo in range(0, len(data), PIECE):
        hi = min(lo + PIECE, len(data))
        first, last = np.searchsorted(ends, lo, "right"), np.searchsorted(starts, hi, "left")
        if first >= last:
            continue
        total = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(letters[data[lo:hi]] * up[: hi - lo], out=total[1:])
        s, e = np.maximum(starts[first:last], lo) - lo, np.minimum(ends[first:last], hi) - lo
        part = (total[e] - total[s]) * down[s]
        if starts[first] < lo:
            part[:1] *= np.uint64(pow(_BASE, int(lo - starts[first]), 1 << 64))
        out[first:last] += part
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word (a run without ASCII white space), and each text's first word."""
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    starts[first] = inside[first]
    ends[last] = inside[last]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and each text's first word (one more entry than texts)."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(data, starts, ends, _FOLDED), first


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the text that each run lies in.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), runs)
    start = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + first[text]
    left = first[text + 1] - start
    out = np.zeros(len(text), dtype=np.uint64)
    for k in range(size):
        use = left > k
        word = words[np.minimum(start + k, max(len(words) - 1, 0))] if len(words) else words
        out += np.where(use, word * np.uint64(pow(_BASE, k + 1, 1 << 64)), np.uint64(k + 1))
    return mix(out), text


def distinct_sets(shingles: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in ascending order, and where each text's set begins (one more entry)."""
    bounds = np.searchsorted(text, np.arange(texts + 1))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        shingles[lo:hi].sort()
    keep = np.ones(len(shingles), dtype=bool)
    keep[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into pieces whose texts hold about ``limit`` bytes, so memory stays bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1]
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi
