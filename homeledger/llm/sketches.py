"""Fixed-size counts of hashed keys, gathered over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

COUNTERS = 1 << 22
_PARTS = 64
_SCHEMA = "part int, counts binary"


def count_keys(df: DataFrame, keys: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]) -> np.ndarray:
    """How often each of ``COUNTERS`` classes of hashed keys occurs.

    ``keys`` turns a task's record batches into arrays of 64-bit hashes.  Every
    task sends one array of counters whatever its number of rows, the arrays
    are added part by part on the executors, and the driver receives
    ``COUNTERS`` numbers.
    """
    width = COUNTERS // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.uint32)
        for hashes in keys(batches):
            for lo in range(0, len(hashes), COUNTERS):
                total += np.bincount(counter_of(hashes[lo : lo + COUNTERS]), minlength=COUNTERS).astype(np.uint32)
        for part in range(_PARTS):
            own = total[part * width : (part + 1) * width]
            if own.any():
                yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([own.tobytes()])], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = sums.setdefault(part, np.zeros(width, dtype=np.uint64))
                own += np.frombuffer(counts, dtype=np.uint32)
        for part, own in sums.items():
            data = np.minimum(own, (1 << 32) - 1).astype(np.uint32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([data])], ["part", "counts"])

    out = np.zeros(COUNTERS, dtype=np.uint32)
    for part, counts in df.mapInArrow(count, _SCHEMA).repartition("part").mapInArrow(add, _SCHEMA).collect():
        out[part * width : (part + 1) * width] = np.frombuffer(bytes(counts), dtype=np.uint32)
    return out


def counter_of(hashes: np.ndarray) -> np.ndarray:
    """The counter that each 64-bit hash belongs to."""
    return (hashes >> np.uint64(42)).astype(np.int64)
