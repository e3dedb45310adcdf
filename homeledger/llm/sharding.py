"""Assignment of documents to shards of nearly equal size, with equal texts kept together.

A hash of the text orders the documents and cuts them into at most
``ATOMIC_GROUPS`` groups that are never split.  The smallest capacity with
which consecutive groups fill the wanted number of shards is found by binary
search; the shards are then cut as evenly as that capacity allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import stored

#: Groups of texts that stay whole; the driver holds one size for each.
ATOMIC_GROUPS = 1 << 16
#: Added to each document's text for what is stored beside it.
ROW_BYTES = 16
#: Rows that are numbered together in one task, about.
NUMBERED_ROWS = 50_000


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which ``shards`` runs of consecutive sizes hold all of them."""
    total = [0, *accumulate(sizes)]

    def enough(capacity: int) -> bool:
        return len(greedy_cuts(total, 0, capacity, shards)) <= shards

    low, high = max([0, *sizes, -(-total[-1] // shards)]), total[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if enough(middle) else (middle + 1, high)
    return low


def greedy_cuts(total: list[int], start: int, capacity: int, most: int) -> list[int]:
    """Where each run ends if it takes all it can; stops after ``most`` + 1 runs."""
    ends: list[int] = []
    while start < len(total) - 1 and len(ends) <= most:
        start = bisect_right(total, total[start] + capacity) - 1
        ends.append(start)
    return ends


def even_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each of ``shards`` runs begins: none exceeds the smallest capacity, and all are near the mean."""
    total, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    starts, at = [0], 0
    for left in range(shards - 1, 0, -1):
        goal = total[at] + (total[-1] - total[at]) / (left + 1)
        most = bisect_right(total, total[at] + capacity) - 1
        end = max(at, min(bisect_left(total, goal), most))
        if end > at and goal - total[end - 1] < total[end] - goal:
            end -= 1
        if len(greedy_cuts(total, end, capacity, left)) > left:
            end = most
        starts.append(end)
        at = end
    return starts


def shard_documents(documents: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards, numbered from 0.

    Returned per row: the id, ``size`` (UTF-8 bytes of the text plus
    ``ROW_BYTES``), ``text_crc32``, ``shard`` and ``slot``, the row's place in
    its shard, gapless from 0.  Equal texts share a shard; a text so common
    that its copies exceed the mean makes that shard larger.

    A null text counts as empty but forms a group of its own.  Rows with null
    or repeated ids are placed like any other.  Other columns are not read.
    """
    text = F.col(text_col)
    rows = stored(
        documents.select(
            F.col(id_col).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 48).cast("int").alias("atom"),
        ),
        "document-sizes",
    )
    groups = rows.groupBy("atom").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("atom").collect()
    starts = even_cuts([g.size for g in groups], shards)
    first = [groups[i].atom if i < len(groups) else ATOMIC_GROUPS for i in starts[1:]]
    shard = reduce(add, [(F.col("atom") >= a).cast("int") for a in first], F.lit(0))

    parts = 1 + sum(g.n for g in groups) // (shards * NUMBERED_ROWS)
    placed = rows.withColumns({"shard": shard, "part": F.pmod(F.xxhash64("id", "atom"), F.lit(parts)).cast("int")})
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32"))
    return placed.join(bases, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("base") + place - 1).alias("slot")
    )
