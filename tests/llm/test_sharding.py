"""Shards: the capacity against all ways to cut, and the promises for each row."""

import random
import zlib
from itertools import combinations

from homeledger.llm.sharding import even_cuts, shard_documents, smallest_capacity


def test_smallest_capacity_equals_all_ways_to_cut():
    rng = random.Random(5)
    for _ in range(150):
        sizes = [rng.choice([0, 1, 3, 9, 40]) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        largest = lambda cuts: max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
        best = min(largest(sorted(c)) for c in combinations([*range(len(sizes) + 1)] * (shards - 1), shards - 1))
        assert smallest_capacity(sizes, shards) == best
        assert largest(even_cuts(sizes, shards)[1:]) == best


def test_every_row_has_a_place(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(None, None), (None, ""), (7, "é"), (7, "é")], docs.schema)
    texts = sorted(((r.doc_id or -1), r.text) for r in docs.union(odd).collect() if r.text is not None)
    out = shard_documents(docs.union(odd), shards=8).collect()
    assert len(out) == len(texts) + 1
    by_shard = {}
    for r in out:
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(8))
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    sizes = [sum(r.size for r in own) for own in by_shard.values()]
    assert max(sizes) < 1.1 * sum(sizes) / 8 and min(sizes) > 0.9 * sum(sizes) / 8
    assert sorted((r.size, r.text_crc32) for r in out) == sorted([(16, 0)] + [(len(t.encode()) + 16, zlib.crc32(t.encode())) for _, t in texts])
    where = {}
    for r in out:
        assert where.setdefault((r.size, r.text_crc32), r.shard) == r.shard or r.size == 16
    assert shard_documents(docs.limit(0)).count() == 0
