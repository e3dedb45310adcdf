"""Rolling counts of distinct listings against exact ones, and summaries that take late rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

from homeledger.jobs.lifecycle import rolling_distinct_listings
from homeledger.session import fresh_path
from homeledger.sources import day_sketches


def test_within_five_percent(spark, sf001):
    ids = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/listing_batches.parquet").select("run_date", "id").collect():
        ids[r.run_date].add(r.id)
    got = {r.run_date: r for r in rolling_distinct_listings(spark, sf001).collect()}
    assert set(got) == set(ids)
    for day, row in got.items():
        for days, estimate in ((7, row.listings_7), (28, row.listings_28)):
            exact = len(set().union(*(ids[day - timedelta(days=k)] for k in range(days) if day - timedelta(days=k) in ids)))
            assert abs(estimate - exact) <= 0.05 * exact


def test_a_late_row_changes_only_its_date(spark):
    """Made-up batches; the second one brings a late row, and comes twice."""
    day, root = date(2026, 3, 2), fresh_path(spark, "day-sketches")
    rows = lambda *pairs: spark.createDataFrame([(day + timedelta(days=d), i) for d, i in pairs], "run_date date, id string")
    day_sketches.add_batch(rows((0, "a"), (0, "b"), (10, "a")), root)
    before = {r.run_date: bytes(r.ids) for r in day_sketches.read_sketches(spark, root).collect()}
    for _ in range(2):
        day_sketches.add_batch(rows((0, "c")), root)
    stored = day_sketches.read_sketches(spark, root)
    assert stored.count() == 2 and {r.run_date: bytes(r.ids) for r in stored.collect()}[day + timedelta(days=10)] == before[day + timedelta(days=10)]
    got = {(r.run_date - day).days: (r.listings_7, r.listings_28) for r in day_sketches.rolling_distinct(stored).collect()}
    assert got == {0: (3, 3), 10: (1, 3)}
