"""History merges, snapshots, de-duplication, replays and the serving tables."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from homeledger.schema import LISTING_SCHEMA
from homeledger.sources import commits as commits_module
from homeledger.sources import snapshots
from homeledger.sources.attempts import read_latest_attempts
from homeledger.sources.tables import SchemaMismatchError, read_declared


def rec(id_, price, desc="d"):
    return (id_, "t", desc, "2024-01-01", "a", price, 1, 1, 0, "[]", f"{id_}{price}")


def frame(spark, rows):
    return spark.createDataFrame(rows, LISTING_SCHEMA)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Make the next write stop once its rows are stored and before its commit is recorded."""

    class Stopped(Exception):
        pass

    def attempt(call):
        def stop(*_):
            raise Stopped

        with monkeypatch.context() as patch:
            # The record is read for the commit's number after the rows were stored.
            patch.setattr(commits_module, "next_number", stop)
            with pytest.raises(Stopped):
                call()

    return attempt


def test_stopped_upsert_leaves_the_current_table(spark, sf0001, scratch_dir, stop_before_commit):
    from homeledger.sources.current import read_current, upsert_batch
    from homeledger.sources.tables import read_table

    batches = read_table(spark, sf0001, "listing_batches")
    root = os.path.join(scratch_dir, "current")
    before = upsert_batch(batches, root).count()
    stop_before_commit(lambda: upsert_batch(batches.limit(1), root))
    assert read_current(spark, root).count() == before


def _batch_rows(spark):
    rows = []
    for day, items in [(2, [("a", 1), ("b", 2)]), (3, [("a", 1), ("c", 3), ("c", 3)]), (4, [("a", 7), ("c", 3), ("d", None)])]:
        for i, (id_, price) in enumerate(items):
            rows.append((dt.date(2026, 3, day), 1, 1, i, id_, "t", "d", "", "a", price, 1, 1, 0, "[]"))
    return spark.createDataFrame(
        rows,
        "run_date date, search_id bigint, page_no bigint, card_pos bigint, id string, listing_title string, "
        "description string, listed_date string, address string, price bigint, bedrooms bigint, bathrooms bigint, "
        "livingrooms bigint, terms string",
    )


def test_snapshot_rerun_replaces_one_date(spark, scratch_dir):
    root = os.path.join(scratch_dir, "snap")
    pos = "search_id bigint, page_no bigint, card_pos bigint, "
    schema = pos + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields)
    first = spark.createDataFrame([(1, 1, 0, *rec("a", 1)), (1, 1, 1, *rec("b", 1))], schema)
    other = spark.createDataFrame([(1, 1, 0, *rec("z", 1))], schema)
    snapshots.write_snapshot(first, root, "2026-03-02")
    snapshots.write_snapshot(other, root, "2026-03-03")
    again = snapshots.write_snapshot(spark.createDataFrame([(1, 1, 0, *rec("c", 1))], schema), root, "2026-03-02")
    assert [r.id for r in again.collect()] == ["c"]
    snapshots.write_snapshot(spark.createDataFrame([], schema), root, "2026-03-02")
    everything = snapshots.read_snapshots(spark, root).collect()
    assert sorted((str(r.snapshot_date), r.id) for r in everything) == [("2026-03-02", "c"), ("2026-03-03", "z")]


def test_declared_schema_is_enforced(spark, scratch_dir):
    path = os.path.join(scratch_dir, "pages")
    spark.createDataFrame([(1, "1", "u", "h", dt.datetime(2026, 1, 1))], "search_id bigint, page_no string, url string, html string, fetched_at timestamp").write.parquet(path)
    from homeledger.schema import RESULT_PAGES_SCHEMA

    with pytest.raises(SchemaMismatchError):
        read_declared(spark, path, RESULT_PAGES_SCHEMA)


def test_the_latest_attempt_counts_even_without_rows(spark, scratch_dir):
    from homeledger.sources.attempts import read_latest_attempts, write_attempt

    root = os.path.join(scratch_dir, "out")
    write_attempt(spark.createDataFrame([(1,), (2,)], "v int"), root, "batch_id", 0)
    write_attempt(spark.createDataFrame([(3,)], "v int"), root, "batch_id", 1)
    # A replay of batch 0 takes the place of its first attempt.
    write_attempt(spark.createDataFrame([(1,), (2,), (2,)], "v int"), root, "batch_id", 0)
    got = sorted((r.batch_id, r.v) for r in read_latest_attempts(spark, root).collect())
    assert got == [(0, 1), (0, 2), (0, 2), (1, 3)]
    write_attempt(spark.createDataFrame([], "v int"), root, "batch_id", 0)
    assert [(r.batch_id, r.v) for r in read_latest_attempts(spark, root).collect()] == [(1, 3)]


def test_current_table_upserts_in_any_order(spark, sf0001, scratch_dir):
    import random

    from homeledger.sources.current import read_current, upsert_batch
    from homeledger.sources.tables import read_table

    batches = read_table(spark, sf0001, "listing_batches")
    dates = [r.run_date for r in batches.select("run_date").distinct().collect()]
    random.Random(7).shuffle(dates)
    root = os.path.join(scratch_dir, "current")
    for d in dates[:5]:
        upsert_batch(batches.filter(F.col("run_date") == d), root)
    upsert_batch(batches.filter(F.col("run_date").isin(dates[5:])), root)
    upsert_batch(batches.filter(F.col("run_date") == dates[0]), root)  # the same batch again
    one_by_one = read_current(spark, root)
    at_once = upsert_batch(batches, os.path.join(scratch_dir, "at-once"))
    assert one_by_one.count() == at_once.count()
    assert one_by_one.exceptAll(at_once).count() == 0 and at_once.exceptAll(one_by_one).count() == 0
