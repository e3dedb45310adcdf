"""Streams stopped and restarted over slices of the stored tables end where the batch jobs do."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from homeledger.operators import crawl
from homeledger.operators import analytics
from homeledger.schema import LISTING_BATCHES_SCHEMA, LISTING_COLUMNS, RESULT_PAGES_SCHEMA
from homeledger.sources.tables import read_table
from homeledger.streaming import jobs as S


def land(df, folder, order_col, slices):
    """Write a table as numbered slice files, in ``order_col`` order, into a landing folder."""
    ranked = df.withColumn("_slice", F.ntile(slices).over(Window.orderBy(order_col)))
    for i in range(1, slices + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/staging-{i}")
    return [f"{folder}/staging-{i}" for i in range(1, slices + 1)]


def publish(spark, staged, landing, upto):
    """Expose the first ``upto`` slices to the stream (one file each)."""
    for i, path in enumerate(staged[:upto], start=1):
        target = f"{landing}/slice-{i:03d}.parquet"
        if not os.path.exists(target):
            files = [f for f in os.listdir(path) if f.endswith(".parquet")]
            os.link(os.path.join(path, files[0]), target)


def run_twice(spark, staged, landing, start):
    """Run the stream over half the slices, stop, publish the rest, restart from the checkpoint."""
    os.makedirs(landing, exist_ok=True)
    publish(spark, staged, landing, len(staged) // 2)
    for q in start():
        q.awaitTermination()
    publish(spark, staged, landing, len(staged))
    for q in start():
        q.awaitTermination()


def _as_list(q):
    return q if isinstance(q, list) else [q]


def test_price_stats_stream(spark, sf001, scratch_dir):
    batches = read_table(spark, sf001, "listing_batches")
    staged = land(batches, f"{scratch_dir}/staged", "ingested_at", 4)
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/stats"

    def start():
        rows = S.read_stream(spark, landing, LISTING_BATCHES_SCHEMA, max_files_per_trigger=1)
        return _as_list(S.start_price_stats(rows, out, f"{scratch_dir}/ckpt"))

    run_twice(spark, staged, landing, start)
    got = {r.bedrooms: (r.rows, r.min, r.max, round(r.mean, 6)) for r in S.read_price_stats(spark, out).collect()}
    valid = batches.filter(F.col("price").isNotNull() & F.col("bedrooms").isNotNull())
    want = {
        r.bedrooms: (r.rows, r.min, r.max, round(r.mean, 6))
        for r in analytics.price_stats(valid).join(valid.groupBy("bedrooms").agg(F.count(F.lit(1)).alias("rows")), "bedrooms").collect()
    }
    assert got == want


def test_snapshot_stream_exactly_once(spark, sf001, scratch_dir):
    batches = read_table(spark, sf001, "listing_batches")
    staged = land(batches, f"{scratch_dir}/staged", "ingested_at", 4)
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/snap"

    def start():
        rows = S.read_stream(spark, landing, LISTING_BATCHES_SCHEMA, max_files_per_trigger=1)
        return S.start_daily_snapshots(rows, root, f"{root}-rejects", f"{scratch_dir}/ckpt")

    run_twice(spark, staged, landing, start)
    got = S.read_streamed_snapshots(spark, root)
    valid = batches.filter(" AND ".join(f"{c} IS NOT NULL" for c in ["id", "price", "bedrooms", "bathrooms", "livingrooms"]))
    want = valid.select(F.col("run_date").alias("snapshot_date"), *LISTING_COLUMNS[:-1]).withColumn(
        "finger_print", F.concat("id", F.col("price").cast("string"))
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_page_ingest_stream_matches_batch(spark, odd, scratch_dir):
    pages = read_table(spark, odd, "result_pages")
    staged = land(pages, f"{scratch_dir}/staged", "fetched_at", 3)
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/pages"

    def start():
        rows = S.read_stream(spark, landing, RESULT_PAGES_SCHEMA, max_files_per_trigger=1)
        return _as_list(S.start_page_ingest(rows, f"{root}/parsed", f"{root}/rejects", f"{scratch_dir}/ckpt"))

    run_twice(spark, staged, landing, start)
    streamed = S.listings_from_parsed(spark, f"{root}/parsed")
    batch = crawl.ingest_pages(crawl.crawl(pages), on_error="quarantine").good
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
