"""Streaming jobs run over the stored tables as a stream source, to completion.

Each job streams one table with Spark's file source, processes everything
available (``availableNow``), and returns the resulting table read back.
The checkpoint, output and quarantine folders are fresh folders under the
session's shared root; in production they are fixed paths so that a
restarted query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.schema import LISTING_BATCHES_SCHEMA, RESULT_PAGES_SCHEMA
from homeledger.session import fresh_path
from homeledger.sources import history as hist
from homeledger.sources.tables import read_table, table_path
from homeledger.streaming import jobs as S


def _stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    # A glob pattern lets the file source stream a single stored table file.
    return S.read_stream(spark, table_path(folder, name) + "*", schema)


def _finish(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def stream_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-bedroom row count and price range and mean, kept up to date as batch rows stream in."""
    out = fresh_path(spark, "stream-stats")
    _finish(S.start_price_stats(_stream(spark, folder, "listing_batches", LISTING_BATCHES_SCHEMA), out, f"{out}-checkpoint"))
    return S.read_price_stats(spark, out)


STREAM_PRICE_STATS_SQL = """
SELECT bedrooms, count(*) AS rows, min(price) AS min, max(price) AS max, avg(price) AS mean
FROM listing_batches WHERE price IS NOT NULL AND bedrooms IS NOT NULL GROUP BY bedrooms
"""


def stream_daily_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving batch rows written into dated snapshots under their own run date."""
    root = fresh_path(spark, "stream-snapshots")
    rows = _stream(spark, folder, "listing_batches", LISTING_BATCHES_SCHEMA)
    _finish(S.start_daily_snapshots(rows, root, f"{root}-rejects", f"{root}-checkpoint"))
    return S.read_streamed_snapshots(spark, root)


STREAM_DAILY_SNAPSHOTS_SQL = """
SELECT run_date AS snapshot_date, id, listing_title, description, listed_date, address, price, bedrooms, bathrooms,
  livingrooms, terms, id || CAST(price AS VARCHAR) AS finger_print
FROM listing_batches
WHERE id IS NOT NULL AND price IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND livingrooms IS NOT NULL
"""


def stream_merge_history(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving batch rows merged into a copy of the history; one row per listing price in the result."""
    root = fresh_path(spark, "stream-history")
    original = read_table(spark, folder, "listing_history")
    hist.create_history(original, root)
    rows = _stream(spark, folder, "listing_batches", LISTING_BATCHES_SCHEMA)
    _finish(S.start_history_merge(rows, root, f"{root}-rejects", f"{root}-checkpoint"))
    pairs = hist.read_history(spark, root).groupBy("id", "price").agg(F.min("finger_print").alias("finger_print"))
    known = original.select("id", "price").distinct().withColumn("known", F.lit(True))
    return pairs.join(known, ["id", "price"], "left").select(
        "id", "price", "finger_print", F.col("known").isNull().alias("added")
    )


def stream_ingest_result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Result pages parsed as they arrive, ending at the same listings as the batch ingest."""
    root = fresh_path(spark, "stream-pages")
    pages = _stream(spark, folder, "result_pages", RESULT_PAGES_SCHEMA)
    _finish(S.start_page_ingest(pages, f"{root}/parsed", f"{root}/rejects", f"{root}/checkpoint"))
    return S.listings_from_parsed(spark, f"{root}/parsed")
