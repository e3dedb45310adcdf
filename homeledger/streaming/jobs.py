"""Structured Streaming versions of the ingest, snapshot, merge and statistics jobs.

Each stream keeps its progress in a checkpoint folder, so a stopped query
restarted with the same folder neither loses nor repeats a slice:

* statistics use Spark's stateful streaming aggregation (state in the checkpoint);
* snapshots use the Parquet file sink, whose commit log makes output exactly-once;
* history merges and page ingestion use ``foreachBatch``; each micro-batch
  commits its output under its batch id and readers keep the latest
  attempt of each batch, so a slice replayed after a stop neither adds to nor
  deletes what an earlier attempt wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.operators import crawl as crawl_ops
from homeledger.operators import extraction as X
from homeledger.operators import records
from homeledger.schema import LISTING_COLUMNS
from homeledger.sources import history as hist
from homeledger.sources.attempts import read_latest_attempts, write_attempt


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet rows under ``schema`` from a folder (or a glob of files)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- statistics ---------------------------------------------------------------


def price_stats_stream(rows: DataFrame) -> DataFrame:
    """Running rows, min, max and mean price per bedroom count; late rows count whenever they arrive."""
    valid = rows.filter(F.col("price").isNotNull() & F.col("bedrooms").isNotNull())
    return valid.groupBy("bedrooms").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
        F.sum(F.col("price").cast("decimal(38,0)")).alias("total"),
    )


def start_price_stats(rows: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep per-bedroom statistics up to date in ``out``; each micro-batch writes the full table under its id."""

    def write(df: DataFrame, batch_id: int):
        write_attempt(df, out, "batch_id", batch_id)

    return _run(price_stats_stream(rows).writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def read_price_stats(spark: SparkSession, out: str) -> DataFrame:
    """The statistics as of the latest completed micro-batch."""
    df = read_latest_attempts(spark, out)
    latest = df.agg(F.max("batch_id")).scalar()
    return df.filter(F.col("batch_id") == latest).select(
        "bedrooms", "rows", "min", "max", (F.col("total").cast("double") / F.col("rows")).alias("mean")
    )


# --- snapshots ----------------------------------------------------------------


def snapshot_rows(rows: DataFrame) -> records.Split:
    """Valid rows under their run date's snapshot date; bad_type rows apart."""
    split = records.conform_listings(rows, on_error="quarantine", keep=["run_date"])
    good = split.good.withColumnRenamed("run_date", "snapshot_date")
    return records.Split(good, split.rejects)


def start_daily_snapshots(rows: DataFrame, root: str, rejects_root: str, checkpoint: str, available_now: bool = True):
    """Stream rows into dated Parquet snapshots; a late row joins its own run date's snapshot.

    Two file-sink queries share the source: valid rows to ``root``
    partitioned by ``snapshot_date``, rejects to ``rejects_root``.
    """
    split = snapshot_rows(rows)
    good = split.good.writeStream.format("parquet").option("path", root).partitionBy("snapshot_date")
    bad = split.rejects.writeStream.format("parquet").option("path", rejects_root)
    return [_run(good, f"{checkpoint}/snapshots", available_now), _run(bad, f"{checkpoint}/rejects", available_now)]


def read_streamed_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).select("snapshot_date", *LISTING_COLUMNS)


# --- history merge ------------------------------------------------------------


def start_history_merge(rows: DataFrame, history_root: str, rejects_root: str, checkpoint: str, available_now: bool = True):
    """Merge each arriving slice into the history, inserting only unseen fingerprints.

    A slice replayed after a stop sees its own earlier inserts in the
    history and inserts nothing more.
    """

    def merge(df: DataFrame, batch_id: int):
        df.persist()
        try:
            split = records.conform_listings(df, on_error="quarantine")
            write_attempt(split.rejects, rejects_root, "batch_id", batch_id)
            hist.merge_history(split.good, history_root, label=f"stream-{batch_id}")
        finally:
            df.unpersist()

    return _run(rows.writeStream.foreachBatch(merge), checkpoint, available_now)


# --- page ingestion -----------------------------------------------------------

PARSED_KEEP = ("search_id", "page_no", "url", "fetched_at", "html")


def start_page_ingest(pages: DataFrame, parsed_root: str, rejects_root: str, checkpoint: str, available_now: bool = True):
    """Parse result pages as they arrive into a store of parsed pages; quarantine bad pages and cards.

    The parse, the costly step, runs once per arriving page.  Each slice's
    output is committed under its ``batch_id``.
    """

    def ingest(df: DataFrame, batch_id: int):
        stored = write_attempt(X.parse_result_pages(df, keep=PARSED_KEEP), parsed_root, "batch_id", batch_id)
        page_rej = stored.select(
            "search_id", "page_no", "fetched_at", F.lit(None).cast("bigint").alias("card_pos"),
            F.lit(None).cast("string").alias("id"), X.page_error(stored).alias("error"),
        ).filter(F.col("error").isNotNull())
        cards = X.explode_cards(stored.filter(X.page_error(stored).isNull()))
        card_rej = records.clean_cards(cards, extra=("fetched_at",)).filter(F.col("error").isNotNull()).select(
            "search_id", "page_no", "fetched_at", "card_pos", "id", "error"
        )
        write_attempt(page_rej.unionByName(card_rej), rejects_root, "batch_id", batch_id)

    return _run(pages.writeStream.foreachBatch(ingest), checkpoint, available_now)


def listings_from_parsed(spark: SparkSession, parsed_root: str) -> DataFrame:
    """The ingested listings over every page parsed so far: latest fetch per page, crawl prefix, valid cards."""
    parsed = read_latest_attempts(spark, parsed_root).drop("batch_id")
    c = crawl_ops.crawl_parsed(crawl_ops.latest_parsed(parsed))
    return crawl_ops.ingest_pages(c, on_error="quarantine").good
