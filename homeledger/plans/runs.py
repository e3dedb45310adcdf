"""Whole runs: one day's pages to listings, snapshot, history and staging; history upkeep.

These compose the operators and sources into the steps a scheduled run
takes.  Each step reads its inputs afresh from storage, so a rerun after a
stop starts from what was committed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import crawl as crawl_ops
from homeledger.operators import extraction as X
from homeledger.operators import quality
from homeledger.operators import records
from homeledger.schema import LISTING_COLUMNS, POSITION_COLUMNS
from homeledger.sources import history as hist
from homeledger.sources import serving, snapshots
from homeledger.sources.attempts import read_latest_attempts, write_attempt
from homeledger.sources.commits import commit

log = logging.getLogger(__name__)


@dataclass
class RunReport:
    """What a run shows about a table it wrote: shape, column names and a preview."""

    row_count: int
    columns: list[str]
    preview: list[tuple]

    @staticmethod
    def of(df: DataFrame, n: int = 5) -> "RunReport":
        profile = quality.profile_table(df).first()
        rows = [tuple(r) for r in df.limit(n).collect()]
        report = RunReport(profile["row_count"], list(profile["columns"]), rows)
        log.info("rows=%d columns=%s preview=%s", report.row_count, report.columns, report.preview)
        return report


@dataclass
class DailyRun:
    """What a daily run wrote, each read back from storage: history inserts, the day's snapshot,
    its quarantined pages and cards, and why the staging load was skipped (None when it ran).

    ``reports`` shows the snapshot, history, serving and staging tables after the run; ``probe``
    says whether the serving table exists, whether it is empty, and some of its ids."""

    inserted: DataFrame
    snapshot: DataFrame
    rejects: DataFrame
    staging_error: str | None
    reports: dict[str, RunReport]
    probe: Row


def daily_run(
    pages: DataFrame,
    day,
    history_root: str,
    snapshot_root: str,
    quarantine_root: str,
    serving_table: str,
    staging_table: str,
    serving_location: str | None = None,
    staging_location: str | None = None,
    selectors: X.ListingPageSelectors = X.DEFAULT_SELECTORS,
) -> DailyRun:
    """One day's run: pages fetched on ``day`` (UTC) become listings, a snapshot, history inserts and a staging load.

    Rejected pages and cards are written to ``quarantine_root`` under the
    day, as a new attempt when the day is run again.  The serving table is created if absent and
    probed before the staging load, which appends the whole history; when the history holds
    text too long for the serving tables that load fails as a whole, and the
    run reports it instead of undoing the history merge.
    """
    spark = pages.sparkSession
    todays = crawl_ops.pages_fetched_on(pages, day)
    crawled = crawl_ops.crawl(todays, selectors)
    split = crawl_ops.ingest_pages(crawled, on_error="quarantine")
    write_attempt(split.rejects, quarantine_root, "run_date", day)
    snap = snapshots.write_snapshot(split.good, snapshot_root, day)
    inserted = hist.merge_history(snap.select(*LISTING_COLUMNS), history_root, label=f"run-{day}")
    history = hist.read_history(spark, history_root)
    serving.ensure_table(spark, serving_table, serving_location)
    probe = serving.probe_table(spark, serving_table).first()
    staging_error = None
    try:
        serving.load_staging(history, staging_table, staging_location)
    except serving.StagingLoadError as exc:
        staging_error = str(exc)
        log.warning("staging load skipped: %s", exc)
    rejects = read_latest_attempts(spark, quarantine_root).filter(F.col("run_date") == F.lit(day).cast("date"))
    tables = {"snapshot": snap, "history": history, "serving": spark.table(serving_table), "staging": spark.table(staging_table)}
    reports = {name: RunReport.of(df) for name, df in tables.items()}
    return DailyRun(inserted, snap, rejects, staging_error, reports, probe)


def conformed_batch(rows: DataFrame) -> DataFrame:
    """Valid rows of a listing batch with positions, run date and the record columns."""
    keep = [c for c in ("run_date", *POSITION_COLUMNS) if c in rows.columns]
    return records.conform_listings(rows, on_error="quarantine", keep=keep).good


def replay_merges(batches: DataFrame, history_root: str) -> DataFrame:
    """Merge every run date's valid batch rows into the history in date order; return the history.

    Dates already recorded as merged are skipped, so a restart continues
    where the stopped run left off.
    """
    spark = batches.sparkSession
    hist.merge_dated_batches(conformed_batch(batches), history_root, dates=batches.select("run_date"))
    return hist.read_history(spark, history_root)


def gated_merges(batches: DataFrame, history_root: str, review_root: str) -> DataFrame:
    """Merge the run dates whose batches look complete; set the thin ones aside for review.

    See ``quality.thin_dates`` for what counts as thin.  The rows of all held
    dates are stored at ``review_root``, in place of those of an earlier call
    (``read_latest_attempts`` reads them).  Dates already merged are skipped,
    so a restart merges none twice.  Returns the judged dates with
    ``inserted_rows``, what each has added to the history.
    """
    spark = batches.sparkSession
    dates = quality.thin_dates(batches).collect()  # one row per run date
    held = F.col("run_date").isin([d.run_date for d in dates if d.held])
    commit(batches.where(held), review_root, replaces_all=True)
    replay_merges(batches.where(~held), history_root)
    merged = hist.versions(spark, history_root).select(F.explode("labels").alias("label"), "stored_rows")
    added = {r.label: r.stored_rows for r in merged.collect()}
    rows = [(*d, added.get(f"run-{d.run_date}", 0)) for d in dates]
    return spark.createDataFrame(rows, "run_date date, rows bigint, held boolean, low_columns array<string>, inserted_rows bigint")


def dedupe_history(spark: SparkSession, history_root: str) -> DataFrame:
    """Put the history's distinct whole rows in its place; return them."""
    return hist.rewrite_history(spark, history_root, quality.dedupe_rows)
