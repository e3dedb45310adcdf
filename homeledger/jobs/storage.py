"""Jobs that write and read the stored tables: history, snapshots and serving tables.

The source folder is read-only, so every job that writes first seeds its
own tables in a fresh folder under the session's shared root
(``spark.checkpoint.dir``) and works there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import records
from homeledger.plans import runs
from homeledger.schema import LISTING_COLUMNS, POSITION_COLUMNS
from homeledger.session import fresh_path, utc_date
from homeledger.sources import history as hist
from homeledger.sources import serving, snapshots
from homeledger.sources.tables import read_result_pages, read_table, table_path


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_batches")


def _seed_history(spark: SparkSession, folder: str) -> str:
    """A writable history table holding the stored history's rows."""
    root = fresh_path(spark, "history")
    hist.create_history(read_table(spark, folder, "listing_history"), root)
    return root


def _first_date(rows: DataFrame):
    return rows.agg(F.min("run_date")).first()[0]


def _last_date(rows: DataFrame):
    return rows.agg(F.max("run_date")).first()[0]


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the stored listing history, eleven columns in record order."""
    return hist.read_history(spark, table_path(folder, "listing_history"))


READ_HISTORY_SQL = """
SELECT id, listing_title, description, listed_date, address, price, bedrooms, bathrooms, livingrooms, terms, finger_print
FROM listing_history
"""

_VALID = "id IS NOT NULL AND price IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND livingrooms IS NOT NULL"
_RECORD = "id, listing_title, description, listed_date, address, price, bedrooms, bathrooms, livingrooms, terms"


def create_history(spark: SparkSession, folder: str) -> DataFrame:
    """Create a history table from the first run date's valid batch rows and read it back."""
    rows = _batches(spark, folder)
    first = _first_date(rows)
    batch = records.conform_listings(rows.filter(F.col("run_date") == F.lit(first)), on_error="quarantine").good
    created = hist.create_history(batch, fresh_path(spark, "history"))
    runs.RunReport.of(created)
    return created


CREATE_HISTORY_SQL = f"""
SELECT {_RECORD}, id || CAST(price AS VARCHAR) AS finger_print FROM listing_batches
WHERE run_date = (SELECT min(run_date) FROM listing_batches) AND {_VALID}
"""


def write_daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest run date's valid batch rows as its dated snapshot and read it back."""
    rows = _batches(spark, folder)
    day = _last_date(rows)
    batch = records.conform_listings(
        rows.filter(F.col("run_date") == F.lit(day)), on_error="quarantine", keep=POSITION_COLUMNS
    ).good
    snap = snapshots.write_snapshot(batch, fresh_path(spark, "snapshots"), day)
    runs.RunReport.of(snap)
    return snap


WRITE_DAILY_SNAPSHOT_SQL = f"""
SELECT run_date AS snapshot_date, search_id, page_no, card_pos, {_RECORD}, id || CAST(price AS VARCHAR) AS finger_print
FROM listing_batches
WHERE run_date = (SELECT max(run_date) FROM listing_batches) AND {_VALID}
"""


def merge_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Add the latest run date's unseen listing prices to a copy of the history; return the inserted rows."""
    rows = _batches(spark, folder)
    day = _last_date(rows)
    batch = records.conform_listings(rows.filter(F.col("run_date") == F.lit(day)), on_error="quarantine").good
    root = _seed_history(spark, folder)
    inserted = hist.merge_history(batch, root, label=f"run-{day}")
    runs.RunReport.of(inserted)
    runs.RunReport.of(hist.read_history(spark, root))
    return inserted


MERGE_LISTING_HISTORY_SQL = f"""
SELECT {_RECORD}, id || CAST(price AS VARCHAR) AS finger_print FROM listing_batches
WHERE run_date = (SELECT max(run_date) FROM listing_batches) AND {_VALID}
  AND id || CAST(price AS VARCHAR) NOT IN (SELECT finger_print FROM listing_history WHERE finger_print IS NOT NULL)
"""


def merge_cards_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all raw cards and add their unseen listing prices to a copy of the history; return the inserted rows.

    The cleaned cards are written once and both the rejects and the merge
    read that table, so cleaning runs a single time.
    """
    cleaned_path = fresh_path(spark, "cleaned-cards")
    records.clean_cards(read_table(spark, folder, "listing_cards")).write.parquet(cleaned_path)
    split = records.split_cleaned_cards(spark.read.parquet(cleaned_path), on_error="quarantine")
    split.rejects.write.parquet(fresh_path(spark, "card-rejects"))
    root = _seed_history(spark, folder)
    return hist.merge_history(split.good.select(*LISTING_COLUMNS), root, label="cards")


def replay_history_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every run date's batch into a copy of the history in date order; return the final history."""
    root = _seed_history(spark, folder)
    return runs.replay_merges(_batches(spark, folder), root)


REPLAY_HISTORY_MERGES_SQL = f"""
WITH b AS (
  SELECT run_date, {_RECORD}, id || CAST(price AS VARCHAR) AS finger_print FROM listing_batches WHERE {_VALID}
), u AS (
  SELECT * FROM b WHERE finger_print NOT IN (SELECT finger_print FROM listing_history WHERE finger_print IS NOT NULL)
), f AS (SELECT finger_print, min(run_date) AS first FROM u GROUP BY finger_print)
SELECT {_RECORD}, finger_print FROM listing_history
UNION ALL
SELECT {", ".join("u." + c for c in _RECORD.split(", "))}, u.finger_print
FROM u JOIN f ON u.finger_print = f.finger_print AND u.run_date = f.first
"""


def history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of a copy of the history, one for each run date merged: what its batch held, added and led to."""
    rows = _batches(spark, folder)
    root = _seed_history(spark, folder)
    runs.replay_merges(rows, root)
    batches = rows.groupBy("run_date").agg(
        F.count("*").alias("batch_rows"), F.count_if(records.type_error(rows).isNotNull()).alias("rejected_rows")
    )
    day = F.to_date(F.substring(F.get("labels", F.lit(0)), len("run-") + 1, 10))
    merged = hist.versions(spark, root).withColumn("run_date", day)
    none = F.lit(0).cast("long")
    return merged.join(batches, "run_date", "left").select(
        "version",
        "run_date",
        F.coalesce("batch_rows", none).alias("batch_rows"),
        F.coalesce("rejected_rows", none).alias("rejected_rows"),
        F.when(F.col("version") > 0, F.col("stored_rows")).otherwise(none).alias("inserted_rows"),
        "history_rows",
    )


HISTORY_VERSIONS_SQL = f"""
WITH d AS (
  SELECT run_date, count(*) AS batch_rows, count(*) FILTER (WHERE NOT ({_VALID})) AS rejected_rows
  FROM listing_batches GROUP BY run_date
), u AS (
  SELECT run_date, id || CAST(price AS VARCHAR) AS finger_print FROM listing_batches
  WHERE {_VALID}
    AND id || CAST(price AS VARCHAR) NOT IN (SELECT finger_print FROM listing_history WHERE finger_print IS NOT NULL)
), f AS (
  SELECT run_date, count(*) AS inserted_rows FROM u
  WHERE run_date = (SELECT min(o.run_date) FROM u o WHERE o.finger_print = u.finger_print) GROUP BY run_date
), h AS (SELECT count(*) AS n FROM listing_history)
SELECT 0 AS version, CAST(NULL AS DATE) AS run_date, 0 AS batch_rows, 0 AS rejected_rows, 0 AS inserted_rows, n AS history_rows FROM h
UNION ALL
SELECT row_number() OVER (ORDER BY run_date), run_date, batch_rows, rejected_rows, coalesce(inserted_rows, 0),
  n + sum(coalesce(inserted_rows, 0)) OVER (ORDER BY run_date)
FROM d LEFT JOIN f USING (run_date) CROSS JOIN h
"""


def gated_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the run dates with complete batches into a copy of the history; say which dates were held back and why."""
    return runs.gated_merges(_batches(spark, folder), _seed_history(spark, folder), fresh_path(spark, "held-dates"))


_NUMBERS = ("price", "bedrooms", "bathrooms", "livingrooms")
_FILLED = {c: f"{c} <> 0" if c in _NUMBERS else f"{c} NOT IN ('', '[]')" for c in sorted(_RECORD.split(", "))}

GATED_HISTORY_MERGE_SQL = f"""
WITH c AS (
  SELECT run_date, count(*) AS rows, {", ".join(f"count(*) FILTER (WHERE {filled}) AS {c}" for c, filled in _FILLED.items())}
  FROM listing_batches GROUP BY run_date
), m AS (
  SELECT run_date, rows, [{", ".join(f"CASE WHEN 2 * {c} < median({c}) OVER w THEN '{c}' END" for c in _FILLED)}] AS marks
  FROM c WINDOW w AS (ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), g AS (SELECT run_date, rows, [m for m in marks if m IS NOT NULL] AS low FROM m), u AS (
  SELECT run_date, id || CAST(price AS VARCHAR) AS finger_print FROM listing_batches
  WHERE {_VALID} AND run_date IN (SELECT run_date FROM g WHERE len(low) = 0)
    AND id || CAST(price AS VARCHAR) NOT IN (SELECT finger_print FROM listing_history WHERE finger_print IS NOT NULL)
), f AS (SELECT finger_print, min(run_date) AS first FROM u GROUP BY finger_print),
i AS (SELECT run_date, count(*) AS inserted FROM u JOIN f ON u.finger_print = f.finger_print AND u.run_date = f.first GROUP BY run_date)
SELECT run_date, rows, len(low) > 0 AS held, low AS low_columns, coalesce(inserted, 0) AS inserted_rows FROM g LEFT JOIN i USING (run_date)
"""


def dedupe_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite a copy of the history without exact repeated rows; return the new version."""
    return runs.dedupe_history(spark, _seed_history(spark, folder))


DEDUPE_HISTORY_SQL = "SELECT DISTINCT * FROM listing_history"


def _table_name(kind: str) -> str:
    return f"homeledger_{kind}_{uuid.uuid4().hex[:10]}"


def load_staging_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure the serving table, probe it, and bulk-append the whole history to the staging table.

    Fails as a whole when a history text is longer than 255 characters.
    """
    serving_name = _table_name("serving")
    serving.ensure_table(spark, serving_name, fresh_path(spark, "serving"))
    serving.probe_table(spark, serving_name).collect()
    history = hist.read_history(spark, table_path(folder, "listing_history"))
    return serving.load_staging(history, _table_name("staging"), fresh_path(spark, "staging"))


def publish_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the whole history to a serving table, each listing price once and long texts cut to 255 characters."""
    history = hist.read_history(spark, table_path(folder, "listing_history"))
    return serving.publish_history(history, _table_name("serving"), fresh_path(spark, "serving"))


PUBLISH_SERVING_TABLE_SQL = f"""
SELECT id, {", ".join(f"left({c}, 255) AS {c}" for c in ("listing_title", "description", "listed_date", "address"))},
  price, bedrooms, bathrooms, livingrooms, left(terms, 255) AS terms, finger_print
FROM listing_history WHERE coalesce(length(id), 0) <= 255 AND coalesce(length(finger_print), 0) <= 255
QUALIFY row_number() OVER (PARTITION BY id, price ORDER BY {", ".join(f"listing_history.{c} DESC NULLS LAST" for c in LISTING_COLUMNS)}) = 1
"""


def probe_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a serving table holding the history exists, whether it is empty, and up to five of its ids."""
    name = _table_name("probe")
    history = hist.read_history(spark, table_path(folder, "listing_history"))
    history.write.option("path", fresh_path(spark, "probe")).saveAsTable(name)
    return serving.probe_table(spark, name)


def _busiest_fetch_day(pages: DataFrame):
    day = utc_date(F.col("fetched_at"))
    top = pages.groupBy(day.alias("day")).count().orderBy(F.col("count").desc(), F.col("day").desc()).first()
    return top["day"]


def _busiest_day_run(spark: SparkSession, folder: str) -> runs.DailyRun:
    pages = read_result_pages(spark, table_path(folder, "result_pages"))
    day = _busiest_fetch_day(pages)
    return runs.daily_run(
        pages,
        day,
        history_root=_seed_history(spark, folder),
        snapshot_root=fresh_path(spark, "snapshots"),
        quarantine_root=fresh_path(spark, "quarantine"),
        serving_table=_table_name("serving"),
        staging_table=_table_name("staging"),
        serving_location=fresh_path(spark, "serving"),
        staging_location=fresh_path(spark, "staging"),
    )


def daily_listing_run(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest fetch day's whole run against a copy of the history; return the inserted listings."""
    return _busiest_day_run(spark, folder).inserted


def daily_run_reports(spark: SparkSession, folder: str) -> DataFrame:
    """What the busiest fetch day's run did to each table: outcome, size, columns and some ids."""
    run = _busiest_day_run(spark, folder)
    rows = [
        (
            name,
            "failed" if name == "staging" and run.staging_error else "ok",
            report.row_count,
            len(report.columns),
            report.columns,
            [row[report.columns.index("id")] for row in report.preview],
        )
        for name, report in run.reports.items()
    ]
    schema = "table_name string, status string, row_count bigint, col_count int, columns array<string>, preview_ids array<string>"
    return spark.createDataFrame(rows, schema)
