"""Jobs that check stored tables and report run metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import quality as ops
from homeledger.sources.tables import read_table

# Rows shown by the run reports' previews.
PREVIEW_ROWS = 5


def fingerprint_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """History (id, price) pairs whose fingerprint another distinct pair shares."""
    return ops.fingerprint_collisions(read_table(spark, folder, "listing_history"))


FINGERPRINT_COLLISIONS_SQL = """
WITH p AS (SELECT id, price, count(*) AS rows, id || CAST(price AS VARCHAR) AS finger_print
           FROM listing_history GROUP BY id, price)
SELECT finger_print, id, price, rows FROM p
WHERE finger_print IN (SELECT finger_print FROM p GROUP BY finger_print HAVING count(*) > 1)
"""


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """History fingerprints stored more than once or disagreeing with their row's id and price."""
    return ops.history_integrity_check(read_table(spark, folder, "listing_history"))


HISTORY_INTEGRITY_CHECK_SQL = """
WITH w AS (
  SELECT *, count(*) AS copies FROM listing_history GROUP BY ALL
)
SELECT finger_print, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
  bool_or(finger_print IS DISTINCT FROM id || CAST(price AS VARCHAR)) AS mismatched
FROM w GROUP BY finger_print
HAVING sum(copies) > 1 OR bool_or(finger_print IS DISTINCT FROM id || CAST(price AS VARCHAR))
"""


def staging_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """History values longer than the serving tables' 255-character text columns."""
    return ops.staging_length_violations(read_table(spark, folder, "listing_history"))


STAGING_LENGTH_VIOLATIONS_SQL = """
SELECT id, price, column_name, length FROM (
  SELECT id, price, 'id' AS column_name, CAST(length(id) AS INTEGER) AS length FROM listing_history
  UNION ALL SELECT id, price, 'listing_title', CAST(length(listing_title) AS INTEGER) FROM listing_history
  UNION ALL SELECT id, price, 'description', CAST(length(description) AS INTEGER) FROM listing_history
  UNION ALL SELECT id, price, 'listed_date', CAST(length(listed_date) AS INTEGER) FROM listing_history
  UNION ALL SELECT id, price, 'address', CAST(length(address) AS INTEGER) FROM listing_history
  UNION ALL SELECT id, price, 'terms', CAST(length(terms) AS INTEGER) FROM listing_history
  UNION ALL SELECT id, price, 'finger_print', CAST(length(finger_print) AS INTEGER) FROM listing_history
) WHERE length > 255
"""


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and column names of the daily batches table."""
    return ops.profile_table(read_table(spark, folder, "listing_batches"))


PROFILE_TABLE_SQL = """
SELECT count(*) AS row_count, CAST(15 AS INTEGER) AS col_count,
  ['run_date', 'ingested_at', 'search_id', 'page_no', 'card_pos', 'id', 'listing_title', 'description',
   'listed_date', 'address', 'price', 'bedrooms', 'bathrooms', 'livingrooms', 'terms'] AS columns
FROM listing_batches
"""


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First five daily-batch rows ordered by every column, nulls first."""
    return ops.preview(read_table(spark, folder, "listing_batches"), PREVIEW_ROWS)


PREVIEW_ROWS_SQL = f"""
SELECT * FROM listing_batches
ORDER BY ALL ASC NULLS FIRST
LIMIT {PREVIEW_ROWS}
"""
