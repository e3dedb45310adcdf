"""Market statistics jobs over the listing history and the daily batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from homeledger.operators import analytics as ops
from homeledger.operators import lifecycle
from homeledger.operators import records
from homeledger.sources.tables import read_table

# Row order of the daily batches, used to report first-seen groups.
BATCH_ORDER = ["run_date", "search_id", "page_no", "card_pos"]


def price_stats_by_bedrooms(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum and mean asking price per bedroom count over the whole history."""
    return ops.price_stats(read_table(spark, folder, "listing_history"))


PRICE_STATS_BY_BEDROOMS_SQL = """
SELECT bedrooms, min(price) AS min, max(price) AS max, avg(price) AS mean
FROM listing_history GROUP BY bedrooms
"""


def price_stats_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Price statistics per bedroom count over valid batch rows, with each group's first-seen position."""
    rows = read_table(spark, folder, "listing_batches")
    valid = records.conform_listings(rows, on_error="quarantine", keep=BATCH_ORDER).good
    return ops.price_stats_first_seen(valid, BATCH_ORDER)


PRICE_STATS_FIRST_SEEN_SQL = """
WITH v AS (
  SELECT * FROM listing_batches
  WHERE id IS NOT NULL AND price IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
    AND livingrooms IS NOT NULL
), f AS (
  SELECT bedrooms, run_date, search_id, page_no, card_pos,
    row_number() OVER (PARTITION BY bedrooms ORDER BY run_date, search_id, page_no, card_pos) AS rn
  FROM v
), s AS (
  SELECT bedrooms, min(price) AS min, max(price) AS max, avg(price) AS mean FROM v GROUP BY bedrooms
)
SELECT s.bedrooms, s.min, s.max, s.mean, f.run_date AS first_run_date, f.search_id AS first_search_id,
  f.page_no AS first_page_no, f.card_pos AS first_card_pos
FROM s JOIN f ON s.bedrooms = f.bedrooms AND f.rn = 1
"""


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Bedroom count and mean price, the two series the analysis charts."""
    return ops.price_series(price_stats_by_bedrooms(spark, folder))


PRICE_SERIES_SQL = "SELECT bedrooms, avg(price) AS mean FROM listing_history GROUP BY bedrooms"


def price_stats_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Price statistics per normalized search location and bedroom count, each listing price once."""
    return ops.price_stats_by_location(read_table(spark, folder, "listing_batches"), read_table(spark, folder, "searches"))


PRICE_STATS_BY_LOCATION_SQL = r"""
WITH t AS (
  SELECT DISTINCT lower(regexp_replace(s.location, '^\s+|\s+$', '', 'g')) AS location, b.bedrooms, b.id, b.price
  FROM listing_batches b JOIN searches s ON b.search_id = s.search_id
  WHERE b.price IS NOT NULL AND b.bedrooms IS NOT NULL
)
SELECT location, bedrooms, count(DISTINCT id) AS listings, min(price) AS min, max(price) AS max, avg(price) AS mean
FROM t GROUP BY location, bedrooms
"""


def price_stats_by_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date and bedroom count: listings and their minimum, maximum and mean asking price."""
    return ops.price_stats_by_run_date(read_table(spark, folder, "listing_batches"))


PRICE_STATS_BY_RUN_DATE_SQL = """
WITH t AS (
  SELECT DISTINCT run_date, bedrooms, id, price FROM listing_batches
  WHERE price IS NOT NULL AND bedrooms IS NOT NULL
)
SELECT run_date, bedrooms, count(DISTINCT id) AS listings, min(price) AS min, max(price) AS max, avg(price) AS mean
FROM t GROUP BY run_date, bedrooms
"""


def median_price_by_bedrooms(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles and median of asking price per bedroom count over the history."""
    return ops.price_quartiles(read_table(spark, folder, "listing_history"))


MEDIAN_PRICE_BY_BEDROOMS_SQL = """
SELECT bedrooms, count(*) AS rows,
  quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS p75
FROM listing_history GROUP BY bedrooms
"""


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based price quartiles and 90th percentile per bedroom count, for large histories."""
    return ops.approx_price_quantiles(read_table(spark, folder, "listing_history"))


def approx_listings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: exact rows and sketch estimates of distinct listings and fingerprints."""
    return ops.approx_listings_per_day(read_table(spark, folder, "listing_batches"))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listings and rows in the history per tenure or sale term badge."""
    return lifecycle.term_counts(read_table(spark, folder, "listing_history"))


