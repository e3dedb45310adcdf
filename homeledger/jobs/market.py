"""Jobs for the market dashboard, the price index and saved-search alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import market as ops
from homeledger.sources.tables import read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


_PLACES = "places AS (SELECT search_id, lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location FROM searches)"
_FRESH = """fresh AS (
  SELECT id, min(run_date) AS run_date FROM listing_batches
  WHERE id NOT IN (SELECT id FROM listing_history WHERE id IS NOT NULL) GROUP BY id
)"""


def mix_adjusted_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly asking-price level per location and overall, whatever sizes and places are on sale."""
    return ops.mix_adjusted_price_index(*_tables(spark, folder, "listing_batches", "searches"))


MIX_ADJUSTED_PRICE_INDEX_SQL = f"""
WITH {_PLACES}, r AS (
  SELECT CAST(date_trunc('week', run_date) AS DATE) AS week_start, location, bedrooms, id, run_date, price
  FROM listing_batches JOIN places USING (search_id) WHERE price > 0 AND bedrooms IS NOT NULL AND id IS NOT NULL
), o AS (
  SELECT week_start, location, bedrooms, id, ln(min(price)) AS level FROM r
  WHERE run_date = (SELECT max(run_date) FROM r AS x WHERE x.week_start = r.week_start AND x.location = r.location
    AND x.bedrooms = r.bedrooms AND x.id = r.id)
  GROUP BY ALL
), d AS (SELECT *, level - avg(level) OVER (PARTITION BY location, bedrooms) AS deviation FROM o)
SELECT week_start, location, count(*) AS observations, 100 * exp(avg(deviation)) AS price_index
FROM d GROUP BY GROUPING SETS ((week_start, location), (week_start))
"""


def saved_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """For every saved search, the matching listings that are new or reduced on each run date."""
    return ops.saved_search_alerts(*_tables(spark, folder, "listing_batches", "searches", "listing_history"))


SAVED_SEARCH_ALERTS_SQL = f"""
WITH {_PLACES}, {_FRESH}, p AS (
  SELECT id, run_date, min(price) FILTER (WHERE price > 0) AS price FROM listing_batches WHERE id IS NOT NULL GROUP BY ALL
), matching AS (
  SELECT DISTINCT s.search_id, b.run_date, b.id
  FROM listing_batches b JOIN places l USING (search_id)
  JOIN places m ON m.location = l.location JOIN searches s ON s.search_id = m.search_id AND b.bedrooms >= s.min_beds
), a AS (
  SELECT m.*, p.price, f.id IS NOT NULL AS is_new,
    (SELECT arg_max(q.price, q.run_date) FROM p AS q WHERE q.id = m.id AND q.run_date < m.run_date AND q.price IS NOT NULL) AS old
  FROM matching m JOIN p USING (id, run_date) LEFT JOIN fresh f ON f.id = m.id AND f.run_date = m.run_date
)
SELECT search_id, run_date, id, CASE WHEN is_new THEN 'new' ELSE 'reduced' END AS reason, price,
  CASE WHEN NOT is_new THEN old END AS old_price
FROM a WHERE is_new OR price < old
"""


def market_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly supply, new listings, price cuts and price levels per location and bedroom count, with totals."""
    return ops.market_dashboard(*_tables(spark, folder, "listing_batches", "searches", "listing_history"))


MARKET_DASHBOARD_SQL = f"""
WITH {_PLACES}, {_FRESH}, b AS (
  SELECT *, CAST(date_trunc('week', run_date) AS DATE) AS week_start FROM listing_batches WHERE id IS NOT NULL
), last_dates AS (SELECT id, week_start, max(run_date) AS run_date FROM b WHERE price > 0 GROUP BY ALL),
w AS (
  SELECT id, week_start, min(price) AS price FROM b JOIN last_dates USING (id, week_start, run_date) WHERE price > 0 GROUP BY ALL
), r AS (SELECT *, price < lag(price) OVER (PARTITION BY id ORDER BY week_start) AS reduced FROM w),
shown AS (SELECT DISTINCT week_start, location, bedrooms, id FROM b JOIN places USING (search_id) WHERE bedrooms IS NOT NULL),
cells AS (
  SELECT week_start, location, bedrooms, id FROM shown
  GROUP BY GROUPING SETS ((week_start, id, location, bedrooms), (week_start, id, location), (week_start, id, bedrooms), (week_start, id))
)
SELECT c.week_start, location, bedrooms, count(*) AS listings,
  count(*) FILTER (WHERE date_trunc('week', f.run_date) = c.week_start) AS new_listings,
  count(*) FILTER (WHERE reduced) AS reduced_listings, avg(price) AS mean_price, median(price) AS median_price
FROM cells c LEFT JOIN r ON r.id = c.id AND r.week_start = c.week_start LEFT JOIN fresh f ON f.id = c.id
GROUP BY c.week_start, location, bedrooms
"""


def price_break_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Periods between lasting changes in the level of new asking prices, per location and overall."""
    return ops.price_break_dates(*_tables(spark, folder, "listing_batches", "searches", "listing_history"))
