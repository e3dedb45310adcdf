"""Jobs that set listings against each other and against what was known of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.jobs.cleaning import CLEAN_PRICES_SQL
from homeledger.jobs.lifecycle import UPSERT_CURRENT_LISTINGS_SQL
from homeledger.operators import competition as ops
from homeledger.sources.tables import read_table

_LOCATIONS = r"""
  SELECT id, location FROM (
    SELECT id, location, row_number() OVER (PARTITION BY id ORDER BY n DESC, location) AS rn FROM (
      SELECT b.id, lower(regexp_replace(s.location, '^\s+|\s+$', '', 'g')) AS location, count(*) AS n
      FROM listing_batches b JOIN searches s USING (search_id) WHERE s.location IS NOT NULL GROUP BY 1, 2
    )
  ) WHERE rn = 1
"""


def time_on_market_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of listings still for sale after so many days, those not yet gone counted as unfinished."""
    return ops.time_on_market_curve(read_table(spark, folder, "listing_batches"))


TIME_ON_MARKET_CURVE_SQL = """
WITH s AS (
  SELECT id, date_diff('day', min(run_date), max(run_date)) AS days, max(bedrooms) AS bedrooms,
    max(run_date) < (SELECT max(run_date) FROM listing_batches) AS gone
  FROM listing_batches GROUP BY id
), g AS (
  SELECT bedrooms, days, gone, CAST(bedrooms AS VARCHAR) AS grp FROM s WHERE bedrooms IS NOT NULL
  UNION ALL SELECT NULL, days, gone, 'all' FROM s
), t AS (
  SELECT DISTINCT bedrooms, grp, days FROM g WHERE gone
), r AS (
  SELECT t.bedrooms, t.grp, t.days, count(*) AS at_risk, count(*) FILTER (WHERE g.gone AND g.days = t.days) AS ended
  FROM t JOIN g ON g.grp = t.grp AND g.days >= t.days GROUP BY ALL
)
SELECT bedrooms, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY grp ORDER BY days) AS share_left FROM r
"""


def price_as_of_card(spark: SparkSession, folder: str) -> DataFrame:
    """Each captured card's price beside the last price known for its listing at that moment."""
    return ops.price_as_of_card(read_table(spark, folder, "listing_cards"), read_table(spark, folder, "listing_batches"))


PRICE_AS_OF_CARD_SQL = f"""
WITH c AS (
  SELECT search_id, page_no, card_pos, id, scraped_at, price AS card_price, row_number() OVER () AS card
  FROM ({CLEAN_PRICES_SQL.replace("SELECT search_id", "SELECT id, scraped_at, search_id")})
), k AS (
  SELECT c.card, b.price, b.run_date, row_number() OVER (PARTITION BY c.card ORDER BY b.run_date DESC, b.ingested_at DESC, b.price) AS rn
  FROM c JOIN listing_batches b ON b.id = c.id AND b.price > 0 AND b.ingested_at < c.scraped_at
)
SELECT search_id, page_no, card_pos, id, scraped_at, card_price, k.price AS known_price, k.run_date AS known_run_date,
  CASE WHEN card_price <> 0 THEN card_price - k.price END AS change
FROM c LEFT JOIN k ON k.card = c.card AND k.rn = 1
"""


def rival_listings(spark: SparkSession, folder: str) -> DataFrame:
    """How many similar homes in the same place were on sale at the same time as each listing."""
    return ops.rival_listings(read_table(spark, folder, "listing_batches"), read_table(spark, folder, "searches"))


RIVAL_LISTINGS_SQL = f"""
WITH l AS ({_LOCATIONS}), s AS (
  SELECT id, location, max(bedrooms) AS bedrooms, min(run_date) AS a, max(run_date) AS z FROM listing_batches JOIN l USING (id) GROUP BY id, location
)
SELECT s.id, s.location, s.bedrooms, count(o.id) AS rivals,
  coalesce(sum(date_diff('day', greatest(s.a, o.a), least(s.z, o.z)) + 1) FILTER (WHERE o.id IS NOT NULL), 0) / (date_diff('day', s.a, s.z) + 1) AS mean_rivals
FROM s LEFT JOIN s o ON o.location = s.location AND o.bedrooms = s.bedrooms AND o.id <> s.id AND o.a <= s.z AND o.z >= s.a
WHERE s.bedrooms IS NOT NULL GROUP BY s.id, s.location, s.bedrooms, s.a, s.z
"""


def comparable_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The five listings most like each one: same place and size, nearest price."""
    return ops.comparable_listings(read_table(spark, folder, "listing_batches"), read_table(spark, folder, "searches"))


COMPARABLE_LISTINGS_SQL = f"""
WITH l AS ({_LOCATIONS}), c AS (
  SELECT id, price, bedrooms, location FROM ({UPSERT_CURRENT_LISTINGS_SQL}) JOIN l USING (id) WHERE price > 0
), r AS (
  SELECT c.id, o.id AS comparable_id, o.price - c.price AS price_difference,
    row_number() OVER (PARTITION BY c.id ORDER BY abs(o.price - c.price), o.id) AS rank
  FROM c JOIN c o ON o.location = c.location AND o.bedrooms = c.bedrooms AND o.id <> c.id
)
SELECT id, CAST(rank AS INTEGER) AS rank, comparable_id, price_difference FROM r WHERE rank <= 5
"""
