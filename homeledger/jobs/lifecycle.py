"""Jobs that follow listings across run dates: prices, lifespans, arrivals and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import lifecycle as ops
from homeledger.operators.models import listing_locations
from homeledger.session import fresh_path
from homeledger.sources import day_sketches
from homeledger.sources.current import upsert_batch
from homeledger.sources.tables import read_table

# How many of the most shown listings the skew report keeps per run date.
FEATURED_TOP_K = 10
# Days without a sighting after which a listing that reappears counts as relisted.
RELIST_GAP_DAYS = 14


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_batches")


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a listing's daily asking price from its previous run date."""
    return ops.price_change_events(_batches(spark, folder))


PRICE_CHANGE_EVENTS_SQL = """
WITH d AS (
  SELECT id, run_date, min(price) AS price FROM listing_batches WHERE price IS NOT NULL GROUP BY id, run_date
), s AS (
  SELECT id, run_date, lag(run_date) OVER w AS previous_run_date, lag(price) OVER w AS old_price, price AS new_price
  FROM d WINDOW w AS (PARTITION BY id ORDER BY run_date)
)
SELECT id, run_date, previous_run_date, old_price, new_price, new_price - old_price AS change
FROM s WHERE old_price IS NOT NULL AND old_price <> new_price
"""


_SHOWN_PRICE_EVENTS = PRICE_CHANGE_EVENTS_SQL.replace("price IS NOT NULL GROUP", "price > 0 GROUP")


def listing_lifespans(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing: first and last run date, dates seen, distinct prices and searches, first and last price."""
    return ops.listing_lifespans(_batches(spark, folder))


LISTING_LIFESPANS_SQL = """
WITH a AS (
  SELECT id, min(run_date) AS first_run_date, max(run_date) AS last_run_date,
    count(DISTINCT run_date) AS run_dates, count(DISTINCT price) AS prices, count(DISTINCT search_id) AS searches
  FROM listing_batches GROUP BY id
)
SELECT a.id, a.first_run_date, a.last_run_date, a.run_dates, a.prices,
  (SELECT min(price) FROM listing_batches b WHERE b.id = a.id AND b.run_date = a.first_run_date) AS first_price,
  (SELECT min(price) FROM listing_batches b WHERE b.id = a.id AND b.run_date = a.last_run_date) AS last_price,
  a.searches
FROM a
"""


def new_listings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: listings first seen that day and never stored in the history, and all listings."""
    return ops.new_listings_per_day(_batches(spark, folder), read_table(spark, folder, "listing_history"))


NEW_LISTINGS_PER_DAY_SQL = """
WITH f AS (
  SELECT id, min(run_date) AS run_date FROM listing_batches
  WHERE id NOT IN (SELECT id FROM listing_history WHERE id IS NOT NULL) GROUP BY id
), n AS (SELECT run_date, count(*) AS new_listings FROM f GROUP BY run_date),
t AS (SELECT run_date, count(DISTINCT id) AS listings FROM listing_batches GROUP BY run_date)
SELECT t.run_date, coalesce(n.new_listings, 0) AS new_listings, t.listings
FROM t LEFT JOIN n ON t.run_date = n.run_date
"""


def withdrawn_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that stopped appearing before the latest run date, with their last date and price."""
    return ops.withdrawn_listings(_batches(spark, folder))


WITHDRAWN_LISTINGS_SQL = """
WITH m AS (SELECT max(run_date) AS m FROM listing_batches),
l AS (SELECT id, max(run_date) AS last_run_date FROM listing_batches GROUP BY id)
SELECT l.id, l.last_run_date,
  (SELECT min(price) FROM listing_batches b WHERE b.id = l.id AND b.run_date = l.last_run_date) AS last_price,
  CAST(date_diff('day', l.last_run_date, m.m) AS INTEGER) AS days_missing
FROM l, m WHERE l.last_run_date < m.m
"""


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Listings added, removed and repriced between the two latest run dates."""
    rows = _batches(spark, folder)
    newest = rows.agg(F.max("run_date")).scalar()
    before = rows.filter(F.col("run_date") < newest).agg(F.max("run_date")).scalar()
    return ops.snapshot_diff(rows, before, newest)


SNAPSHOT_DIFF_SQL = """
WITH d2 AS (SELECT max(run_date) AS d FROM listing_batches),
d1 AS (SELECT max(run_date) AS d FROM listing_batches WHERE run_date < (SELECT d FROM d2)),
a AS (SELECT id, min(price) AS p FROM listing_batches WHERE run_date = (SELECT d FROM d1) GROUP BY id),
b AS (SELECT id, min(price) AS p FROM listing_batches WHERE run_date = (SELECT d FROM d2) GROUP BY id)
SELECT coalesce(a.id, b.id) AS id,
  CASE WHEN b.id IS NULL THEN 'removed' WHEN a.id IS NULL THEN 'added' ELSE 'repriced' END AS status,
  a.p AS old_price, b.p AS new_price
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR a.p IS DISTINCT FROM b.p
"""


def listing_price_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Price periods per listing: from which run date to which each asking price held."""
    return ops.listing_price_periods(_batches(spark, folder))


LISTING_PRICE_PERIODS_SQL = """
WITH d AS (
  SELECT id, run_date, min(price) AS price FROM listing_batches WHERE price IS NOT NULL GROUP BY id, run_date
), m AS (
  SELECT *, CASE WHEN lag(price) OVER (PARTITION BY id ORDER BY run_date) = price THEN 0 ELSE 1 END AS starts FROM d
), g AS (
  SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY run_date ROWS UNBOUNDED PRECEDING) AS period FROM m
), p AS (
  SELECT id, period, any_value(price) AS price, min(run_date) AS valid_from, max(run_date) AS last_seen
  FROM g GROUP BY id, period
)
SELECT id, price, valid_from, last_seen,
  lead(valid_from) OVER (PARTITION BY id ORDER BY period) AS valid_to,
  lead(valid_from) OVER (PARTITION BY id ORDER BY period) IS NULL AS is_current
FROM p
"""


def upsert_current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current-state table, one row per listing with its latest seen values, upserted from the batches."""
    return upsert_batch(_batches(spark, folder), fresh_path(spark, "current")).drop("ingested_at")


UPSERT_CURRENT_LISTINGS_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date DESC, ingested_at DESC, price ASC,
    description DESC NULLS LAST, listing_title DESC NULLS LAST, listed_date DESC NULLS LAST, address DESC NULLS LAST,
    bedrooms DESC, bathrooms DESC, livingrooms DESC, terms DESC NULLS LAST) AS rn
  FROM listing_batches
  WHERE price IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND livingrooms IS NOT NULL
)
SELECT id, listing_title, description, listed_date, address, price, bedrooms, bathrooms, livingrooms, terms,
  id || CAST(price AS VARCHAR) AS finger_print, run_date AS last_run_date
FROM v WHERE rn = 1
"""


def repeated_listings_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Listings shown more than once on one run date, with search and exact-repeat counts."""
    return ops.repeated_listings_per_run(_batches(spark, folder))


REPEATED_LISTINGS_PER_RUN_SQL = """
WITH r AS (
  SELECT run_date, id, count(*) AS rows, count(DISTINCT search_id) AS searches FROM listing_batches GROUP BY run_date, id
), d AS (
  SELECT run_date, id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listing_batches) GROUP BY run_date, id
)
SELECT r.run_date, r.id, r.rows, r.searches, r.rows - d.distinct_rows AS exact_repeats
FROM r JOIN d ON r.run_date = d.run_date AND r.id = d.id WHERE r.rows > 1
"""


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: rows, rows that arrived on a later UTC day, and the greatest delay in hours."""
    return ops.late_arrivals_report(_batches(spark, folder))


LATE_ARRIVALS_REPORT_SQL = """
WITH t AS (
  SELECT run_date,
    (epoch_us(ingested_at) - epoch_us(CAST(run_date AS TIMESTAMP))) AS delay_us
  FROM listing_batches
)
SELECT run_date, count(*) AS rows,
  count(*) FILTER (WHERE delay_us >= 86400000000) AS late_rows,
  max(delay_us / 3600000000.0) FILTER (WHERE delay_us >= 86400000000) AS max_delay_hours
FROM t GROUP BY run_date
"""


def search_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per search and run date: rows, distinct listings, pages and price range captured."""
    return ops.search_run_summary(_batches(spark, folder), read_table(spark, folder, "searches"))


SEARCH_RUN_SUMMARY_SQL = """
SELECT b.search_id, b.run_date, any_value(s.location) AS location, count(*) AS rows, count(DISTINCT b.id) AS listings,
  max(b.page_no) AS pages, min(b.price) AS min_price, max(b.price) AS max_price
FROM listing_batches b LEFT JOIN searches s ON b.search_id = s.search_id
GROUP BY b.search_id, b.run_date
"""


def featured_listing_skew(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most shown listings of each run date and their share of the date's rows."""
    return ops.featured_listing_skew(_batches(spark, folder), FEATURED_TOP_K)


FEATURED_LISTING_SKEW_SQL = f"""
WITH c AS (SELECT run_date, id, count(*) AS rows FROM listing_batches GROUP BY run_date, id),
t AS (SELECT run_date, count(*) AS total FROM listing_batches GROUP BY run_date),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_date ORDER BY rows DESC, id ASC) AS INTEGER) AS rank FROM c)
SELECT r.run_date, r.rank, r.id, r.rows, r.rows / t.total AS share
FROM r JOIN t ON r.run_date = t.run_date WHERE r.rank <= {FEATURED_TOP_K}
"""


def snapshot_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: rows, distinct listings, distinct fingerprints and late rows in the snapshots."""
    return ops.snapshot_partition_counts(_batches(spark, folder))


SNAPSHOT_PARTITION_COUNTS_SQL = """
SELECT run_date, count(*) AS rows, count(DISTINCT id) AS listings,
  count(DISTINCT id || CAST(price AS VARCHAR)) AS fingerprints,
  count(*) FILTER (WHERE CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) > run_date) AS late_rows
FROM listing_batches GROUP BY run_date
"""


def price_cut_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: listings repriced since their previous date, reductions, increases and the median cut."""
    return ops.price_cut_report(_batches(spark, folder))


PRICE_CUT_REPORT_SQL = f"""
WITH e AS ({_SHOWN_PRICE_EVENTS})
SELECT run_date, count(*) AS repriced, count(*) FILTER (WHERE change < 0) AS reductions,
  count(*) FILTER (WHERE change > 0) AS increases,
  quantile_cont(-change, 0.5) FILTER (WHERE change < 0) AS median_cut,
  quantile_disc(-change / old_price, 0.5) FILTER (WHERE change < 0 AND old_price > 0) AS median_cut_share
FROM e GROUP BY run_date
"""


def days_on_market(spark: SparkSession, folder: str) -> DataFrame:
    """Days from first to last sighting of listings no longer shown, per bedroom count."""
    return ops.days_on_market(_batches(spark, folder))


DAYS_ON_MARKET_SQL = """
WITH p AS (SELECT id, min(run_date) AS first, max(run_date) AS last FROM listing_batches GROUP BY id),
d AS (SELECT id, max(run_date) AS known FROM listing_batches WHERE bedrooms IS NOT NULL GROUP BY id),
b AS (
  SELECT p.id, p.first, p.last, max(l.bedrooms) AS bedrooms
  FROM p JOIN d ON p.id = d.id JOIN listing_batches l ON l.id = d.id AND l.run_date = d.known GROUP BY p.id, p.first, p.last
)
SELECT bedrooms, count(*) AS listings, avg(date_diff('day', first, last)) AS mean_days,
  quantile_cont(date_diff('day', first, last), 0.5) AS median_days
FROM b WHERE last < (SELECT max(run_date) FROM listing_batches)
GROUP BY bedrooms
"""


def relisted_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that disappeared for two weeks or more and came back, with their prices before and after."""
    return ops.relisted_listings(_batches(spark, folder), RELIST_GAP_DAYS)


RELISTED_LISTINGS_SQL = f"""
WITH d AS (
  SELECT id, run_date, min(price) AS price FROM listing_batches GROUP BY id, run_date
), s AS (
  SELECT id, lag(run_date) OVER w AS last_seen_before, run_date AS seen_again,
    lag(price) OVER w AS price_before, price AS price_after
  FROM d WINDOW w AS (PARTITION BY id ORDER BY run_date)
)
SELECT id, last_seen_before, seen_again, CAST(date_diff('day', last_seen_before, seen_again) AS INTEGER) AS gap_days,
  price_before, price_after
FROM s WHERE date_diff('day', last_seen_before, seen_again) >= {RELIST_GAP_DAYS}
"""


def price_cut_report_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """The price-cut report per run date and normalized search location."""
    rows = _batches(spark, folder)
    return ops.price_cut_report_by_location(rows, listing_locations(rows, read_table(spark, folder, "searches")))


PRICE_CUT_REPORT_BY_LOCATION_SQL = f"""
WITH s AS (
  SELECT search_id, lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location FROM searches
), c AS (
  SELECT b.id, s.location, count(*) AS n FROM listing_batches b JOIN s ON b.search_id = s.search_id GROUP BY b.id, s.location
), l AS (
  SELECT id, location FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, length(location) ASC, location DESC) AS rn FROM c
  ) WHERE rn = 1
), e AS ({_SHOWN_PRICE_EVENTS})
SELECT e.run_date, l.location, count(*) AS repriced, count(*) FILTER (WHERE change < 0) AS reductions,
  count(*) FILTER (WHERE change > 0) AS increases,
  quantile_cont(-change, 0.5) FILTER (WHERE change < 0) AS median_cut,
  quantile_disc(-change / old_price, 0.5) FILTER (WHERE change < 0 AND old_price > 0) AS median_cut_share
FROM e JOIN l ON e.id = l.id
GROUP BY e.run_date, l.location
"""


# Days a price must hold before a listing counts as stale.
STALE_AFTER_DAYS = 28


def stale_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose current price has held for four weeks or more, with their location."""
    rows = _batches(spark, folder)
    locations = listing_locations(rows, read_table(spark, folder, "searches"))
    return ops.stale_listings(rows, locations, STALE_AFTER_DAYS)


STALE_LISTINGS_SQL = f"""
WITH s AS (
  SELECT search_id, lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location FROM searches
), c AS (
  SELECT b.id, s.location, count(*) AS n FROM listing_batches b JOIN s ON b.search_id = s.search_id GROUP BY b.id, s.location
), l AS (
  SELECT id, location FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, length(location) ASC, location DESC) AS rn FROM c
  ) WHERE rn = 1
), p AS ({LISTING_PRICE_PERIODS_SQL})
SELECT p.id, l.location, p.price, p.valid_from, p.last_seen,
  CAST(date_diff('day', p.valid_from, p.last_seen) AS INTEGER) AS days_unchanged
FROM p LEFT JOIN l ON p.id = l.id
WHERE p.is_current AND p.price > 0 AND p.last_seen = (SELECT max(run_date) FROM listing_batches)
  AND date_diff('day', p.valid_from, p.last_seen) >= {STALE_AFTER_DAYS}
"""


def price_cut_response(spark: SparkSession, folder: str) -> DataFrame:
    """How long withdrawn listings stayed listed, for those cut in price against those never cut."""
    return ops.price_cut_response(_batches(spark, folder))


PRICE_CUT_RESPONSE_SQL = f"""
WITH s AS (SELECT id, min(run_date) AS first, max(run_date) AS last FROM listing_batches GROUP BY id),
e AS ({_SHOWN_PRICE_EVENTS}),
c AS (SELECT id, min(run_date) AS first_cut FROM e WHERE change < 0 GROUP BY id),
g AS (
  SELECT s.*, c.first_cut FROM s LEFT JOIN c ON s.id = c.id
  WHERE s.last < (SELECT max(run_date) FROM listing_batches)
)
SELECT first_cut IS NOT NULL AS was_cut, count(*) AS listings,
  quantile_cont(date_diff('day', first, last), 0.5) AS median_days_listed,
  quantile_cont(date_diff('day', first_cut, last), 0.5) AS median_days_after_cut
FROM g GROUP BY first_cut IS NOT NULL
"""


def price_cut_response_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """The price-cut response per normalized search location."""
    rows = _batches(spark, folder)
    return ops.price_cut_response(rows, listing_locations(rows, read_table(spark, folder, "searches")))


PRICE_CUT_RESPONSE_BY_LOCATION_SQL = f"""
WITH sr AS (
  SELECT search_id, lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location FROM searches
), lc AS (
  SELECT b.id, sr.location, count(*) AS n FROM listing_batches b JOIN sr ON b.search_id = sr.search_id
  GROUP BY b.id, sr.location
), l AS (
  SELECT id, location FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY n DESC, length(location) ASC, location DESC) AS rn FROM lc
  ) WHERE rn = 1
), s AS (SELECT id, min(run_date) AS first, max(run_date) AS last FROM listing_batches GROUP BY id),
e AS ({_SHOWN_PRICE_EVENTS}),
c AS (SELECT id, min(run_date) AS first_cut FROM e WHERE change < 0 GROUP BY id),
g AS (
  SELECT s.*, c.first_cut, l.location FROM s LEFT JOIN c ON s.id = c.id JOIN l ON s.id = l.id
  WHERE s.last < (SELECT max(run_date) FROM listing_batches)
)
SELECT location, first_cut IS NOT NULL AS was_cut, count(*) AS listings,
  quantile_cont(date_diff('day', first, last), 0.5) AS median_days_listed,
  quantile_cont(date_diff('day', first_cut, last), 0.5) AS median_days_after_cut
FROM g GROUP BY location, first_cut IS NOT NULL
"""


def search_top_listing_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per search and run date, the most shown listing and its share of the rows."""
    return ops.search_top_listing_share(_batches(spark, folder))


SEARCH_TOP_LISTING_SHARE_SQL = """
WITH c AS (SELECT search_id, run_date, id, count(*) AS top_rows FROM listing_batches GROUP BY search_id, run_date, id),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id, run_date ORDER BY top_rows DESC, id ASC) AS rk FROM c),
t AS (SELECT search_id, run_date, count(*) AS rows FROM listing_batches GROUP BY search_id, run_date)
SELECT r.search_id, r.run_date, t.rows, r.id AS top_id, r.top_rows, r.top_rows / t.rows AS share
FROM r JOIN t ON r.search_id = t.search_id AND r.run_date = t.run_date WHERE r.rk = 1
"""


def location_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose most-shown location changed, with both locations, to catch re-filed listings."""
    return ops.location_moves(read_table(spark, folder, "listing_showings"))


LOCATION_MOVES_SQL = """
WITH c AS (
  SELECT id, run_date, lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location, count(*) AS n
  FROM listing_showings GROUP BY ALL
), m AS (SELECT id, run_date, max(n) AS n FROM c WHERE location <> '' GROUP BY id, run_date),
d AS (
  SELECT c.id, c.run_date, min(c.location) AS location FROM c JOIN m ON c.id = m.id AND c.run_date = m.run_date AND c.n = m.n
  WHERE c.location <> '' GROUP BY c.id, c.run_date HAVING count(*) = 1
), s AS (
  SELECT id, run_date, lag(run_date) OVER w AS previous_run_date, lag(location) OVER w AS old_location, location AS new_location
  FROM d WINDOW w AS (PARTITION BY id ORDER BY run_date)
)
SELECT * FROM s WHERE old_location <> new_location
"""


def new_listing_share_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date and location, the share of shown listings that were seen for the first time that day."""
    searches, history = (read_table(spark, folder, t) for t in ("searches", "listing_history"))
    return ops.new_listing_share_by_location(_batches(spark, folder), searches, history)


NEW_LISTING_SHARE_BY_LOCATION_SQL = """
WITH f AS (
  SELECT id, min(run_date) AS run_date FROM listing_batches
  WHERE id NOT IN (SELECT id FROM listing_history WHERE id IS NOT NULL) GROUP BY id
), b AS (
  SELECT DISTINCT run_date, lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS location, id
  FROM listing_batches JOIN searches USING (search_id)
)
SELECT b.run_date, location, count(f.id) AS new_listings, count(*) AS listings, count(f.id) / count(*) AS new_share
FROM b LEFT JOIN f ON b.id = f.id AND b.run_date = f.run_date GROUP BY b.run_date, location
"""


def rolling_distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date, about how many listings were on the market in the last 7 and 28 days, from stored daily summaries."""
    return day_sketches.rolling_distinct(day_sketches.add_batch(_batches(spark, folder), fresh_path(spark, "day-sketches")))
