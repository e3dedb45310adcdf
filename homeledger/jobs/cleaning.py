"""Jobs that clean raw listing cards and conform listing rows to the record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.operators import cleaning as ops
from homeledger.operators import records
from homeledger.session import fresh_path
from homeledger.sources.quarantine import set_aside
from homeledger.sources.tables import read_table

# White space as Python's strip() understands it, for the SQL statements below.
_WS = r"[\s\x0b\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Minimum bedrooms of the saved search that the search filter job applies.
DEFAULT_MIN_BEDS = 2


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-pound prices from raw card price texts, with 'bad_price' for texts that are not prices."""
    return ops.clean_prices(read_table(spark, folder, "listing_cards"))


# Whole pounds of price_text, or null when it is not a whole number after removing '£' and ','.
_PRICE_VALUE = (
    f"CASE WHEN regexp_full_match(translate(price_text, '£,', ''), '{_WS}*[+-]?[0-9]+{_WS}*') "
    "THEN TRY_CAST(regexp_extract(translate(price_text, '£,', ''), '[+-]?[0-9]+', 0) AS BIGINT) END"
)
_PRICE_ERROR = f"CASE WHEN price_text IS NOT NULL AND ({_PRICE_VALUE}) IS NULL THEN 'bad_price' END"

CLEAN_PRICES_SQL = f"""
SELECT search_id, page_no, card_pos, price_text,
  CASE WHEN price_text IS NULL THEN 0 ELSE {_PRICE_VALUE} END AS price,
  {_PRICE_ERROR} AS error
FROM listing_cards
"""


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """yyyy-MM-dd listing dates from raw card date texts, with 'bad_date' for unreadable ones."""
    return ops.clean_dates(read_table(spark, folder, "listing_cards"))


_DATE_PARTS = rf"([0-9]{{1,2}}){_WS}+([A-Za-z]{{3}}){_WS}+([0-9]{{4}})"
# The date text's second piece after 'on ', ordinal suffixes removed.
_DATE_REST = r"regexp_replace(string_split(date_text, 'on ')[2], '([0-9]+)(st|nd|rd|th)', '\1', 'g')"
# The date it names, or null.
_DATE_VALUE = f"""(CASE WHEN regexp_full_match({_DATE_REST}, '{_DATE_PARTS}') THEN
  try_strptime(printf('%04d-%02d-%02d',
    CAST(regexp_extract({_DATE_REST}, '{_DATE_PARTS}', 3) AS INTEGER),
    list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                  lower(regexp_extract({_DATE_REST}, '{_DATE_PARTS}', 2))),
    CAST(regexp_extract({_DATE_REST}, '{_DATE_PARTS}', 1) AS INTEGER)), '%Y-%m-%d') END)"""
_DATE_OK = f"({_DATE_VALUE} IS NOT NULL AND year({_DATE_VALUE}) >= 1)"
_DATE_ERROR = f"CASE WHEN date_text IS NOT NULL AND NOT {_DATE_OK} THEN 'bad_date' END"

CLEAN_DATES_SQL = f"""
SELECT search_id, page_no, card_pos, date_text,
  CASE WHEN date_text IS NULL THEN '' WHEN {_DATE_OK} THEN strftime({_DATE_VALUE}, '%Y-%m-%d') END AS listed_date,
  {_DATE_ERROR} AS error
FROM listing_cards
"""


def encode_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's term badges as one list-literal string such as ['Leasehold', 'Chain free']."""
    return ops.encode_terms(read_table(spark, folder, "listing_cards"))


def room_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bedroom, bathroom and living-room counts from card room labels, with 'bad_room' errors."""
    return ops.room_counts(read_table(spark, folder, "listing_cards"))


# Per card: its labels parsed, whether any label is not one number, and the last label of each kind.
_ROOMS_CTE = """
rl AS (
  SELECT *, list_transform(coalesce(room_texts, []),
      lambda x: {'t': lower(x), 'n': regexp_extract_all(lower(x), '[0-9]+')}) AS p
  FROM listing_cards
), rk AS (
  SELECT *,
    len(list_filter(p, lambda e: coalesce(len(e.n), 0) <> 1)) > 0 AS bad,
    list_filter(p, lambda e: len(e.n) = 1 AND contains(e.t, 'bed')) AS beds,
    list_filter(p, lambda e: len(e.n) = 1 AND NOT contains(e.t, 'bed') AND contains(e.t, 'bath')) AS baths,
    list_filter(p, lambda e: len(e.n) = 1 AND NOT contains(e.t, 'bed') AND NOT contains(e.t, 'bath')
                         AND contains(e.t, 'living')) AS livings
  FROM rl
)"""

ROOM_COUNTS_SQL = f"""
WITH {_ROOMS_CTE}
SELECT search_id, page_no, card_pos,
  CASE WHEN NOT bad THEN coalesce(TRY_CAST(beds[-1].n[1] AS BIGINT), 0) END AS bedrooms,
  CASE WHEN NOT bad THEN coalesce(TRY_CAST(baths[-1].n[1] AS BIGINT), 0) END AS bathrooms,
  CASE WHEN NOT bad THEN coalesce(TRY_CAST(livings[-1].n[1] AS BIGINT), 0) END AS livingrooms,
  CASE WHEN bad THEN 'bad_room' END AS error
FROM rk
"""


def add_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Each daily-batch row with its fingerprint: id followed by the decimal price."""
    rows = read_table(spark, folder, "listing_batches")
    return ops.add_fingerprint(rows).select("run_date", "search_id", "page_no", "card_pos", "id", "price", "finger_print")


ADD_FINGERPRINT_SQL = """
SELECT run_date, search_id, page_no, card_pos, id, price, id || CAST(price AS VARCHAR) AS finger_print
FROM listing_batches
"""


def conform_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-batch rows under the fixed eleven-column record; 'bad_type' rows quarantined."""
    split = records.conform_listings(read_table(spark, folder, "listing_batches"), on_error="quarantine")
    return set_aside(split, fresh_path(spark, "batch-rejects"))


CONFORM_LISTINGS_SQL = """
SELECT id, listing_title, description, listed_date, address, price, bedrooms, bathrooms, livingrooms, terms,
  id || CAST(price AS VARCHAR) AS finger_print
FROM listing_batches
WHERE id IS NOT NULL AND price IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
  AND livingrooms IS NOT NULL
"""


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cards that break a validity rule, each with the first reason that applies."""
    return records.split_rejects(read_table(spark, folder, "listing_cards"))


# Every card with its first reject reason, null when it is valid.
_CARD_ERRORS_CTE = f"""{_ROOMS_CTE}, e AS (
  SELECT search_id, page_no, card_pos, id,
    coalesce(CASE WHEN id IS NULL THEN 'missing_id' END, {_DATE_ERROR}, {_PRICE_ERROR},
             CASE WHEN bad THEN 'bad_room' END) AS error
  FROM rk
)"""

SPLIT_REJECTS_SQL = f"""
WITH {_CARD_ERRORS_CTE}
SELECT search_id, page_no, card_pos, id, error FROM e WHERE error IS NOT NULL
"""


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected cards per search and reason, with the search's card count and reject share."""
    return records.reject_summary(read_table(spark, folder, "listing_cards"))


REJECT_SUMMARY_SQL = f"""
WITH {_CARD_ERRORS_CTE}, t AS (SELECT search_id, count(*) AS cards FROM listing_cards GROUP BY search_id)
SELECT e.search_id, e.error, count(*) AS rejects, any_value(t.cards) AS cards, count(*) / any_value(t.cards) AS share
FROM e JOIN t ON e.search_id = t.search_id
WHERE e.error IS NOT NULL
GROUP BY e.search_id, e.error
"""


def ingest_listing_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Raw cards cleaned into listing records with their positions; rejects quarantined."""
    split = records.ingest_listing_cards(read_table(spark, folder, "listing_cards"), on_error="quarantine")
    return set_aside(split, fresh_path(spark, "card-rejects"))


def filter_search(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-batch rows meeting a saved search's minimum bedrooms, with the search's location."""
    rows = read_table(spark, folder, "listing_batches")
    searches = read_table(spark, folder, "searches")
    return records.filter_search(rows, searches, DEFAULT_MIN_BEDS)


FILTER_SEARCH_SQL = f"""
SELECT b.run_date, b.search_id, b.page_no, b.card_pos, b.id, s.location, b.price, b.bedrooms
FROM listing_batches b LEFT JOIN searches s ON b.search_id = s.search_id
WHERE b.bedrooms >= {DEFAULT_MIN_BEDS}
"""
