"""Jobs over stored search-result pages: URLs, parsing, crawl bookkeeping and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.functions.html import Match
from homeledger.operators import crawl as ops
from homeledger.operators import extraction as X
from homeledger.operators.selectors import learn_selectors
from homeledger.sources import tables
from homeledger.session import fresh_path
from homeledger.sources.quarantine import set_aside
from homeledger.sources.tables import read_table, table_path

# Site root of the result-page URLs the URL job builds, and how many pages it plans per search.
SEARCH_BASE_URL = "https://homes.example.test/search/homes"
SEARCH_MAX_PAGES = 5


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_result_pages(spark, table_path(folder, "result_pages"))


def read_result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored result page under the declared schema, as the source of ingestion."""
    return _pages(spark, folder)


READ_RESULT_PAGES_SQL = "SELECT search_id, page_no, url, html, fetched_at FROM result_pages"


def search_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Result-page URLs to fetch for every saved search, pages 1 to five."""
    return ops.search_urls(read_table(spark, folder, "searches"), SEARCH_BASE_URL, SEARCH_MAX_PAGES)


SEARCH_PAGE_URLS_SQL = f"""
SELECT s.search_id, CAST(p.page_no AS BIGINT) AS page_no,
  '{SEARCH_BASE_URL}/' || s.location || '/?beds_min=' || CAST(s.min_beds AS VARCHAR)
    || '&is_retirement_home=false&is_shared_ownership=false&pn=' || CAST(p.page_no AS VARCHAR) AS url
FROM searches s, range(1, {SEARCH_MAX_PAGES} + 1) p(page_no)
WHERE s.min_beds IS NOT NULL
"""


def latest_page_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored fetch of each search result page, with the number of stored fetches."""
    return ops.latest_page_fetches(_pages(spark, folder))


LATEST_PAGE_FETCHES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY search_id, page_no ORDER BY fetched_at DESC, html DESC, url DESC) AS rn,
    count(*) OVER (PARTITION BY search_id, page_no) AS fetches
  FROM result_pages
)
SELECT search_id, page_no, url, html, fetched_at, fetches FROM r WHERE rn = 1
"""


def select_listing_section(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored page's listings-section text, or the no_listings_section error."""
    return X.select_listing_section(X.parse_result_pages(_pages(spark, folder), with_text=True, with_cards=False))


def next_page_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored page's pager has a next link with a target."""
    return X.next_page_flags(X.parse_result_pages(_pages(spark, folder), with_cards=False))


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pager items shown on each stored page."""
    return X.page_counts(X.parse_result_pages(_pages(spark, folder), with_cards=False))


def explode_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing card inside each stored page's listings section."""
    cards = X.explode_cards(X.parse_result_pages(_pages(spark, folder)))
    return cards.select("search_id", "page_no", "fetched_at", "card_pos", "id")


def card_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Raw title, description, address, date, price, term and room texts of every stored card."""
    return X.card_fields(X.parse_result_pages(_pages(spark, folder)))


def crawl_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each search's stored pages from page 1 through the first page without a next link."""
    return ops.crawl_prefix(ops.crawl(_pages(spark, folder), with_cards=False))


def crawl_resume_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """For searches whose crawl stopped early, the next result page to fetch."""
    return ops.crawl_resume_frontier(ops.crawl(_pages(spark, folder), with_cards=False))


def ingest_result_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored result pages turned into clean listings with their page positions; rejects quarantined."""
    split = ops.ingest_pages(ops.crawl(_pages(spark, folder)), on_error="quarantine")
    return set_aside(split, fresh_path(spark, "page-rejects"))


def page_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per search: pages stored and kept by the crawl, and kept pages and cards rejected."""
    pages = _pages(spark, folder)
    return ops.page_error_report(pages, ops.crawl(pages))


# Fields read from generic web pages to exercise the selector engine on foreign markup.
FOREIGN_PAGE_FIELDS = [
    X.Field("h1_text", (Match.of("article"), Match.of("h1"))),
    X.Field("nav_items", (Match.of("nav"),), kind="count", count=Match.of("li")),
    X.Field("ad_text", (Match.of("div", class_="ad"),)),
]


def foreign_page_selectors(spark: SparkSession, folder: str) -> DataFrame:
    """Selector-driven extraction applied to generic web pages not written for it."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "html")
    return X.extract_fields(pages, ("page_id",), FOREIGN_PAGE_FIELDS)


def crawl_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each crawl of a saved search: when it ran, what it fetched, whether it was blocked or reached the last page."""
    return ops.crawl_sessions(X.parse_result_pages(_pages(spark, folder), with_cards=False))


def learned_page_selectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which page elements hold each card field, found from card values that are already known."""
    return learn_selectors(_pages(spark, folder), read_table(spark, folder, "listing_cards"))
