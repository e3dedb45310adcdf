"""Crawl bookkeeping over stored result pages: URLs, refetches and the crawl prefix.

A sequential crawl fetches page 1, 2, ... of a search and stops after the
first page without a next link.  Over a table of stored pages the same rule
becomes a per-search bound computed with aggregations only: the first gap in
the stored page numbers and the first page whose next flag is not true.
Aggregations combine map-side, so a search holding a third of all pages
never lands in one task; the bounds (one row per search) are joined back and
Spark picks a broadcast only when their measured size allows it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators import extraction as X
from homeledger.operators import records
from homeledger.functions import cleaning as C
from homeledger.session import utc_date
from homeledger.sources.tables import stored_once

# Fixed search flags of a result-page URL, between the bedroom minimum and the page number.
SEARCH_FLAGS = "&is_retirement_home=false&is_shared_ownership=false"


def search_urls(searches: DataFrame, base_url: str, max_pages: int) -> DataFrame:
    """Result-page URLs of every saved search with a minimum bedroom count, pages 1..max_pages."""
    if max_pages < 1:
        raise ValueError("max_pages must be at least 1")
    pages = searches.filter(F.col("min_beds").isNotNull()).select(
        "search_id", "location", "min_beds", F.explode(F.sequence(F.lit(1), F.lit(max_pages))).alias("page_no")
    )
    url = F.concat(
        F.lit(base_url + "/"),
        F.col("location"),
        F.lit("/?beds_min="),
        F.col("min_beds").cast("string"),
        F.lit(SEARCH_FLAGS + "&pn="),
        F.col("page_no").cast("string"),
    )
    return pages.select("search_id", F.col("page_no").cast("bigint").alias("page_no"), url.alias("url"))


def latest_page_fetches(pages: DataFrame) -> DataFrame:
    """The latest stored fetch of each (search_id, page_no), and how many fetches were stored.

    Ties on fetch time keep the greatest HTML, then the greatest URL.
    """
    return _latest_fetches(pages).select("search_id", "page_no", "url", "html", "fetched_at", "fetches")


def _latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest row of each page with all its columns, and ``fetches``, the number of its rows.

    Rows are counted from the page keys alone.  Only pages stored more than
    once have their HTML compared; all others are passed on as they are.
    """
    counts = pages.groupBy("search_id", "page_no").agg(F.count(F.lit(1)).alias("fetches"))
    repeated = counts.filter("fetches > 1").alias("repeated")
    rows = pages.alias("pages")
    same = F.col("pages.search_id").eqNullSafe(F.col("repeated.search_id")) & F.col("pages.page_no").eqNullSafe(
        F.col("repeated.page_no")
    )
    once = rows.join(repeated, same, "left_anti").withColumn("fetches", F.lit(1).cast("bigint"))
    order = ["fetched_at", "html", "url"]
    rest = [c for c in pages.columns if c not in ("search_id", "page_no", *order)]
    latest = rows.join(repeated, same, "left_semi").groupBy("search_id", "page_no").agg(
        F.max(F.struct(*order, *rest)).alias("best"), F.count(F.lit(1)).alias("fetches")
    )
    return once.unionByName(latest.select("search_id", "page_no", "best.*", "fetches"))


def crawl_bounds(flags: DataFrame) -> DataFrame:
    """Per search, the last page a sequential crawl keeps (``last_kept``).

    ``flags`` has one row per (search_id, page_no) with ``has_next``.  Pages
    1..last_kept are kept: all are stored, and every one before the last has
    a next link.  Searches without page 1 get no row.
    """
    stored = flags.filter(F.col("page_no") >= 1).select("search_id", "page_no", "has_next")
    keys = stored.select("search_id", "page_no")
    after = keys.select("search_id", (F.col("page_no") + 1).alias("page_no"))
    gaps = after.join(keys, ["search_id", "page_no"], "left_anti")
    first_gap = gaps.groupBy("search_id").agg(F.min("page_no").alias("gap"))
    stops = stored.groupBy("search_id").agg(
        F.max(F.col("page_no") == 1).alias("has_first"),
        F.min(F.when(~F.coalesce(F.col("has_next"), F.lit(False)), F.col("page_no"))).alias("stop"),
    )
    bounds = stops.filter(F.col("has_first")).join(first_gap, "search_id")
    last = F.least(F.col("gap") - 1, F.coalesce(F.col("stop"), F.col("gap") - 1))
    return bounds.select("search_id", last.alias("last_kept"))


def crawl_sessions(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Runs of a search's fetches with less than the gap between them: when, what, blocked or not, finished or not.

    Takes parsed pages, repeats included.  Fetches at one moment are combined
    before any are put in order.
    """
    # Spark joins events that are exactly one gap apart; timestamps count microseconds.
    session = F.session_window("fetched_at", f"{gap_minutes * 60_000_000 - 1} microseconds")
    found = parsed.groupBy("search_id", session).agg(
        F.min("fetched_at").alias("started_at"), F.max("fetched_at").alias("ended_at"), F.count("*").alias("fetches"), F.collect_set("page_no").alias("pages"),
        F.count_if(~F.col("section_found")).alias("blocked_fetches"), F.coalesce(F.bool_or(~F.col("has_next")), F.lit(False)).alias("finished"),
    )
    return found.select("search_id", "started_at", "ended_at", "fetches", F.size("pages").cast("bigint").alias("pages"), "blocked_fetches", "finished")


def keep_crawled(parsed: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows of ``parsed`` on pages the crawl keeps."""
    return parsed.join(bounds, "search_id").filter(
        (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("last_kept"))
    ).drop("last_kept")


class Crawl(NamedTuple):
    """The latest fetch of each stored page parsed once, and the crawl's per-search bounds."""

    parsed: DataFrame
    bounds: DataFrame

    @property
    def kept(self) -> DataFrame:
        return keep_crawled(self.parsed, self.bounds)


def crawl(pages: DataFrame, selectors: X.ListingPageSelectors = X.DEFAULT_SELECTORS, with_cards: bool = True) -> Crawl:
    """Keep the latest fetch of each page, parse it once, and bound each search's crawl.

    The parsed pages feed both the bounds and the kept rows, so they are
    stored in the shared folder: every page is parsed once, also when an
    executor is lost, and nothing stays in the executors' memory.
    """
    latest = latest_page_fetches(pages)
    return crawl_parsed(X.parse_result_pages(latest, selectors, with_cards=with_cards))


def crawl_parsed(parsed: DataFrame) -> Crawl:
    """Bound each search's crawl over parsed pages holding one fetch per page."""
    parsed = stored_once(parsed, "parsed-pages")
    return Crawl(parsed, crawl_bounds(parsed.select("search_id", "page_no", "has_next")))


def latest_parsed(parsed: DataFrame) -> DataFrame:
    """Apply the latest-fetch rule to parsed pages that still carry their ``html``.

    Used when pages were parsed as they arrived: the winner's parsed fields
    travel with it.  The HTML is read only for pages stored more than once.
    """
    return _latest_fetches(parsed).drop("html", "fetches")


def crawl_prefix(c: Crawl) -> DataFrame:
    """Kept pages with their next-link flag and no_pagination error."""
    return X.next_page_flags(c.kept)


def crawl_resume_frontier(c: Crawl) -> DataFrame:
    """For each search whose last kept page still has a next link, the next page to fetch and its URL.

    The URL is that of the last kept page with its final ``pn`` value replaced; null when it has none.
    """
    last = c.parsed.join(c.bounds, "search_id").filter(F.col("page_no") == F.col("last_kept"))
    nxt = F.col("page_no") + 1
    pattern = "^(.*pn=)[0-9]+(.*)$"
    replaced = F.concat(F.regexp_extract("url", pattern, 1), nxt.cast("string"), F.regexp_extract("url", pattern, 2))
    url = F.when(F.col("url").rlike(pattern), replaced)
    return last.filter(F.coalesce(F.col("has_next"), F.lit(False))).select(
        "search_id", nxt.alias("next_page_no"), url.alias("url")
    )


INGESTED_COLUMNS = records.INGESTED_COLUMNS


def _page_rejects(kept: DataFrame) -> DataFrame:
    return kept.select(
        "search_id",
        "page_no",
        F.lit(None).cast("bigint").alias("card_pos"),
        F.lit(None).cast("string").alias("id"),
        X.page_error(kept).alias("error"),
    ).filter(F.col("error").isNotNull())


def ingest_pages(c: Crawl, on_error: str = "raise") -> records.Split:
    """Kept, valid pages' valid cards as listing records; rejected pages and cards set aside.

    Rejects carry positions, id (null for a page) and the first error code.
    With ``on_error='raise'`` the listings fail on the first reject.
    """
    kept = c.kept
    page_split = records.split_on_error(kept, X.page_error(kept), on_error, "page")
    cards = X.explode_cards(page_split.good, keep=("search_id", "page_no"))
    cleaned = records.clean_cards(cards)
    card_split = records.split_on_error(cleaned, F.col("error"), on_error, "card")
    good = card_split.good.withColumn("finger_print", C.fingerprint()).select(*INGESTED_COLUMNS)
    rejects = _page_rejects(kept).unionByName(card_split.rejects.select("search_id", "page_no", "card_pos", "id", "error"))
    return records.Split(good, rejects)


def page_error_report(pages: DataFrame, c: Crawl) -> DataFrame:
    """Per stored search: pages stored and kept, kept pages rejected by reason, and cards kept or rejected."""
    stored = pages.groupBy("search_id").agg(F.count_distinct("page_no").alias("stored_pages"))
    kept = c.kept
    err = X.page_error(kept)
    page_stats = kept.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("kept_pages"),
        F.count(F.when(err == "no_listings_section", F.lit(1))).alias("no_section_pages"),
        F.count(F.when(err == "no_pagination", F.lit(1))).alias("no_pager_pages"),
    )
    cards = X.explode_cards(kept.filter(err.isNull()), keep=("search_id", "page_no"))
    card_err = records.clean_cards(cards).select("search_id", "error")
    card_stats = card_err.groupBy("search_id").agg(
        F.count(F.when(F.col("error").isNull(), F.lit(1))).alias("cards_ok"),
        F.count(F.when(F.col("error").isNotNull(), F.lit(1))).alias("cards_rejected"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        stored.join(page_stats, "search_id", "left")
        .join(card_stats, "search_id", "left")
        .select(
            "search_id",
            "stored_pages",
            *[
                F.coalesce(F.col(c), zero).alias(c)
                for c in ("kept_pages", "no_section_pages", "no_pager_pages", "cards_ok", "cards_rejected")
            ],
        )
    )


def pages_fetched_on(pages: DataFrame, day) -> DataFrame:
    """Stored pages whose fetch time falls on a UTC calendar date."""
    day = day if isinstance(day, Column) else F.lit(day).cast("date")
    return pages.filter(utc_date(F.col("fetched_at")) == day)
