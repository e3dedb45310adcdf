"""Pages in, listings out: the ingestion job as one call."""

from __future__ import annotations

from pyspark.sql import DataFrame

from homeledger.operators import crawl
from homeledger.operators import extraction as X
from homeledger.operators.records import Split


def ingest_listings(
    pages: DataFrame, selectors: X.ListingPageSelectors = X.DEFAULT_SELECTORS, on_error: str = "raise"
) -> Split:
    """Stored result pages to listing records with page positions, and the rejects.

    Keeps the latest fetch of each page and each search's crawl prefix,
    parses each kept page once, and cleans its cards with built-in
    expressions.  With ``on_error='raise'`` the listings fail on the first
    rejected page or card; ``'quarantine'`` returns the rejects instead.
    """
    return crawl.ingest_pages(crawl.crawl(pages, selectors), on_error=on_error)
