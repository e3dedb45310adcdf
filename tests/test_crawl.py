"""Crawl prefix, latest fetches, resume frontier and search URLs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from homeledger.operators import crawl

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)
LINK = '<div data-testid="pagination"><div class="_14xj7k72"><a class="qimhss0 qimhss3 qimhss9 _194zg6t8"{href}>n</a></div></div>'


def page(has_next):
    """A minimal result page whose next flag is true, false or missing (None)."""
    body = '<div data-testid="regular-listings"></div>'
    if has_next is None:
        return body
    return body + LINK.format(href=' href="?pn=x"' if has_next else "")


def _crawl(spark, stored):
    rows = [(1, p, f"https://x/?pn={p}", page(flag), T0) for p, flag in stored]
    pages = spark.createDataFrame(rows, "search_id bigint, page_no bigint, url string, html string, fetched_at timestamp")
    return crawl.crawl(pages, with_cards=False)


@pytest.mark.parametrize(
    "stored,kept",
    [
        ([(1, True), (2, False), (3, True)], [1, 2]),
        ([(1, None), (2, False)], [1]),
        ([(1, True), (3, False)], [1]),
        ([(2, False)], []),
        ([(1, True), (2, True), (3, True)], [1, 2, 3]),
        ([], []),
    ],
)
def test_crawl_prefix(spark, stored, kept):
    c = _crawl(spark, stored)
    assert sorted(r.page_no for r in crawl.crawl_prefix(c).collect()) == kept


def test_resume_frontier(spark):
    c = _crawl(spark, [(1, True), (2, True), (4, False)])
    rows = crawl.crawl_resume_frontier(c).collect()
    assert [(r.next_page_no, r.url) for r in rows] == [(3, "https://x/?pn=3")]
    assert crawl.crawl_resume_frontier(_crawl(spark, [(1, True), (2, False)])).count() == 0
    for url, following in (("https://x/?pn=1&pn=1&s=2", "https://x/?pn=1&pn=2&s=2"), ("https://x/", None)):
        c = _crawl(spark, [(1, True)])
        moved = crawl.Crawl(c.parsed.withColumn("url", F.lit(url)), c.bounds)
        assert [r.url for r in crawl.crawl_resume_frontier(moved).collect()] == [following]


def test_latest_fetch(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [
        (1, 1, "u", "<a>old</a>", T0),
        (1, 1, "u", "<a>new</a>", later),
        (1, 1, "u", "<b>tie-lower</b>", later),
        (1, 2, "u", "<x>", T0),
        (1, 2, "u", "<x>", T0),
        (1, 3, "once", "<y>", T0),
        (None, 4, "u", "<z>", T0),
        (None, 4, "u", "<z>", later),
    ]
    pages = spark.createDataFrame(rows, "search_id bigint, page_no bigint, url string, html string, fetched_at timestamp")
    got = {r.page_no: (r.html, r.fetches) for r in crawl.latest_page_fetches(pages).collect()}
    assert got == {1: ("<b>tie-lower</b>", 3), 2: ("<x>", 2), 3: ("<y>", 1), 4: ("<z>", 2)}


def test_search_urls(spark):
    searches = spark.createDataFrame([(7, "kent/Oak Hill ", 2), (8, "x", None)], "search_id bigint, location string, min_beds int")
    urls = crawl.search_urls(searches, "https://h/s", 2).collect()
    assert [(r.search_id, r.page_no, r.url) for r in urls] == [
        (7, 1, "https://h/s/kent/Oak Hill /?beds_min=2&is_retirement_home=false&is_shared_ownership=false&pn=1"),
        (7, 2, "https://h/s/kent/Oak Hill /?beds_min=2&is_retirement_home=false&is_shared_ownership=false&pn=2"),
    ]


def test_hot_page_and_long_search(spark):
    # One page fetched 300 times and one search 400 pages long, next to a small search.
    rows = [(1, 1, "u?pn=1", page(True) + f"<!-- fetch {i} -->", T0 + dt.timedelta(minutes=i)) for i in range(300)]
    rows += [(1, p, f"u?pn={p}", page(p < 400), T0) for p in range(2, 401)]
    rows += [(2, 1, "v?pn=1", page(False), T0)]
    pages = spark.createDataFrame(rows, "search_id bigint, page_no bigint, url string, html string, fetched_at timestamp")
    latest = {(r.search_id, r.page_no): (r.fetches, r.html) for r in crawl.latest_page_fetches(pages).collect()}
    assert latest[(1, 1)] == (300, page(True) + "<!-- fetch 299 -->")
    kept = crawl.crawl_prefix(crawl.crawl(pages, with_cards=False)).groupBy("search_id").count().collect()
    assert {r.search_id: r["count"] for r in kept} == {1: 400, 2: 1}


def test_search_urls_needs_a_page(spark):
    searches = spark.createDataFrame([(7, "kent/oak", 2)], "search_id bigint, location string, min_beds int")
    with pytest.raises(ValueError):
        crawl.search_urls(searches, "https://h/s", 0)


def test_crawl_sessions_by_hand(spark):
    """Parsed pages made up for the test: a gap of exactly half an hour starts a new session."""
    from datetime import datetime, timedelta

    start = datetime(2026, 3, 2, 9)
    rows = [(1, 1, 0, True, True), (1, 1, 29, True, True), (1, 2, 58, False, None), (1, 3, 88, True, False), (2, 1, 0, False, None), (2, 1, 0, False, None)]
    parsed = spark.createDataFrame([(s, p, start + timedelta(minutes=m), f, n) for s, p, m, f, n in rows],
                                   "search_id bigint, page_no bigint, fetched_at timestamp, section_found boolean, has_next boolean")
    from homeledger.operators.crawl import crawl_sessions

    got = {(r.search_id, (r.started_at - start).seconds // 60, (r.ended_at - start).seconds // 60, r.fetches, r.pages, r.blocked_fetches, r.finished)
           for r in crawl_sessions(parsed).collect()}
    assert got == {(1, 0, 58, 3, 2, 1, False), (1, 88, 88, 1, 1, 0, True), (2, 0, 0, 2, 1, 2, False)}
