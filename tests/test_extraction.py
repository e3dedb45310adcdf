"""Page extraction: the tree builder, the site selectors, foreign markup and a rendering round trip."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from homeledger.functions.html import Match, find, find_all, parse
from homeledger.operators import crawl
from homeledger.operators import extraction as X
from homeledger.operators import records

# A result page written from the site's selectors; listing values are made up for the test.
EXAMPLE_PAGE = """
<div class="dkr2t82" id="promo_1">Outside the section, so ignored</div>
<div data-testid="regular-listings">
  <div class="dkr2t82" id="listing_7">
    <p data-testid="listing-price">£450,000</p>
    <h2 data-testid="listing-title">3 bed <b>flat</b> for sale</h2>
    <address class="m6hnz62 _194zg6t9">12 High Street</address>
    <p class="m6hnz63 _194zg6t9">Garden &amp; garage</p>
    <ul><li class="_1wickv1">3 Bedrooms</li><li class="_1wickv1">2 Bathrooms</li></ul>
    <div class="jc64990 jc64994 _194zg6tb">Freehold</div>
    <ul><li class="jlg7241">Listed on 1st Mar 2024</li></ul>
  </div>
</div>
<div data-testid="pagination">
  <ol><li class="_14xj7k74">1</li><li class="_14xj7k74">2</li></ol>
  <div class="_14xj7k72"><a class="qimhss0 qimhss3 qimhss9 _194zg6t8" href="?pn=2">Next</a></div>
</div>
"""

PAGE_SCHEMA = "search_id bigint, page_no bigint, url string, html string, fetched_at timestamp"
T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_example_page(spark):
    pages = _pages(spark, [(1, 1, "u?pn=1", EXAMPLE_PAGE, T0)])
    parsed = X.parse_result_pages(pages, with_text=True)
    page = parsed.first()
    assert page.has_next is True and page.page_count == 2 and page.section_found
    c = crawl.crawl(pages)
    listing = crawl.ingest_pages(c).good.first()
    assert tuple(listing)[3:] == (
        "listing_7", "3 bed flat for sale", "Garden & garage", "2024-03-01", "12 High Street",
        450000, 3, 2, 0, "['Freehold']", "listing_7450000",
    )


def test_tree_builder_quirks():
    html = (
        '<html><head><script>var s = "</p><div class=dkr2t82>";</script><style>.x{}</style></head><body>'
        '<div data-testid="regular-listings"><!-- a <div class="dkr2t82"> in a comment -->'
        '<div class="dkr2t82 featured" id="a"><h2 data-testid="listing-title">Big <b>bold</h2>'
        '<div class="dkr2t82" id="nested"><p data-testid="listing-price">&pound;1</p></div></div>'
        '<div class="dkr2t82"><br><img src=x><p>no id</p></div>'
        '</div></body></html>'
    )
    doc = parse(html)
    section = find(doc, Match.of("div", data_testid="regular-listings"))
    cards = find_all(section, Match.of("div", class_="dkr2t82"))
    assert [c.get("id") for c in cards] == ["a", "nested", None]
    assert find(cards[0], Match.of("h2", data_testid="listing-title")).text() == "Big bold"
    assert find(cards[1], Match.of("p", data_testid="listing-price")).text() == "£1"
    assert "var s" not in doc.text()
    # Whole class list must match a value with spaces.
    assert find(doc, Match.of("div", class_="dkr2t82 featured")) is cards[0]
    assert find(doc, Match.of("div", class_="featured dkr2t82")) is None


def test_missing_parts_give_errors(spark):
    no_section = '<div data-testid="pagination"><div class="_14xj7k72"><a class="qimhss0 qimhss3 qimhss9 _194zg6t8" href="">x</a></div></div>'
    no_pager = '<div data-testid="regular-listings"></div>'
    pages = _pages(spark, [(1, 1, "u", no_section, T0), (1, 2, "u", no_pager, T0)])
    parsed = X.parse_result_pages(pages, with_text=True)
    sections = {r.page_no: (r.section_text, r.error) for r in X.select_listing_section(parsed).collect()}
    assert sections == {1: (None, "no_listings_section"), 2: ("", None)}
    flags = {r.page_no: (r.has_next, r.error) for r in X.next_page_flags(parsed).collect()}
    assert flags == {1: (False, None), 2: (None, "no_pagination")}
    counts = {r.page_no: (r.page_count, r.error) for r in X.page_counts(parsed).collect()}
    assert counts == {1: (0, None), 2: (None, "no_pagination")}
    assert X.explode_cards(parsed).count() == 0


def test_foreign_selectors(spark):
    pages = spark.createDataFrame(
        [
            (1, '<NAV><ul><li>a</li><li>b<li>c</ul></NAV><ARTICLE><H1>Title &amp; <i>more</i></H1></ARTICLE>'
                '<div class="top ad">Buy <script>x()</script>now<!-- c --></div>'),
            (2, "<p>nothing here</p>"),
        ],
        "page_id bigint, html string",
    )
    fields = [
        X.Field("h1_text", (Match.of("article"), Match.of("h1"))),
        X.Field("nav_items", (Match.of("nav"),), kind="count", count=Match.of("li")),
        X.Field("ad_text", (Match.of("div", class_="ad"),)),
    ]
    got = {r.page_id: tuple(r)[1:] for r in X.extract_fields(pages, ("page_id",), fields).collect()}
    assert got == {1: ("Title & more", 3, "Buy now"), 2: (None, 0, None)}


def _render(listings):
    """Write listing rows into result-page HTML with Spark, the way the site marks them up."""
    def opt(cond, html):
        return F.when(cond, html).otherwise(F.lit(""))

    card = F.concat(
        F.lit('<div class="dkr2t82" id="'), F.col("id"), F.lit('">'),
        opt(F.col("price") != 0, F.concat(F.lit('<p data-testid="listing-price">£'), F.format_number("price", 0), F.lit("</p>"))),
        F.lit('<h2 data-testid="listing-title">'), F.col("listing_title"), F.lit("</h2>"),
        F.lit('<address class="m6hnz62 _194zg6t9">'), F.col("address"), F.lit("</address>"),
        F.lit('<p class="m6hnz63 _194zg6t9">'), F.col("description"), F.lit("</p><ul>"),
        F.concat(F.lit('<li class="_1wickv1">'), F.col("bedrooms").cast("string"), F.lit(" Bedrooms</li>")),
        F.lit("</ul>"),
        F.lit('<ul><li class="jlg7241">Listed on '), F.date_format("listed", "d MMM yyyy"), F.lit("</li></ul></div>"),
    )
    cards = listings.select("search_id", "page_no", "card_pos", card.alias("card"))
    pages = cards.groupBy("search_id", "page_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("card_pos", "card"))), lambda s: s["card"]), "").alias("cards")
    )
    html = F.concat(
        F.lit('<div data-testid="regular-listings">'), F.col("cards"),
        F.lit('</div><div data-testid="pagination"><div class="_14xj7k72"><a class="qimhss0 qimhss3 qimhss9 _194zg6t8" href="'),
        F.when(F.col("page_no") < 3, F.lit("?next")).otherwise(F.lit("")), F.lit('">Next</a></div></div>'),
    )
    return pages.select("search_id", "page_no", F.lit("u").alias("url"), html.alias("html"), F.lit(T0).alias("fetched_at"))


def test_round_trip(spark):
    rows = []
    for s in range(2):
        for p in range(1, 4):
            for c in range(3):
                n = s * 100 + p * 10 + c
                rows.append((s, p, c, f"listing_{n}", f"{c + 1} bed flat", f"Desc {n} with &lt;", f"{n} Road", n * 1000, c + 1,
                             dt.date(2024, 1 + c, 1 + p)))
    listings = spark.createDataFrame(
        rows,
        "search_id bigint, page_no bigint, card_pos bigint, id string, listing_title string, description string, "
        "address string, price bigint, bedrooms bigint, listed date",
    )
    out = crawl.ingest_pages(crawl.crawl(_render(listings)), on_error="quarantine").good
    got = {r.id: (r.search_id, r.page_no, r.card_pos, r.price, r.bedrooms, r.listed_date, r.description) for r in out.collect()}
    want = {r[3]: (r[0], r[1], r[2], r[7], r[8], r[9].isoformat(), r[5].replace("&lt;", "<")) for r in rows}
    assert got == want


def test_odd_cards_in_stored_pages(spark, sf001):
    from homeledger.sources.tables import read_result_pages, table_path

    pages = read_result_pages(spark, table_path(sf001, "result_pages"))
    cards = X.card_fields(X.parse_result_pages(pages))
    assert cards.filter(F.col("id").startswith("promo_")).count() == 0
    assert cards.filter(F.col("price_text").contains("&pound;")).count() == 0
    split = records.ingest_listing_cards(cards, on_error="quarantine")
    assert split.good.count() + split.rejects.count() == cards.count()


def _dump(el, out):
    out.append(("<", el.tag, tuple(sorted(el.attrs.items()))))
    for c in el.children:
        if isinstance(c, str):
            out.append(("t", c))
        else:
            _dump(c, out)
    out.append((">", el.tag))
    return out


def test_fast_tokenizer_builds_the_standard_tree(odd, sf001):
    import duckdb

    from homeledger.functions import html as H

    pages = []
    for folder in (odd, sf001):
        for table in ("result_pages", "pages"):
            pages += [r[0] for r in duckdb.sql(f"SELECT html FROM '{folder}/{table}.parquet'").fetchall() if r[0]]
    # Made-up markup outside the fast grammar; parse() must fall back and agree with the standard tokenizer.
    pages += [
        "<p>a < b and <3</p><",
        "<div class=>x</div>",
        "<?xml version='1.0'?><a>t</a>",
        "<!--> odd comment --><p>x</p>",
        "<div a='1'b=\"2\">q</div>",
        "<script>if (a <!-- b) {}</script><p>z</p>",
        "<![CDATA[ x ]]><b>y</b>",
        "<p>unterminated &amp entity",
    ]
    for h in pages:
        assert _dump(H.parse(h), []) == _dump(H.parse_with_stdlib(h), []), h[:80]


def test_pages_stored_as_files(spark, scratch_dir):
    from homeledger.sources.tables import read_page_files

    folder = os.path.join(scratch_dir, "pages")
    os.makedirs(folder)
    for search, page in [(11, 1), (11, 2), (12, 1)]:
        with open(os.path.join(folder, f"search-{search}-page-{page}.html"), "w", encoding="utf-8") as f:
            f.write(EXAMPLE_PAGE.replace("listing_7", f"listing_{search}{page}"))
    pages = read_page_files(spark, folder, r"search-(\d+)-page-(\d+)\.html$")
    assert sorted((r.search_id, r.page_no) for r in pages.collect()) == [(11, 1), (11, 2), (12, 1)]
    ids = sorted(r.id for r in crawl.ingest_pages(crawl.crawl(pages)).good.collect())
    assert ids == ["listing_111", "listing_112", "listing_121"]


def test_listing_selectors_on_foreign_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").select(
        F.col("page_id").alias("search_id"), F.lit(1).cast("bigint").alias("page_no"), "url", "html",
        F.lit(T0).alias("fetched_at"),
    )
    nav_lists = X.ListingPageSelectors(section=Match.of("nav"), card=Match.of("li"))
    cards = X.explode_cards(X.parse_result_pages(pages, nav_lists)).groupBy("search_id").count()
    fields = [X.Field("nav_items", (Match.of("nav"),), kind="count", count=Match.of("li"))]
    counts = X.extract_fields(pages.select(F.col("search_id").alias("page_id"), "html"), ("page_id",), fields)
    got = {r.search_id: r["count"] for r in cards.collect()}
    want = {r.page_id: r.nav_items for r in counts.collect() if r.nav_items}
    assert got == want and len(got) > 0


def test_ingest_listings_plan(spark):
    from homeledger.plans.ingest import ingest_listings

    pages = _pages(spark, [(1, 1, "u?pn=1", EXAMPLE_PAGE, T0)])
    split = ingest_listings(pages, on_error="quarantine")
    assert [r.id for r in split.good.collect()] == ["listing_7"]
    assert split.rejects.count() == 0


def test_page_files_with_unknown_names_fail(spark, scratch_dir):
    import pytest
    from pyspark.errors import PySparkException

    from homeledger.sources.tables import read_page_files

    folder = os.path.join(scratch_dir, "pages")
    os.makedirs(folder)
    for name in ("search-1-page-1.html", "notes.html"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("<p>x</p>")
    with pytest.raises(PySparkException):
        read_page_files(spark, folder, r"search-(\d+)-page-(\d+)\.html$").collect()


def test_a_worker_holds_few_pages_at_once(spark, monkeypatch):
    """Its memory hardly grows over a task of 200 MB of pages."""
    def resident(html, *_):
        with open("/proc/self/statm") as sizes:
            return dict.fromkeys([f.name for f in fields]) | {"page_count": int(sizes.read().split()[1]) * 4096 >> 20}

    fields = X.PAGE_FIELDS
    monkeypatch.setattr(X, "read_listing_page", resident)
    html = F.repeat(F.lit("page "), 10_000)
    pages = spark.range(0, 4000, 1, 1).select(F.col("id").alias("search_id"), F.col("id").alias("page_no"), html.alias("html"))
    sizes = [r.page_count for r in X.parse_result_pages(pages, keep=("search_id", "page_no")).collect()]
    assert len(sizes) == 4000 and max(sizes) - sizes[0] < 40
