"""Learned selectors: the present markup is found, and so is a renamed one, which the extraction then reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from homeledger.operators import extraction as X
from homeledger.operators.selectors import as_selectors, learn_selectors
from homeledger.sources.tables import read_table

FIELDS = {"title", "description", "address", "date", "price", "terms", "rooms", "card"}


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return read_table(spark, sf0001, "result_pages"), read_table(spark, sf0001, "listing_cards")


def test_finds_the_built_in_selectors(tables):
    learned = learn_selectors(*tables)
    assert {r.field for r in learned.collect()} == FIELDS
    assert as_selectors(learned) == X.DEFAULT_SELECTORS


def test_follows_a_renamed_site(tables):
    """The test renames every class, and the test ids inside the cards, in all pages."""
    pages, cards = tables
    renamed = pages.withColumn("html", F.regexp_replace("html", r'class="([^"]*)"', 'class="new $1 x"'))
    renamed = renamed.withColumn("html", F.regexp_replace("html", 'data-testid="listing-', 'data-testid="item-'))
    before, after = ({r.field: r for r in learn_selectors(p, cards).collect()} for p in (pages, renamed))
    for field, old in before.items():
        new = after[field]
        assert (new.tag, new.attribute) == (old.tag, old.attribute)
        assert new.value == (f"new {old.value} x" if old.attribute == "class" else old.value.replace("listing-", "item-"))
    read = lambda p, selectors: X.card_fields(X.parse_result_pages(p, selectors))
    old, new = read(pages, X.DEFAULT_SELECTORS), read(renamed, as_selectors(learn_selectors(renamed, cards)))
    assert old.count() > 0 and old.exceptAll(new).count() == 0 and new.exceptAll(old).count() == 0


def test_made_up_page(spark, tables):
    """Ties take the least value; elements without a test id or class, and fields without elements, don't count."""
    html = '<div class="b" id="l1"><p class="z"> £5 </p><p class="y">£5</p><p>£5</p><h2 data-testid="t" class="c">A <b>home</b></h2></div>'
    pages = spark.createDataFrame([(html,), (None,)], "html string")
    row = {"id": "l1", "listing_title": " A home", "price_text": "£5", "description": "", "term_texts": [], "room_texts": ["none"]}
    cards = spark.createDataFrame([row], "id string, listing_title string, description string, address string, date_text string, price_text string, term_texts array<string>, room_texts array<string>")
    got = {tuple(r) for r in learn_selectors(pages, cards).collect()}
    assert got == {("card", "div", "class", "b"), ("price", "p", "class", "y"), ("title", "h2", "data-testid", "t")}
    assert learn_selectors(pages, cards.limit(0)).count() == 0
