"""The listing record, rejects and search filtering."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from homeledger.operators import records
from homeledger.schema import LISTING_COLUMNS

CARD_SCHEMA = (
    "search_id bigint, page_no bigint, card_pos bigint, id string, listing_title string, description string, "
    "address string, date_text string, price_text string, term_texts array<string>, room_texts array<string>"
)
BATCH_SCHEMA = (
    "run_date date, search_id bigint, page_no bigint, card_pos bigint, id string, listing_title string, "
    "description string, listed_date string, address string, price bigint, bedrooms bigint, bathrooms bigint, "
    "livingrooms bigint, terms string"
)


def _card(pos, id_, date="Listed on 1st Mar 2024", price="£100", rooms=("1 bed",), title=None):
    return (1, 1, pos, id_, title, "d", "a", date, price, ["Freehold"], list(rooms))


def test_split_rejects_first_reason(spark):
    cards = spark.createDataFrame(
        [
            _card(0, "ok"),
            _card(1, None, date="bad", price="POA", rooms=("Studio",)),
            _card(2, "x", date="bad", price="POA"),
            _card(3, "y", price="POA", rooms=("Studio",)),
            _card(4, "z", rooms=("Studio",)),
            _card(5, "ok2", date=None, price=None, rooms=()),
        ],
        CARD_SCHEMA,
    )
    got = {r.card_pos: r.error for r in records.split_rejects(cards).collect()}
    assert got == {1: "missing_id", 2: "bad_date", 3: "bad_price", 4: "bad_room"}


def test_ingest_listing_cards(spark):
    cards = spark.createDataFrame([_card(0, "listing_7", title=None), _card(1, None)], CARD_SCHEMA)
    split = records.ingest_listing_cards(cards, on_error="quarantine")
    good = split.good.collect()
    assert len(good) == 1
    row = good[0]
    assert row.listing_title == "" and row.listed_date == "2024-03-01" and row.price == 100
    assert row.bedrooms == 1 and row.terms == "['Freehold']" and row.finger_print == "listing_7100"
    assert [r.error for r in split.rejects.collect()] == ["missing_id"]


def test_raise_mode_fails_the_run(spark):
    cards = spark.createDataFrame([_card(0, "a"), _card(1, "b", price="POA")], CARD_SCHEMA)
    with pytest.raises(PySparkException):
        records.ingest_listing_cards(cards).good.collect()


def test_conform_listings(spark):
    rows = spark.createDataFrame(
        [
            ("2026-03-02", 1, 1, 0, "a", "t", None, "", "addr", 5, 1, 1, 0, "[]"),
            ("2026-03-02", 1, 1, 1, "a", "t", None, "", "addr", 5, 1, 1, 0, "[]"),
            ("2026-03-02", 1, 1, 2, "b", "t", "d", "", "addr", None, 1, 1, 0, "[]"),
            ("2026-03-02", 1, 1, 3, None, "t", "d", "", "addr", 1, 1, 1, 0, "[]"),
        ],
        BATCH_SCHEMA.replace("run_date date", "run_date string"),
    )
    split = records.conform_listings(rows, on_error="quarantine")
    good = split.good.collect()
    assert split.good.columns == LISTING_COLUMNS
    assert len(good) == 2 and good[0].description is None and good[0].finger_print == "a5"
    assert split.rejects.count() == 2 and {r.error for r in split.rejects.collect()} == {"bad_type"}
    with pytest.raises(PySparkException):
        records.conform_listings(rows).good.collect()


def test_filter_search(spark):
    rows = spark.createDataFrame(
        [
            ("2026-03-02", 1, 1, 0, "a", None, None, "", "", 5, 3, 1, 0, "[]"),
            ("2026-03-02", 2, 1, 0, "b", None, None, "", "", 5, 2, 1, 0, "[]"),
            ("2026-03-02", 3, 1, 0, "c", None, None, "", "", 5, 1, 1, 0, "[]"),
            ("2026-03-02", 9, 1, 0, "d", None, None, "", "", 5, 4, 1, 0, "[]"),
            ("2026-03-02", 1, 1, 1, "e", None, None, "", "", 5, None, 1, 0, "[]"),
        ],
        BATCH_SCHEMA.replace("run_date date", "run_date string"),
    )
    searches = spark.createDataFrame([(1, "kent/a"), (2, "Kent/A "), (3, "kent/a")], "search_id bigint, location string")
    assert sorted(r.id for r in records.filter_search(rows, searches, 2).collect()) == ["a", "b", "d"]
    assert sorted(r.id for r in records.filter_search(rows, searches, 2, "kent/a").collect()) == ["a"]
