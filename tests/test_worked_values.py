"""Results worked out by hand for a few rows, all of them made up for the test."""

from __future__ import annotations

from datetime import date

import pytest

from homeledger.jobs import cleaning
from homeledger.operators import lifecycle, records
from homeledger.sources.quarantine import set_aside
from homeledger.sources.tables import read_table

PRICES = {"£450,000": (450000, None), None: (0, None), "POA": (None, "bad_price"), "1,2": (12, None), "": (None, "bad_price")}
DATES = {
    "Listed on 22nd Feb 2026": ("2026-02-22", None), None: ("", None), "Reduced on 1st Mar 2026": ("2026-03-01", None),
    "22nd Feb 2026": (None, "bad_date"), "Listed on 31st Feb 2026": (None, "bad_date"),
}
ROOMS = {("3 beds", "1 bath", "2 living"): (3, 1, 2, None), (): (0, 0, 0, None), ("beds",): (None, None, None, "bad_room")}


def _cards(spark, tmp_path, column, values):
    names = "search_id long, page_no long, id string, listing_title string, description string, address string, date_text string"
    names += ", price_text string, term_texts array<string>, room_texts array<string>, card_pos long, scraped_at timestamp"
    order = [x.split()[0] for x in names.split(", ")]
    rows = [{"search_id": 1, "page_no": 1, "card_pos": i, column: v} for i, v in enumerate(values)]
    spark.createDataFrame([tuple(r.get(c) for c in order) for r in rows], names).write.parquet(f"{tmp_path}/listing_cards.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    ("column", "job", "results", "expected"),
    [("price_text", "clean_prices", ("price", "error"), PRICES), ("date_text", "clean_dates", ("listed_date", "error"), DATES),
     ("room_texts", "room_counts", ("bedrooms", "bathrooms", "livingrooms", "error"), ROOMS)],
)
def test_card_texts(spark, tmp_path, column, job, results, expected):
    values = [list(v) if isinstance(v, tuple) else v for v in expected]
    out = getattr(cleaning, job)(spark, _cards(spark, tmp_path, column, values)).orderBy("card_pos").collect()
    assert [tuple(r[c] for c in results) for r in out] == list(expected.values())


def day(n):
    return date(2026, 3, n)


@pytest.fixture(scope="module")
def batches(spark):
    rows = [
        (day(1), "cut", 200, 2), (day(9), "cut", 150, 2), (day(30), "cut", 150, None),  # cut by a quarter, still shown
        (day(1), "hides", 300, 3), (day(9), "hides", 0, 3), (day(30), "hides", 300, 3),  # hides its price for a while
        (day(1), "gone", 100, 1), (day(5), "gone", None, None),  # withdrawn, last seen without rooms and price
        (day(1), "back", 90, 1), (day(10), "back", None, 1), (day(20), "back", 80, 1), (day(30), "back", 80, 1),
        (day(1), "steady", 500, 4), (day(30), "steady", 500, 4),
    ]
    return spark.createDataFrame(rows, "run_date date, id string, price long, bedrooms long")


def test_price_cuts_pass_over_hidden_prices(batches):
    out = {r.run_date: (r.reductions, r.increases, r.median_cut) for r in lifecycle.price_cut_report(batches).collect()}
    assert out == {day(9): (1, 0, 50), day(20): (1, 0, 10)}
    response = {r.was_cut: r.listings for r in lifecycle.price_cut_response(batches).collect()}
    assert response == {False: 1}


def test_days_on_market_uses_the_last_sighting(batches):
    assert [tuple(r) for r in lifecycle.days_on_market(batches).collect()] == [(1, 1, 4.0, 4.0)]


def test_relisted_counts_sightings_without_a_price(batches):
    out = lifecycle.relisted_listings(batches, 14).collect()
    assert sorted((r.id, r.gap_days) for r in out) == [("cut", 21), ("hides", 21), ("steady", 29)]


def test_stale_listings_are_still_shown(spark, batches):
    rows = batches.selectExpr("*", "1L AS search_id", "1L AS page_no", "0L AS card_pos")
    places = spark.createDataFrame([("steady", "a/b")], "id string, location string")
    assert [(r.id, r.location, r.days_unchanged) for r in lifecycle.stale_listings(rows, places, 28).collect()] == [("steady", "a/b", 29)]


def test_location_moves(spark):
    rows = [(1, "A/x "), (1, "a/X"), (1, "b"), (2, "a/x"), (2, "b"), (3, "b"), (3, None), (4, "a/x"), (5, " ")]
    showings = spark.createDataFrame([(day(n), "l", place) for n, place in rows], "run_date date, id string, location string")
    out = sorted((r.run_date, r.previous_run_date, r.old_location, r.new_location) for r in lifecycle.location_moves(showings).collect())
    assert out == [(day(3), day(1), "a/x", "b"), (day(4), day(3), "b", "a/x")]


def test_rejects_are_stored_with_their_codes(spark, odd, tmp_path):
    cards = read_table(spark, odd, "listing_cards")
    good = set_aside(records.ingest_listing_cards(cards, on_error="quarantine"), f"{tmp_path}/cards")
    rejects = spark.read.parquet(f"{tmp_path}/cards")
    assert good.count() + rejects.count() == cards.count()
    assert {r.error for r in rejects.select("error").distinct().collect()} <= {"missing_id", "bad_date", "bad_price", "bad_room"}
    rows = read_table(spark, odd, "listing_batches")
    good = set_aside(records.conform_listings(rows, on_error="quarantine"), f"{tmp_path}/rows")
    rejects = spark.read.parquet(f"{tmp_path}/rows")
    assert good.count() + rejects.count() == rows.count() and rejects.filter("error <> 'bad_type'").count() == 0
