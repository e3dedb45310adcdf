"""Hand-worked values of the jobs that set listings against each other; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from homeledger.operators import competition

START = datetime(2026, 3, 2)


def batches(spark, rows):
    """Rows of (id, day, price, bedrooms), read under search 1 and arriving at noon."""
    made = [(i, (START + timedelta(days=d)).date(), START + timedelta(days=d, hours=12), p, b, 1) for i, d, p, b in rows]
    df = spark.createDataFrame(made, "id string, run_date date, ingested_at timestamp, price bigint, bedrooms bigint, search_id bigint")
    texts = {c: F.lit("") for c in ("listing_title", "description", "listed_date", "address", "terms")}
    return df.withColumns(texts | {c: F.lit(1).cast("bigint") for c in ("bathrooms", "livingrooms")})


def places(spark):
    return spark.createDataFrame([(1, " Kent/Deal ")], "search_id bigint, location string")


def test_product_limit_table(spark):
    """Five homes: two gone after 2 days, one after 5, two still shown on day 9 after 5 and 9 days."""
    spans = {"a": (0, 2), "b": (1, 3), "c": (0, 5), "d": (4, 9), "e": (0, 9)}
    rows = batches(spark, [(i, d, 1, None if i == "e" else 2) for i, days in spans.items() for d in days])
    got = {(r.bedrooms, r.days): (r.at_risk, r.ended, round(r.share_left, 9)) for r in competition.time_on_market_curve(rows).collect()}
    assert got == {(2, 2): (4, 2, 0.5), (2, 5): (2, 1, 0.25), (None, 2): (5, 2, 0.6), (None, 5): (3, 1, 0.4)}


def test_known_price_needs_to_have_arrived(spark):
    rows = batches(spark, [("a", 0, 100, 1), ("a", 1, 90, 1), ("a", 1, 80, 1), ("a", 2, 0, 1)]).unionByName(
        # A row of day 0 that arrives on day 3 does not replace what day 1 said.
        batches(spark, [("a", 0, 70, 1)]).withColumn("ingested_at", F.lit(START + timedelta(days=3)))
    )
    times = [timedelta(hours=12), timedelta(hours=12, seconds=1), timedelta(hours=30), timedelta(days=1, hours=13), timedelta(days=9)]
    cards = [(1, 1, n, "a", "£85", START + t) for n, t in enumerate(times)] + [(1, 1, 9, None, "POA", START), (1, 1, 10, "a", None, START + times[-1])]
    cards = spark.createDataFrame(cards, "search_id bigint, page_no bigint, card_pos bigint, id string, price_text string, scraped_at timestamp")
    got = {r.card_pos: (r.card_price, r.known_price, r.change) for r in competition.price_as_of_card(cards, rows).collect()}
    assert got == {0: (85, None, None), 1: (85, 100, -15), 2: (85, 100, -15), 3: (85, 80, 5), 4: (85, 80, 5), 9: (None, None, None), 10: (0, 80, None)}


def test_rivals_by_hand(spark):
    rows = batches(spark, [("a", 0, 1, 2), ("a", 3, 1, 2), ("b", 3, 1, 2), ("b", 4, 1, 2), ("c", 6, 1, 2), ("d", 0, 1, 3), ("e", 1, 1, None)])
    got = {r.id: (r.location, r.rivals, r.mean_rivals) for r in competition.rival_listings(rows, places(spark)).collect()}
    assert got == {"a": ("kent/deal", 1, 0.25), "b": ("kent/deal", 1, 0.5), "c": ("kent/deal", 0, 0.0), "d": ("kent/deal", 0, 0.0)}


def test_comparable_homes_in_a_crowded_place(spark):
    """Three thousand homes at one price: everyone's nearest are the first ids at that price."""
    crowd = [(f"h{i:04d}", 0, 500, 2) for i in range(3000)] + [("x", 0, 503, 2), ("y", 0, 497, 2), ("z", 0, 500, 9)]
    got = {}
    for r in competition.comparable_listings(batches(spark, crowd), places(spark)).collect():
        got.setdefault(r.id, {})[r.rank] = (r.comparable_id, r.price_difference)
    assert got["h0002"] == {n: (f"h{i:04d}", 0) for n, i in enumerate((0, 1, 3, 4, 5), 1)}
    assert got["x"] == {n: (f"h{n - 1:04d}", -3) for n in range(1, 6)}
    assert "z" not in got and len(got) == 3002
