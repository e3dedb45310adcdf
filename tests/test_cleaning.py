"""Cleaning expressions: prices, dates, term literals, room labels and fingerprints."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homeledger.functions import cleaning as C
from homeledger.operators import cleaning as ops

POS = "search_id bigint, page_no bigint, card_pos bigint"


def _one(spark, value, typ, fn):
    df = spark.createDataFrame([(value,)], f"v {typ}")
    out = fn("v")
    cols = out if isinstance(out, tuple) else (out,)
    return tuple(df.select(*[c.alias(f"c{i}") for i, c in enumerate(cols)]).first())


@pytest.mark.parametrize(
    "text,expected",
    [
        ("£450,000", (450000, None)),
        ("  £1,250,000  ", (1250000, None)),
        (None, (0, None)),
        ("£0", (0, None)),
        ("POA", (None, "bad_price")),
        ("£1.5m", (None, "bad_price")),
        ("", (None, "bad_price")),
        ("Offers in excess of £300,000", (None, "bad_price")),
        ("£ 12", (12, None)),
        ("-£5", (-5, None)),
        ("12 000", (None, "bad_price")),
        ("99999999999999999999", (None, "bad_price")),
    ],
)
def test_price(spark, text, expected):
    assert _one(spark, text, "string", C.price_from_text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("Listed on 22nd Feb 2024", ("2024-02-22", None)),
        ("Listed on 29th Feb 2024", ("2024-02-29", None)),
        ("Listed on 5 Aug 2023", ("2023-08-05", None)),
        ("Reduced on 3rd jan 2023", ("2023-01-03", None)),
        ("Listed on 22nd  FEB   2024", ("2024-02-22", None)),
        (None, ("", None)),
        ("Just added", (None, "bad_date")),
        ("Auction on 1st Mar 2024", (None, "bad_date")),
        ("Listed on 1st March 2024", (None, "bad_date")),
        ("Listed on 1ST Mar 2024", (None, "bad_date")),
        ("Listed on 31st Feb 2024", (None, "bad_date")),
        ("Listed on 22nd Feb 2024 ", (None, "bad_date")),
        ("Listed on 22nd Feb 2024\n", (None, "bad_date")),
        ("Listed on 0 Feb 2024", (None, "bad_date")),
        ("Listed on 1st Mar 24", (None, "bad_date")),
    ],
)
def test_date(spark, text, expected):
    assert _one(spark, text, "string", C.date_from_text) == expected


@pytest.mark.parametrize(
    "items",
    [
        [],
        ["Leasehold", "Chain free"],
        ["Buyer's fee"],
        ['Say "hi"'],
        ["both ' and \""],
        ["back\\slash", "tab\there", "new\nline", "cr\rx"],
        ["nbsp\xa0here", "bell\x07"],
        ["dup", "dup", "  spaced  "],
        ["emoji 🏠 and café"],
    ],
)
def test_terms_literal_is_python_repr(spark, items):
    assert _one(spark, items, "array<string>", C.terms_literal) == (repr(items),)


def test_terms_literal_null_is_empty(spark):
    assert _one(spark, None, "array<string>", C.terms_literal) == ("[]",)


_TEXT = st.text(alphabet=st.sampled_from(list("ab0 '\"\\\n\t\rxé\x01\x7f\x9f")), max_size=8)


@settings(max_examples=40, deadline=None)
@given(st.lists(_TEXT, max_size=4))
def test_terms_literal_round_trip(spark, items):
    df = spark.createDataFrame([(items,)], "v array<string>")
    lit, back = df.select(C.terms_literal("v").alias("l")).select("l", C.parse_terms_literal("l").alias("b")).first()
    assert lit == repr(items)
    assert list(back) == items


@pytest.mark.parametrize(
    "labels,expected",
    [
        (["3 Bedrooms", "2 Bathrooms", "1 Living room"], (3, 2, 1, None)),
        ([], (0, 0, 0, None)),
        (None, (0, 0, 0, None)),
        (["2 beds", "4 beds"], (4, 0, 0, None)),
        (["99999999999999999999 beds"], (None, None, None, "bad_room")),
        (["99999999999999999999 sq ft", "1 bed"], (1, 0, 0, None)),
        (["1 bed with bath"], (1, 0, 0, None)),
        (["850 sq ft", "1 reception"], (0, 0, 0, None)),
        (["Studio"], (None, None, None, "bad_room")),
        (["2 beds", "1,200 sq ft"], (None, None, None, "bad_room")),
        (["2 BATHROOMS", "1 LIVING ROOM"], (0, 2, 1, None)),
    ],
)
def test_rooms(spark, labels, expected):
    assert _one(spark, labels, "array<string>", C.room_counts_from_labels) == expected


def test_fingerprint(spark):
    df = spark.createDataFrame(
        [("listing_1", 0, "old"), ("listing_1", 23, None), ("listing_12", 3, None), ("listing_9", None, None)],
        "id string, price bigint, finger_print string",
    )
    got = [r.finger_print for r in ops.add_fingerprint(df).collect()]
    assert got == ["listing_10", "listing_123", "listing_123", None]


def test_cleaning_jobs_keep_every_row(spark):
    # Two identical cards stay two rows.
    cards = spark.createDataFrame(
        [(1, 1, 0, "£1", "Listed on 1st Mar 2024", ["Freehold"], ["1 bed"])] * 2,
        f"{POS}, price_text string, date_text string, term_texts array<string>, room_texts array<string>",
    )
    for job in (ops.clean_prices, ops.clean_dates, ops.encode_terms, ops.room_counts):
        assert job(cards).count() == 2


def test_cleaning_plan_has_no_python(spark):
    cards = spark.createDataFrame(
        [(1, 1, 0, "£1", "Listed on 1st Mar 2024", ["Freehold"], ["1 bed"])],
        f"{POS}, price_text string, date_text string, term_texts array<string>, room_texts array<string>",
    )
    df = ops.clean_dates(cards).join(ops.clean_prices(cards), ["search_id", "page_no", "card_pos"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
