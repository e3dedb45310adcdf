"""Cleaning jobs over raw listing cards.

Each job takes a table of cards and returns it with cleaned columns; the
first three also set an ``error`` code.  Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions import cleaning as C
from homeledger.schema import POSITION_COLUMNS


def clean_prices(cards: DataFrame, col: str = "price_text") -> DataFrame:
    """Positions, the raw price text, whole-pound ``price`` and ``error`` ('bad_price')."""
    staged = cards.select(*POSITION_COLUMNS, F.col(col).alias("price_text"), C.parse_price(col).alias("_price"))
    price, error = C.price_columns("price_text", "_price")
    return staged.select(*POSITION_COLUMNS, "price_text", price.alias("price"), error.alias("error"))


def clean_dates(cards: DataFrame, col: str = "date_text") -> DataFrame:
    """Positions, the raw date text, ``listed_date`` as yyyy-MM-dd and ``error`` ('bad_date')."""
    staged = cards.select(*POSITION_COLUMNS, F.col(col).alias("date_text"), C.parse_date(col).alias("_date"))
    listed, error = C.date_columns("date_text", "_date")
    return staged.select(*POSITION_COLUMNS, "date_text", listed.alias("listed_date"), error.alias("error"))


def encode_terms(cards: DataFrame, col: str = "term_texts") -> DataFrame:
    """Positions and ``terms``, the badges as one list-literal string."""
    return cards.select(*POSITION_COLUMNS, C.terms_literal(col).alias("terms"))


def room_counts(cards: DataFrame, col: str = "room_texts") -> DataFrame:
    """Positions, bedroom, bathroom and living-room counts, and ``error`` ('bad_room')."""
    staged = cards.select(*POSITION_COLUMNS, C.parse_room_labels(col).alias("_rooms"))
    beds, baths, living, error = C.room_columns("_rooms")
    return staged.select(
        *POSITION_COLUMNS,
        beds.alias("bedrooms"),
        baths.alias("bathrooms"),
        living.alias("livingrooms"),
        error.alias("error"),
    )


def add_fingerprint(listings: DataFrame) -> DataFrame:
    """Set ``finger_print`` to id followed by the decimal price, overwriting any earlier value."""
    return listings.withColumn("finger_print", C.fingerprint())
