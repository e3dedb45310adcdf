"""Schemas of the listing record and of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

# The fixed eleven-column listing record, in stored order.
LISTING_COLUMNS = [
    "id",
    "listing_title",
    "description",
    "listed_date",
    "address",
    "price",
    "bedrooms",
    "bathrooms",
    "livingrooms",
    "terms",
    "finger_print",
]
TEXT_COLUMNS = ["id", "listing_title", "description", "listed_date", "address", "terms", "finger_print"]
NUMBER_COLUMNS = ["price", "bedrooms", "bathrooms", "livingrooms"]
# Fields without a usable default: a row missing any of them breaks the record's types.
REQUIRED_COLUMNS = ["id", "price", "bedrooms", "bathrooms", "livingrooms"]
POSITION_COLUMNS = ["search_id", "page_no", "card_pos"]

LISTING_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c in NUMBER_COLUMNS else T.StringType()) for c in LISTING_COLUMNS]
)

SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("min_beds", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

LISTING_CARDS_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("card_pos", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("listing_title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("term_texts", T.ArrayType(T.StringType())),
        T.StructField("room_texts", T.ArrayType(T.StringType())),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

LISTING_BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("search_id", T.LongType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("card_pos", T.LongType()),
    ]
    + [f for f in LISTING_SCHEMA.fields if f.name != "finger_print"]
)

LISTING_SHOWINGS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("card_pos", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "searches": SEARCHES_SCHEMA,
    "result_pages": RESULT_PAGES_SCHEMA,
    "listing_cards": LISTING_CARDS_SCHEMA,
    "listing_batches": LISTING_BATCHES_SCHEMA,
    "listing_history": LISTING_SCHEMA,
    "listing_showings": LISTING_SHOWINGS_SCHEMA,
}
