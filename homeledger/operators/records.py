"""The listing record: conforming rows to it, and setting bad rows aside."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions import cleaning as C
from homeledger.schema import LISTING_COLUMNS, LISTING_SCHEMA, POSITION_COLUMNS, REQUIRED_COLUMNS

# Reject reasons for raw cards, in the order they are tested.
CARD_ERRORS = ["missing_id", "bad_date", "bad_price", "bad_room"]
# Reject reasons for stored pages, in the order they are tested.
PAGE_ERRORS = ["no_listings_section", "no_pagination"]


class Split(NamedTuple):
    """Rows that passed the validity rules, and the rejects with an ``error`` column."""

    good: DataFrame
    rejects: DataFrame


def fail_on(error: Column, what: str) -> Column:
    """A filter condition that is true for good rows and raises for the first bad one.

    The job then fails with Spark's runtime error carrying ``"<what> rejected:
    <code>"``.  It is used as a filter, not a projection, so that Catalyst
    cannot prune it.
    """
    message = F.concat(F.lit(f"{what} rejected: "), error)
    return F.when(error.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))


def split_on_error(df: DataFrame, error: Column, on_error: str, what: str) -> Split:
    """Split ``df`` on a nullable error code; with ``on_error='raise'`` the good side fails on the first reject."""
    if on_error not in ("raise", "quarantine"):
        raise ValueError(f"on_error must be 'raise' or 'quarantine', not {on_error!r}")
    tagged = df.withColumn("error", error)
    rejects = tagged.filter(F.col("error").isNotNull())
    if on_error == "raise":
        good = tagged.filter(fail_on(F.col("error"), what)).drop("error")
    else:
        good = tagged.filter(F.col("error").isNull()).drop("error")
    return Split(good, rejects)


def type_error(df: DataFrame) -> Column:
    """'bad_type' when a required field of the record is null."""
    missing = F.lit(False)
    for c in REQUIRED_COLUMNS:
        missing = missing | F.col(c).isNull()
    return F.when(missing, F.lit("bad_type"))


def record_columns(df: DataFrame) -> list[Column]:
    """The eleven record columns in stored order; absent text columns become null."""
    present = set(df.columns)
    out = []
    for field in LISTING_SCHEMA.fields:
        if field.name == "finger_print":
            out.append(C.fingerprint().alias("finger_print"))
        elif field.name in present:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return out


def conform_listings(rows: DataFrame, on_error: str = "raise", keep: list[str] | None = None) -> Split:
    """Apply the fixed record: column order, types, recomputed fingerprint, required fields.

    Rows whose id, price or room counts are null are ``bad_type`` rejects.
    ``keep`` names extra columns (such as run date or positions) carried in
    front of the record columns; by default only the record is returned.
    """
    keep = keep or []
    split = split_on_error(rows, type_error(rows), on_error, "listing")
    good = split.good.select(*[F.col(k) for k in keep], *record_columns(split.good))
    return Split(good, split.rejects)


def parse_cards(cards: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns plus each raw field parsed once: ``_date``, ``_price``, ``_rooms``.

    Later projections derive outputs and error codes from these columns, so
    each regular expression runs once per card.
    """
    return cards.select(
        *keep,
        "date_text",
        "price_text",
        C.parse_date("date_text").alias("_date"),
        C.parse_price("price_text").alias("_price"),
        C.parse_room_labels("room_texts").alias("_rooms"),
    )


def parsed_card_error() -> Column:
    """First reject reason of a parsed card: missing_id, bad_date, bad_price, bad_room."""
    _, date_error = C.date_columns("date_text", "_date")
    _, price_error = C.price_columns("price_text", "_price")
    *_, room_error = C.room_columns("_rooms")
    return F.coalesce(F.when(F.col("id").isNull(), F.lit("missing_id")), date_error, price_error, room_error)


def split_rejects(cards: DataFrame) -> DataFrame:
    """Raw cards that break a validity rule, with the first reason that applies."""
    parsed = parse_cards(cards, (*POSITION_COLUMNS, "id"))
    return parsed.select(*POSITION_COLUMNS, "id", parsed_card_error().alias("error")).filter(F.col("error").isNotNull())


def clean_cards(cards: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every cleaned field of a raw card, plus its first error code (null when valid).

    ``extra`` names input columns carried through unchanged after the positions.
    """
    parsed = parse_cards(
        cards, (*POSITION_COLUMNS, *extra, "id", "listing_title", "description", "address", "term_texts")
    )
    listed, _ = C.date_columns("date_text", "_date")
    price, _ = C.price_columns("price_text", "_price")
    beds, baths, living, _ = C.room_columns("_rooms")
    return parsed.select(
        *POSITION_COLUMNS,
        *extra,
        "id",
        F.coalesce("listing_title", F.lit("")).alias("listing_title"),
        F.coalesce("description", F.lit("")).alias("description"),
        listed.alias("listed_date"),
        F.coalesce("address", F.lit("")).alias("address"),
        price.alias("price"),
        beds.alias("bedrooms"),
        baths.alias("bathrooms"),
        living.alias("livingrooms"),
        C.terms_literal("term_texts").alias("terms"),
        parsed_card_error().alias("error"),
    )


INGESTED_COLUMNS = POSITION_COLUMNS + LISTING_COLUMNS


def ingest_listing_cards(cards: DataFrame, on_error: str = "raise") -> Split:
    """Raw cards in, listing records with their positions out; bad cards set aside.

    ``good`` has positions and the eleven record columns.  ``rejects`` has
    positions, id and the first error code.
    """
    return split_cleaned_cards(clean_cards(cards), on_error)


def split_cleaned_cards(cleaned: DataFrame, on_error: str = "raise") -> Split:
    """Split the output of ``clean_cards`` (for instance a table it was written to) into records and rejects."""
    split = split_on_error(cleaned, F.col("error"), on_error, "card")
    good = split.good.withColumn("finger_print", C.fingerprint()).select(*INGESTED_COLUMNS)
    rejects = split.rejects.select(*POSITION_COLUMNS, "id", "error")
    return Split(good, rejects)


def filter_search(rows: DataFrame, searches: DataFrame, min_beds: int, location: str | None = None) -> DataFrame:
    """Listing rows meeting a search's criteria: at least ``min_beds`` bedrooms, and the location if given.

    Each row takes its search's location.  Location equality is exact.
    """
    located = rows.join(searches.select("search_id", "location"), "search_id", "left" if location is None else "inner")
    cond = F.col("bedrooms") >= F.lit(min_beds)
    if location is not None:
        cond = cond & (F.col("location") == F.lit(location))
    return located.filter(cond).select(
        "run_date", "search_id", "page_no", "card_pos", "id", "location", "price", "bedrooms"
    )


def reject_summary(cards: DataFrame) -> DataFrame:
    """Rejected cards per search and reason, with the search's card count and the reject share."""
    tagged = parse_cards(cards, ("search_id", "id")).select("search_id", parsed_card_error().alias("error"))
    per_search = tagged.groupBy("search_id").agg(F.count(F.lit(1)).alias("cards"))
    per_reason = tagged.filter(F.col("error").isNotNull()).groupBy("search_id", "error").agg(
        F.count(F.lit(1)).alias("rejects")
    )
    return per_reason.join(per_search, "search_id").select(
        "search_id", "error", "rejects", "cards", (F.col("rejects") / F.col("cards")).alias("share")
    )
