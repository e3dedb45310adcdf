"""Learning where a page holds each field of a card, from values that are already known.

When the site renames its markup, cards captured before still show what the
pages say.  Elements whose text equals a known value vote for their tag and
test id or class; the winners replace the built-in selectors.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions.html import Match, parse
from homeledger.operators.extraction import DEFAULT_SELECTORS, PARSE_SLICE_ROWS, ListingPageSelectors

#: Columns of card values that hold each field, and whether they are lists.
FIELD_COLUMNS = {
    "title": "listing_title", "description": "description", "address": "address", "date": "date_text", "price": "price_text",
    "terms": "term_texts", "rooms": "room_texts",
}
# Names of the selectors that read each field.
_SELECTORS = {"terms": "term", "rooms": "room"}
_ELEMENTS = "kind string, content string, tag string, attribute string, value string, n long"


def _trimmed(text: str) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def known_values(cards: DataFrame) -> DataFrame:
    """Distinct values of each field: ``field``, ``kind`` (text or id) and ``content``; null and empty ones don't count."""
    texts = [
        F.struct(F.lit(field).alias("field"), F.lit("text").alias("kind"), (F.col(c) if c.endswith("_texts") else F.array(c)).alias("contents"))
        for field, c in FIELD_COLUMNS.items()
    ]
    own = F.struct(F.lit("card").alias("field"), F.lit("id").alias("kind"), F.array("id").alias("contents"))
    values = cards.select(F.inline(F.array(*texts, own))).select("field", "kind", F.explode("contents").alias("content"))
    values = values.withColumn("content", F.when(F.col("kind") == "text", _trimmed("content")).otherwise(F.col("content")))
    return values.where("content <> ''").distinct()


def page_elements(pages: DataFrame, longest: int) -> DataFrame:
    """All elements with a test id or class, by text (up to ``longest`` characters) and by id, counted within each slice of pages."""
    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, PARSE_SLICE_ROWS):
                found = Counter()
                for html in whole.column("html").slice(start, PARSE_SLICE_ROWS).to_pylist():
                    for element in parse(html).iter_descendants():
                        attribute = next((a for a in ("data-testid", "class") if element.get(a) is not None), None)
                        if attribute is None:
                            continue
                        place = element.tag, attribute, element.get(attribute)
                        text = element.text().strip()
                        if text and len(text) <= longest:
                            found["text", text, *place] += 1
                        if element.get("id"):
                            found["id", element.get("id"), *place] += 1
                columns = list(zip(*((*key, n) for key, n in found.items()))) or [()] * 6
                arrays = [pa.array(c, pa.string()) for c in columns[:5]] + [pa.array(columns[5], pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, ["kind", "content", "tag", "attribute", "value", "n"])

    return pages.select("html").mapInArrow(run, _ELEMENTS)


def learn_selectors(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Per field, the tag and test id (or class) that most elements carrying its known values share.

    Ties take the least tag, attribute and value.  A field that no element
    carries has no row.
    """
    values = known_values(cards)
    longest = values.agg(F.max(F.length("content"))).first()[0] or 0
    elements = page_elements(pages, longest).withColumn("content", F.when(F.col("kind") == "text", _trimmed("content")).otherwise(F.col("content")))
    votes = elements.join(values, ["kind", "content"]).groupBy("field", "tag", "attribute", "value").agg(F.sum("n").alias("n"))
    first = votes.groupBy("field").agg(F.min(F.struct((-F.col("n")).alias("n"), "tag", "attribute", "value")).alias("first"))
    return first.select("field", "first.tag", "first.attribute", "first.value")


def as_selectors(learned: DataFrame, base: ListingPageSelectors = DEFAULT_SELECTORS) -> ListingPageSelectors:
    """Selectors for the card extraction, learned ones in place of those in ``base``; at most one row per field is read."""
    matches = {}
    for row in learned.collect():
        value = " ".join(row.value.split()) if row.attribute == "class" else row.value
        matches[_SELECTORS.get(row.field, row.field)] = Match(row.tag, ((row.attribute, value),))
    return replace(base, **matches)
