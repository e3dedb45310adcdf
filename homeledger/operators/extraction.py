"""Page extraction: one Python pass over stored HTML pages, everything else in Spark.

``parse_result_pages`` runs the tree builder once per page in a Python
function and returns compact, typed page records: whether the
listings section and pager were found, the pager's item count and next-link
flag, and an array of raw card fields.  The page-level jobs are projections
of that one pass; the card-level jobs explode its array.  The HTML column is
dropped by the pass, so no later shuffle moves it.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.functions.html import Match, find_all, find_path, parse, scan


@dataclass(frozen=True)
class ListingPageSelectors:
    """Where the parts of a search-result page sit in its markup.

    The defaults are the markup of the listing site's result pages.
    """

    # Listings section: the first such div in the page; cards outside it are ignored.
    section: Match = Match.of("div", data_testid="regular-listings")
    # Pager, its items, the box holding the next link, and the next link itself.
    pager: Match = Match.of("div", data_testid="pagination")
    pager_item: Match = Match.of("li", class_="_14xj7k74")
    next_box: Match = Match.of("div", class_="_14xj7k72")
    next_link: Match = Match.of("a", class_="qimhss0 qimhss3 qimhss9 _194zg6t8")
    # One listing card, and its fields (searched inside the card).
    card: Match = Match.of("div", class_="dkr2t82")
    address: Match = Match.of("address", class_="m6hnz62 _194zg6t9")
    date: Match = Match.of("li", class_="jlg7241")
    description: Match = Match.of("p", class_="m6hnz63 _194zg6t9")
    title: Match = Match.of("h2", data_testid="listing-title")
    price: Match = Match.of("p", data_testid="listing-price")
    term: Match = Match.of("div", class_="jc64990 jc64994 _194zg6tb")
    room: Match = Match.of("li", class_="_1wickv1")


DEFAULT_SELECTORS = ListingPageSelectors()

# Pages parsed together in a Python worker: bounds the parsed trees held in memory at once
# (Spark already caps each incoming Arrow batch by spark.sql.execution.arrow.maxBytesPerBatch).
PARSE_SLICE_ROWS = 256

CARD_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("listing_title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("price_text", T.StringType()),
        T.StructField("term_texts", T.ArrayType(T.StringType())),
        T.StructField("room_texts", T.ArrayType(T.StringType())),
    ]
)

PAGE_FIELDS = [
    T.StructField("section_found", T.BooleanType()),
    T.StructField("section_text", T.StringType()),
    T.StructField("pager_found", T.BooleanType()),
    T.StructField("page_count", T.LongType()),
    T.StructField("next_found", T.BooleanType()),
    T.StructField("has_next", T.BooleanType()),
    T.StructField("cards", T.ArrayType(CARD_TYPE)),
]


def read_listing_page(html: str | None, sel: ListingPageSelectors, with_text: bool, with_cards: bool) -> dict:
    """Everything the jobs need from one result page, from a single parse."""
    doc = parse(html)
    (section, pager), _ = scan(doc, (sel.section, sel.pager))
    link = find_path(pager, (sel.next_box, sel.next_link))
    cards = None
    if with_cards and section is not None:
        cards = []
        singles = (sel.title, sel.description, sel.address, sel.date, sel.price)
        for card in find_all(section, sel.card):
            (title, description, address, date, price), (terms, rooms) = scan(card, singles, (sel.term, sel.room))
            cards.append(
                {
                    "id": card.get("id"),
                    "listing_title": title.text() if title is not None else "",
                    "description": description.text() if description is not None else "",
                    "address": address.text() if address is not None else "",
                    "date_text": date.text() if date is not None else None,
                    "price_text": price.text() if price is not None else None,
                    "term_texts": [t.text() for t in terms],
                    "room_texts": [r.text() for r in rooms],
                }
            )
    return {
        "section_found": section is not None,
        "section_text": section.text() if (with_text and section is not None) else None,
        "pager_found": pager is not None,
        "page_count": len(find_all(pager, sel.pager_item)) if pager is not None else None,
        "next_found": link is not None,
        "has_next": bool(link.get("href")) if link is not None else None,
        "cards": cards,
    }


def parse_result_pages(
    pages: DataFrame,
    selectors: ListingPageSelectors = DEFAULT_SELECTORS,
    keep: tuple[str, ...] = ("search_id", "page_no", "url", "fetched_at"),
    with_text: bool = False,
    with_cards: bool = True,
) -> DataFrame:
    """One compact record per stored page: ``keep`` columns plus the parsed page fields.

    The HTML is parsed once, on the executors; the output carries no HTML
    unless ``keep`` names it.  Few pages reach Python at once, so a worker's
    memory does not grow with a task's pages.  Pass ``with_text`` for the
    listings section's text and ``with_cards=False`` when only page-level
    flags are needed.
    """
    keep = tuple(keep)
    read = F.udf(lambda html: read_listing_page(html, selectors, with_text, with_cards), T.StructType(PAGE_FIELDS), useArrow=False)
    # Called nondeterministic so that Spark never parses a page once per field or filter.
    page = read.asNondeterministic()("html")
    return pages.select(*keep, page.alias("parsed_page")).select(*keep, "parsed_page.*")


def page_error(pages: DataFrame) -> F.Column:
    """First page-level reject reason: no_listings_section, then no_pagination."""
    return (
        F.when(~F.col("section_found"), F.lit("no_listings_section"))
        .when(~F.col("next_found"), F.lit("no_pagination"))
    )


def select_listing_section(parsed: DataFrame) -> DataFrame:
    """Each page's listings-section text, or the no_listings_section error."""
    return parsed.select(
        "search_id",
        "page_no",
        "fetched_at",
        F.when(F.col("section_found"), F.col("section_text")).alias("section_text"),
        F.when(~F.col("section_found"), F.lit("no_listings_section")).alias("error"),
    )


def next_page_flags(parsed: DataFrame) -> DataFrame:
    """Whether each page's pager has a next link with a target; no_pagination when it has none."""
    return parsed.select(
        "search_id",
        "page_no",
        "fetched_at",
        "has_next",
        F.when(~F.col("next_found"), F.lit("no_pagination")).alias("error"),
    )


def page_counts(parsed: DataFrame) -> DataFrame:
    """Number of pager items on each page; no_pagination without a pager."""
    return parsed.select(
        "search_id",
        "page_no",
        "fetched_at",
        "page_count",
        F.when(~F.col("pager_found"), F.lit("no_pagination")).alias("error"),
    )


def explode_cards(parsed: DataFrame, keep: tuple[str, ...] = ("search_id", "page_no", "fetched_at")) -> DataFrame:
    """One row per card inside each page's listings section, ``card_pos`` from 0 in document order."""
    return parsed.select(*keep, F.posexplode("cards").alias("card_pos", "card")).select(
        *keep, F.col("card_pos").cast("bigint").alias("card_pos"), "card.*"
    )


def card_fields(parsed: DataFrame) -> DataFrame:
    """Raw title, description, address, date, price, term and room texts of every card."""
    return explode_cards(parsed)


# ---------------------------------------------------------------------------
# Selector-driven extraction from arbitrary pages


@dataclass(frozen=True)
class Field:
    """One value to pull from a page.

    ``path`` is a chain of first matches; ``kind`` is 'text' (text of the
    element at the end of the path, null when missing), 'count' (number of
    ``count`` matches inside the element at the end of the path, 0 when
    missing) or 'attr' (attribute ``attr`` of that element).
    """

    name: str
    path: tuple[Match, ...]
    kind: str = "text"
    count: Match | None = None
    attr: str | None = None


_FIELD_TYPES = {"text": (T.StringType(), pa.string()), "count": (T.LongType(), pa.int64()), "attr": (T.StringType(), pa.string())}


def _read_field(doc, f: Field):
    el = find_path(doc, f.path)
    if f.kind == "count":
        return len(find_all(el, f.count)) if el is not None else 0
    if el is None:
        return None
    return el.text() if f.kind == "text" else el.get(f.attr)


def extract_fields(
    pages: DataFrame, keep: tuple[str, ...], fields: list[Field], html_col: str = "html"
) -> DataFrame:
    """Apply selector fields to every page; one output column per field, one row per page."""
    keep = tuple(keep)
    source = pages.select(*keep, html_col)
    out_schema = T.StructType([source.schema[c] for c in keep] + [T.StructField(f.name, _FIELD_TYPES[f.kind][0]) for f in fields])
    fields = list(fields)

    def run(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, PARSE_SLICE_ROWS):
                batch = whole.slice(start, PARSE_SLICE_ROWS)
                docs = [parse(h) for h in batch.column(html_col).to_pylist()]
                arrays = [batch.column(c) for c in keep]
                for f in fields:
                    arrays.append(pa.array([_read_field(d, f) for d in docs], type=_FIELD_TYPES[f.kind][1]))
                yield pa.RecordBatch.from_arrays(arrays, names=list(keep) + [f.name for f in fields])

    return source.mapInArrow(run, out_schema)
