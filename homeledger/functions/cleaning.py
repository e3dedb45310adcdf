"""Column expressions that clean raw card texts.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() and int() understand it.
WHITESPACE = "[\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"

# Abbreviated English month names, in calendar order, as dates on the cards use them.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Characters removed from a price text before it is read as a whole number.
PRICE_STRIP_CHARS = "£,"

# Ordinal suffixes dropped after a day number.
ORDINAL_SUFFIX = "(st|nd|rd|th)"

# Room labels are classified by these substrings, tried in this order.
ROOM_KINDS = [("bedrooms", "bed"), ("bathrooms", "bath"), ("livingrooms", "living")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(text) -> Column:
    """Whole pounds of a price text, or null when the text is absent or not a whole number.

    Every '£' and ',' is removed; the rest, white space aside, must be an
    optional sign and ASCII digits.
    """
    stripped = F.translate(_col(text), PRICE_STRIP_CHARS, "")
    number = F.regexp_extract(stripped, f"^{WHITESPACE}*([+-]?[0-9]+){WHITESPACE}*\\z", 1)
    return F.when(F.length(number) > 0, number.try_cast("bigint"))


def price_columns(text, parsed) -> tuple[Column, Column]:
    """Price (0 when the text is absent) and error code ('bad_price') from a parsed price."""
    text, parsed = _col(text), _col(parsed)
    price = F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(parsed)
    error = F.when(text.isNotNull() & parsed.isNull(), F.lit("bad_price"))
    return price, error


def price_from_text(text) -> tuple[Column, Column]:
    """Whole pounds from a price text, and an error code.

    Absent text is 0.  Text that is not an optional sign and ASCII digits
    once '£', ',' and outer white space are gone is ``bad_price`` with a null price.
    """
    return price_columns(text, parse_price(text))


_DATE_SHAPE = f"^[0-9]{{1,2}}{WHITESPACE}+[A-Za-z]{{3}}{WHITESPACE}+[0-9]{{4}}\\z"


def parse_date(text) -> Column:
    """The date of a card date text such as 'Listed on 22nd Feb 2026', or null.

    The text is split at every 'on ' and the second piece is kept; ordinal
    suffixes after digits are dropped; what is left must be day, abbreviated
    English month (any case) and four-digit year separated by white space,
    with nothing around them, and a real date.
    """
    piece = F.get(F.split(_col(text), "on "), 1)
    cleaned = F.regexp_replace(piece, f"([0-9]+){ORDINAL_SUFFIX}", "$1")
    whole = F.regexp_extract(cleaned, _DATE_SHAPE, 0)
    single_spaced = F.regexp_replace(whole, f"{WHITESPACE}+", " ")
    # Year 0 does not exist in the calendar the cards use.
    return F.when(~whole.endswith("0000"), F.try_to_date(single_spaced, "d MMM yyyy"))


def date_columns(text, parsed) -> tuple[Column, Column]:
    """``listed_date`` ('' when the text is absent) and error code ('bad_date') from a parsed date."""
    text, parsed = _col(text), _col(parsed)
    listed = F.when(text.isNull(), F.lit("")).otherwise(F.date_format(parsed, "yyyy-MM-dd"))
    error = F.when(text.isNotNull() & parsed.isNull(), F.lit("bad_date"))
    return listed, error


def date_from_text(text) -> tuple[Column, Column]:
    """``yyyy-MM-dd`` from a card date text, '' when absent, and an error code."""
    return date_columns(text, parse_date(text))


# Characters Python's str repr() writes as a \xNN escape (besides \n, \r, \t).
_HEX_ESCAPED = "[\\x00-\\x08\\x0b\\x0c\\x0e-\\x1f\\x7f-\\xa0\\xad]"


def _quote_item(item: Column) -> Column:
    """One string written as Python's repr() writes it."""
    use_double = item.contains("'") & ~item.contains('"')
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))

    def simple(s: Column) -> Column:
        s = F.replace(s, F.lit("\\"), F.lit("\\\\"))
        s = F.when(use_double, s).otherwise(F.replace(s, F.lit("'"), F.lit("\\'")))
        s = F.replace(s, F.lit("\n"), F.lit("\\n"))
        s = F.replace(s, F.lit("\r"), F.lit("\\r"))
        return F.replace(s, F.lit("\t"), F.lit("\\t"))

    def per_char(s: Column) -> Column:
        def one(ch: Column) -> Column:
            code = F.ascii(ch)
            return (
                F.when(ch == "\\", F.lit("\\\\"))
                .when(ch == "\n", F.lit("\\n"))
                .when(ch == "\r", F.lit("\\r"))
                .when(ch == "\t", F.lit("\\t"))
                .when((ch == "'") & ~use_double, F.lit("\\'"))
                .when(ch.rlike(_HEX_ESCAPED), F.concat(F.lit("\\x"), F.lpad(F.lower(F.hex(code)), 2, "0")))
                .otherwise(ch)
            )

        return F.array_join(F.transform(F.split(s, ""), one), "")

    body = F.when(item.rlike(_HEX_ESCAPED), per_char(item)).otherwise(simple(item))
    return F.concat(quote, body, quote)


def terms_literal(items) -> Column:
    """A list of strings as Python renders it: ``['Leasehold', 'Chain free']``, or ``[]``."""
    items = _col(items)
    quoted = F.transform(F.coalesce(items, F.array().cast("array<string>")), _quote_item)
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def parse_room_labels(labels) -> Column:
    """One pass over room labels: struct(bad, bedrooms, bathrooms, livingrooms).

    Each label, lower-cased, must hold exactly one run of ASCII digits, else
    ``bad`` is true; so it is for a count of rooms too large for a bigint.  A label is a bedroom count if it contains 'bed', else a
    bathroom count if it contains 'bath', else a living-room count if it
    contains 'living'; the last label of a kind wins.  Kinds never seen are null.
    """
    lowered = F.transform(F.coalesce(_col(labels), F.array().cast("array<string>")), lambda x: F.lower(x))
    parsed = F.transform(lowered, lambda t: F.struct(t.alias("t"), F.regexp_extract_all(t, F.lit("[0-9]+"), 0).alias("n")))
    none = F.lit(None).cast("bigint")
    start = F.struct(F.lit(False).alias("bad"), *[none.alias(k) for k, _ in ROOM_KINDS])

    def step(acc: Column, p: Column) -> Column:
        one = F.coalesce(F.size(p["n"]) == 1, F.lit(False))
        value = F.get(p["n"], 0).try_cast("bigint")
        counts_rooms = F.lit(False)
        for _, word in ROOM_KINDS:
            counts_rooms = counts_rooms | p["t"].contains(word)
        fields = [(acc["bad"] | ~one | (counts_rooms & value.isNull())).alias("bad")]
        earlier: list[str] = []
        for kind, word in ROOM_KINDS:
            cond = one & p["t"].contains(word)
            for w in earlier:
                cond = cond & ~p["t"].contains(w)
            fields.append(F.when(cond, value).otherwise(acc[kind]).alias(kind))
            earlier.append(word)
        return F.struct(*fields)

    return F.aggregate(parsed, start, step)


def room_columns(parsed) -> tuple[Column, Column, Column, Column]:
    """Bedrooms, bathrooms, living rooms (0 when no label) and error code ('bad_room') from parsed labels."""
    parsed = _col(parsed)
    bad = parsed["bad"]
    counts = [F.when(~bad, F.coalesce(parsed[k], F.lit(0).cast("bigint"))) for k, _ in ROOM_KINDS]
    return counts[0], counts[1], counts[2], F.when(bad, F.lit("bad_room"))


def room_counts_from_labels(labels) -> tuple[Column, Column, Column, Column]:
    """Bedrooms, bathrooms, living rooms and an error code from room labels."""
    return room_columns(parse_room_labels(labels))


def fingerprint(id_col="id", price_col="price") -> Column:
    """The listing fingerprint: id followed by the decimal price, no separator."""
    return F.concat(_col(id_col), _col(price_col).cast("string"))


def parse_terms_literal(literal) -> Column:
    """Read a stored terms list literal back into an array of strings.

    Items are single- or double-quoted with backslash escapes; ``[]`` and
    null give an empty array.
    """
    literal = _col(literal)
    quoted = F.regexp_extract_all(
        F.coalesce(literal, F.lit("")), F.lit("'(?:[^'\\\\]|\\\\.)*'|\"(?:[^\"\\\\]|\\\\.)*\""), 0
    )

    def unquote(q: Column) -> Column:
        inner = F.substring(q, F.lit(2), F.length(q) - 2)
        # Split on escaped backslashes first so each remaining escape is read once.
        pieces = F.split(inner, "\\\\\\\\")

        def unescape(s: Column) -> Column:
            for esc, ch in (("\\n", "\n"), ("\\r", "\r"), ("\\t", "\t"), ("\\'", "'"), ('\\"', '"')):
                s = F.replace(s, F.lit(esc), F.lit(ch))
            # What follows each \x starts with a character's code in two hexadecimal digits.
            coded = F.transform(
                F.split(s, "\\\\x"),
                lambda part, i: F.when(i == 0, part).otherwise(
                    F.concat(F.char(F.conv(F.substring(part, 1, 2), 16, 10).cast("bigint")), F.substr(part, F.lit(3)))
                ),
            )
            return F.array_join(coded, "")

        return F.array_join(F.transform(pieces, unescape), "\\")

    return F.transform(quoted, unquote)
