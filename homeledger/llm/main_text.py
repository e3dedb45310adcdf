"""Main text of web pages, from the container that a host's pages agree on.

Each page's containers are scored by the text they hold outside links and
boilerplate.  The deepest one with most of it is widened to the whole article
and votes for its path of tags and classes, with digits in class names
generalised; the votes are counted per host.  A second pass extracts each page's
text from the host's winning path, widened likewise, or from the page's own best
container where that path is missing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import slices
from .storage import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|math|textarea|select|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
_DIGITS = re.compile(r"\d+")
_WORDS = re.compile(r"[a-z]+")
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTAINERS = frozenset("html body main article section div table tbody tr td ul ol dl blockquote details figure center".split())
_BLOCKS = _CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre th thead tfoot caption figcaption summary hr address fieldset legend "
    "head nav header footer aside form dialog menu".split()
)
_ENDS_PARAGRAPH = _BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption"}
_BOILERPLATE = frozenset("head nav header footer aside dialog menu button label".split())
# Words in class, id and role that name parts around an article.
_AROUND = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner comment comments disqus "
    "replies responses sidebar widget widgets menu nav navbar navigation breadcrumb breadcrumbs header masthead footer "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social related recommended recommendations toolbar pagination pager copyright disclaimer search "
    "complementary contentinfo".split()
)
_REPLIES = frozenset("comment comments disqus replies responses".split())
# Words that make a name tell a state of the page, as in "has-sidebar" or "comments-open".
_STATES = frozenset("has have no not with without is open opened closed on off enabled disabled".split())
# An id names a part only if it ends like one: "related-posts" does, "related-work" is the anchor of a chapter.
_PARTS = _AROUND | frozenset(
    "area articles bar block box button buttons container content form icons inner items links list outer panel posts section wrap wrapper".split()
)
# Containers that hold a piece of an article rather than something beside it.
_PIECES = frozenset("section table tbody tr td ul ol dl blockquote details figure center".split())
_ARTICLE_CLASSES = frozenset("article post post-# entry hentry story".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_KEPT = _HEADINGS | frozenset("html body main article".split())
# How an article's own header is skipped: all but its headings.
_BUT_HEADINGS = "but headings"


def _part_words(tag: str, names: list[tuple[str, str]]) -> set[str]:
    """The words in an element's class, id and role that name a part around an article."""
    found: set[str] = set()
    for kind, value in names if tag not in _KEPT else ():
        for name in value.lower().split():
            words = _WORDS.findall(name)
            if words and _STATES.isdisjoint(words) and (kind != "id" or words[-1] in _PARTS):
                found.update(_REPLIES.intersection(words) if kind == "id" and tag == "section" else _AROUND.intersection(words))
    return found


def _without_parts(blocks: list[tuple[str, str, int]], inside: list[tuple[int, ...]], parts: list[tuple[str, bool]], titles: set[int]) -> list[tuple[str, str, int]]:
    """Leave out the blocks in parts around the article; a part that holds the article itself is none.

    ``parts`` has each part's container path and whether it is named for
    replies, which can be longer than the article they follow.
    """
    own = [max(len(text) - 2 * linked, 0) for _, text, linked in blocks]
    free = [i for i, within in enumerate(inside) if not within]
    replies = {k for k, (_, named) in enumerate(parts) if named}
    if free and not titles.isdisjoint(free):
        titles = set()
    replies -= {k for i in titles for k in inside[i]}
    if all(replies.intersection(within) for within in inside):
        replies = set()
    weight = [0] * len(parts)
    total = 0
    for size, within in zip(own, inside):
        if replies.isdisjoint(within):
            total += size
            for k in within:
                weight[k] += size
    marked = [tag for tag in (">article", ">main") if any(tag in blocks[i][0] for i in free)]
    dropped = replies | {
        k for k, (path, named) in enumerate(parts)
        if not named and (2 * weight[k] <= total or any(tag not in path for tag in marked))
    }
    return [block for block, within in zip(blocks, inside) if dropped.isdisjoint(within)]


def page_blocks(html: str) -> list[tuple[str, str, int]]:
    """(container path, text, characters inside links) of every text block outside boilerplate, in page order."""
    blocks: list[tuple[str, str, int]] = []
    inside: list[tuple[int, ...]] = []
    around: list[tuple[str, bool]] = []
    titles: set[int] = set()
    stack: list[tuple[str, str, bool | str, tuple[int, ...]]] = [("", "", False, ())]
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                if any(entry[0] == "h1" for entry in stack[-3:]):
                    titles.add(len(blocks))
                blocks.append((stack[-1][1], text, min(linked, len(text))))
                inside.append(stack[-1][3])
            parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            parts.append(text)
            if links:
                linked += len(text)

    def pop_to(depth: int) -> None:
        nonlocal links
        links -= sum(entry[0] == "a" for entry in stack[depth:])
        del stack[depth:]

    for token in _TOKEN.finditer(html):
        take(html[at : token.start()])
        at = token.end()
        closing, tag, attributes = token.group(2, 3, 4) if token[3] else token.group(5, 6, 7)
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if tag in _VOID:
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                pop_to(depth)
            continue
        if tag in _ENDS_PARAGRAPH or tag in ("li", "dt", "dd", "tr", "td", "th"):
            ends = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}.get(tag, ())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == "p" and tag in _ENDS_PARAGRAPH or stack[i][0] in ends:
                    pop_to(i)
                    break
                if stack[i][0] in _CONTAINERS:
                    break
        _, path, skipped, within = stack[-1]
        named = {"form"} if tag == "form" else set()
        if skipped == _BUT_HEADINGS and tag in _HEADINGS:
            skipped = False
        if skipped is not True and attributes:
            names = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(attributes)]
            named |= _part_words(tag, names)
            skipped = bool(_HIDDEN.search(attributes)) or skipped
            label = ".".join([tag, *sorted(_DIGITS.sub("#", next((v for k, v in names if k == "class"), "")).split())])
        else:
            label = tag
        if tag in _BOILERPLATE:
            skipped = _BUT_HEADINGS if tag == "header" and not skipped and ">article" in path else True
        if named and skipped is not True:
            within = (*within, len(around))
            around.append((path, not _REPLIES.isdisjoint(named)))
        stack.append((tag, f"{path}>{label}" if tag in _CONTAINERS else path, skipped, within))
        links += tag == "a"
    take(html[at:])
    flush()
    return _without_parts(blocks, inside, around, titles) if around else blocks


def whole_article(blocks: list[tuple[str, str, int]], path: str) -> str:
    """Path of the highest container around ``path`` that adds only article text.

    That is the outermost article, with what stands beside it in ``main``.
    Where nothing is marked as an article, text directly in a container and in
    its sections, lists, tables and quotations belongs to the article; other
    containers and mere links do not.
    """
    steps = path.split(">")
    labels = [label.split(".") for label in steps]
    article = next((i for i, (tag, *names) in enumerate(labels) if tag == "article" or tag not in ("html", "body") and not _ARTICLE_CLASSES.isdisjoint(names)), 0)
    top = next((i for i, (tag, *_) in enumerate(labels) if tag == "main"), article)
    best = here = ">".join(steps[: article + 1]) if article else path
    for depth in range(here.count(">"), top, -1):
        parent = ">".join(steps[:depth])
        added = [b for b in blocks if (b[0] == parent or b[0].startswith(parent + ">")) and b[0] != here and not b[0].startswith(here + ">")]
        beside = {own[len(parent) + 1 :].split(">")[0].split(".")[0] for own, _, _ in added if own != parent}
        if beside and (article or not beside <= _PIECES) or 2 * sum(linked for _, _, linked in added) > sum(len(text) for _, text, _ in added):
            break
        best, here = parent if added else best, parent
    return best


def best_container(blocks: list[tuple[str, str, int]]) -> tuple[str, float]:
    """Path of the whole article around most of the page's text outside links, and its share of that text."""
    weight: dict[str, int] = defaultdict(int)
    total = 0
    for path, text, linked in blocks:
        own = max(len(text) - 2 * linked, 0)
        total += own
        while path:
            weight[path] += own
            path = path.rpartition(">")[0]
    fit = [p for p, w in weight.items() if total and w >= 0.6 * total]
    best = whole_article(blocks, max(fit, key=lambda p: (p.count(">"), weight[p], p), default=""))
    return best, weight[best] / total if best else 0.0


def text_under(blocks: list[tuple[str, str, int]], path: str) -> str:
    """The blocks in containers with this path, one a line."""
    return "\n".join(text for own, text, _ in blocks if own == path or own.startswith(path + ">"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract each page's article text.

    Returned per row: the id, the url, ``text`` (blocks joined by a line break,
    white space inside a block as one space) and ``n_chars``, its number of
    code points.  Null, empty and text-free pages have an empty text.  Pages
    without a host in their url vote together.  Null and repeated ids make no
    difference.  Other columns are not read.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [best_container(page_blocks(x or "")) for x in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("host"), pa.array([p for p, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["host", "path", "share"],
            )

    votes = own.select("host", "html").mapInArrow(vote, "host string, path string, share double").where("path <> ''")
    counted = votes.groupBy("host", "path").agg(F.round(F.sum("share"), 6).alias("votes"))
    most = counted.groupBy("host").agg(F.max("votes").alias("votes"))
    winners = stored(counted.join(most, ["host", "votes"]).groupBy("host").agg(F.min("path").alias("path")), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = []
            for html, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist()):
                blocks = page_blocks(html or "")
                known = path and text_under(blocks, path)
                texts.append(text_under(blocks, whole_article(blocks, path) if known else best_container(blocks)[0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

    id_type = pages.schema[id_col].dataType.simpleString()
    out = own.join(winners, "host", "left").select("id", "url", "html", "path")
    out = out.mapInArrow(extract, f"id {id_type}, url string, text string, n_chars long")
    return out.withColumnsRenamed({"id": id_col, "url": url_col})
