"""Web archives and main text of pages; the pages are made up for the test."""

import hashlib
import io

import zstandard
from pyarrow import fs

from homeledger.llm.archives import archive_round_trip, arrow_location, frame_places, read_archives, read_records, write_archives
from homeledger.llm.main_text import extract_main_text
from homeledger.session import fresh_path


def test_archive_round_trip(spark):
    big = "<p>ä</p>" * 300_000
    rows = [(5, "http://a/x", "é" * 60), (2, "http://a/y", "é" * 60), (9, None, "é" * 60), (3, "u", "short"), (4, "u", "short"),
            (6, "u\r\nv", None), (7, "u", ""), (8, "u", big), (None, "u", "é" * 60), (10, "u", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    out = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive_round_trip(spark, pages).collect()}
    assert out == {
        i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i in (5, 9) else "response", 2 if i in (5, 9) else None)
        for i, _, h in rows
    }
    assert archive_round_trip(spark, pages.limit(0)).count() == 0


def test_index_leads_to_each_record(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"<p>{i}</p>" * 9000) for i in range(80)], "page_id long, url string, html string")
    folder = fresh_path(spark, "archives")
    for row in write_archives(pages.coalesce(1), folder).collect():
        files, place = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        with files.open_input_file(f"{place}/{row.bundle}") as file:
            start, size = frame_places(file)[row.frame]
            file.seek(start)
            frame = zstandard.ZstdDecompressor().decompress(file.read(size))
            file.seek(0)
            whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
        head, payload = next(read_records(frame[row.frame_offset : row.frame_offset + row.record_bytes]))
        assert payload.decode() == f"<p>{row.page_id}</p>" * 9000
        assert f"http://h/{row.page_id}\r\n".encode() in whole


def _page(n, body):
    return f"<!DOCTYPE html><html><head><title>T{n}</title><style>p{{}}</style></head><body class='no-sidebar'><nav><a href='/'>Home</a></nav>{body}<footer>&copy; x</footer>"


def test_main_text(spark):
    article = "<div class='post-{0}'><h1>Head &amp; shoulders</h1><p><b>First  part,\n long enough.<br><p>Second &lt;part&gt; of the text.<script>var t='</p>';</script></div>"
    around = "<div id=comments><p>I disagree with all of this, and at great length, again and again and again.</p></div><form><p>Your mail</p></form>"
    rows = [(i, f"https://Host.example/{i}?q=1", _page(i, article.format(i) + around)) for i in range(6)]
    rows += [(10, "https://host.example/short", _page(10, "<div class='post-10'><p>Tiny.</p></div><div class='x'><p>" + "Teaser text that is longer. " * 5 + "</p></div>"))]
    rows += [(11, None, "just text < 5 & more"), (12, "u", None), (13, "u", ""), (14, "u", "<p>open <a href='x>y'>link</a> <!-- never closed"), (14, "u", "<ul><li>a<li>b</ul>")]
    out = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    full = "Head & shoulders\nFirst part, long enough.\nSecond <part> of the text."
    texts = [full] * 6 + ["Tiny.", "just text < 5 & more", "", "", "a\nb", "open link"]
    assert out == [(i, t, len(t)) for i, t in zip([0, 1, 2, 3, 4, 5, 10, 11, 12, 13, 14, 14], texts)]


def _texts(spark, pages):
    rows = [(i, f"https://h{i}.example/", html) for i, html in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_names_do_not_hide_the_article(spark):
    long = "A sentence of the article. " * 8
    want = f"Title\n{long.strip()}"
    body = f"<h1>Title</h1><p>{long}</p>"
    wrappers = ["<div class='layout has-sidebar'>", "<div class='no-sidebar'>", "<div class='sidebar-right'>", "<div id='search'>", "<div class='post comments-open'>", "<form id='form1'>"]
    pages = [f"<body><nav>Home</nav>{w}{body}<div class='sidebar'>Other things</div></div></form>" for w in wrappers]
    assert _texts(spark, pages) == [want] * len(wrappers)
    parts = "<h2 id='related-work'>Related work</h2><p>Others did it.</p><section id='social-policy'><p>A policy.</p></section>"
    replies = "<div id='comments'><p>" + "I read it all and disagree. " * 40 + "</p></div>"
    pages = [f"<article>{body}{parts}<div class='share-buttons'>Share</div></article>{replies}", f"<div>{body}</div>{replies}"]
    assert _texts(spark, pages) == [f"{want}\nRelated work\nOthers did it.\nA policy.", want]


def test_an_articles_header_keeps_its_title(spark):
    header = "<header><nav><h3>Menu</h3></nav><div hidden><h2>Draft</h2></div><div class='share'><h4>Share this</h4></div><h1>The title</h1><p>By someone</p></header>"
    text = "<p>" + "All of the article's own text. " * 5 + "</p>"
    page = f"<body><header><h1>The site</h1></header><article>{header}{text}</article></body>"
    assert _texts(spark, [page]) == ["The title\n" + ("All of the article's own text. " * 5).strip()]


def test_whole_article_around_its_largest_part(spark):
    long = "A sentence of the article. " * 8
    start, end = "<h1>Title</h1><p>Intro</p>", "<p>End</p>"
    parts = [f"<div class='content'><p>{long}</p></div>", f"<blockquote>{long}</blockquote>", f"<ul><li>{long}</ul>", f"<table><tr><td>{long}</table>"]
    around = ["<article>{}</article>", "<main>{}</main>", "<main><div>{}</div></main>", "<div class='post'>{}</div>", "<div class='x'>{}</div>"]
    pages = [f"<html><body>{a.format(start + p + end)}<div class='more'>Another page</div></body></html>" for a in around for p in parts]
    pages += [f"<html><body>{start}{p}{end}</body></html>" for p in parts] + [start + p + end for p in parts]
    assert _texts(spark, pages) == [f"Title\nIntro\n{long.strip()}\nEnd"] * len(pages)


def test_archives_in_any_shared_folder(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>"), (2, "u", None)], "page_id long, url string, html string")
    for folder in (f"file:{scratch_dir}/one", f"file://{scratch_dir}/two", f"{scratch_dir}/three"):
        assert read_archives(write_archives(pages, folder), folder).count() == 2
    assert arrow_location("s3a://store/pages") == "s3://store/pages"
    assert arrow_location("hdfs://name:8020/pages") == "hdfs://name:8020/pages"
