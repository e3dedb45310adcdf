"""Web archives as seekable Zstandard bundles.

A bundle is a WARC file cut into independent Zstandard frames of about one
megabyte, each holding whole records.  Its last frame is a skippable seek table
with the sizes of all frames, so a reader can jump to any frame, and an index
maps each record to its frame and to its offset inside it.  Ordinary Zstandard
tools read a bundle from front to back.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.session import fresh_path

from .hashing import slices
from .storage import stored

FRAME_BYTES = 1 << 20
#: A bundle is closed once it holds this many frames.
BUNDLE_FRAMES = 1024
#: Shorter payloads are always stored in full.
MIN_REVISIT_BYTES = 100

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_INDEX = "page_id {0}, bundle string, frame int, frame_offset int, record_bytes int"
_RECORD = "page_id {0}, payload_bytes long, payload_digest string, record_type string, refers_to {0}, url string"


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The closing frame: compressed and original size of each frame, then their number and a mark."""
    body = b"".join(struct.pack("<II", *x) for x in sizes) + struct.pack("<IBI", len(sizes), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def frame_places(file) -> list[tuple[int, int]]:
    """Start and compressed size of every frame of an open bundle, from its seek table."""
    end = file.seek(0, 2)
    file.seek(end - 9)
    count, flags, mark = struct.unpack("<IBI", file.read(9))
    if mark != _SEEKABLE or flags:
        raise ValueError("no seek table at the end of the bundle")
    file.seek(end - 9 - 8 * count)
    sizes = [size for size, _ in struct.iter_unpack("<II", file.read(8 * count))]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def arrow_location(folder: str) -> str:
    """A folder as Arrow names it: a path for local ones, and ``s3`` for the names that Spark has for that store."""
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return "/" + rest.lstrip("/")
    return f"s3:{rest}" if scheme in ("s3a", "s3n") else folder


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    place = arrow_location(folder)
    return fs.FileSystem.from_uri(place) if "://" in place else (fs.LocalFileSystem(), place)


def warc_record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One response record, or a revisit record that names the record with the same payload."""
    target = (url or f"urn:page:{page_id}").replace("\r", "%0D").replace("\n", "%0A")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
    ]
    block = _HTTP
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"Payload-Length: {len(payload)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def read_records(frame: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of a decompressed frame."""
    at = 0
    while at < len(frame):
        body = frame.index(b"\r\n\r\n", at) + 4
        lines = frame[at : body - 4].decode().split("\r\n")
        head = dict(line.split(": ", 1) for line in lines[1:])
        end = body + int(head["Content-Length"])
        yield head, frame[body + len(_HTTP) : end]
        at = end + 4


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one WARC record per page into bundles under ``folder``; returns their stored index.

    The payload is the page's html in UTF-8 (null: empty).  Of pages with equal
    payloads of at least ``MIN_REVISIT_BYTES`` the one with the smallest id is
    stored in full and the others refer to it.  A page without an id is always
    stored in full, and so are repeats of the smallest id.  The index maps
    ``page_id`` to ``bundle``, ``frame``, ``frame_offset`` and
    ``record_bytes``.  A repeated task writes new bundles; only those that the
    index names count.  ``folder`` is a path or URI that every executor reaches.
    """
    spark, id_type = pages.sparkSession, pages.schema[id_col].dataType.simpleString()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    own = own.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    large = own.where((F.octet_length("html") >= MIN_REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = stored(large.join(first, "digest").where("page_id <> refers_to").distinct(), "revisits")
    files, place = _file_system(folder)
    files.create_dir(place, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = _file_system(folder)
        pack = zstandard.ZstdCompressor(level=3)
        bundle, out, sizes, held, rows = "", None, [], [], []

        def close_frame() -> pa.RecordBatch:
            nonlocal bundle, out, sizes, held, rows
            if out is None:
                bundle = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.zst"
                out, sizes = target.open_output_stream(f"{root}/{bundle}", compression=None), []
            data = b"".join(held)
            packed = pack.compress(data)
            out.write(packed)
            columns = list(zip(*((page, bundle, len(sizes), offset, size) for page, offset, size in rows)))
            sizes.append((len(packed), len(data)))
            held, rows = [], []
            kinds = (id_kind, pa.string(), pa.int32(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "bundle", "frame", "frame_offset", "record_bytes"]
            )

        def close_bundle() -> None:
            nonlocal out
            if out is not None:
                out.write(seek_table(sizes))
                out.close()
                out = None

        filled, id_kind = 0, pa.int64()
        for batch in slices(batches, "html"):
            id_kind = batch.column("page_id").type
            for page, url, html, refers in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                record = warc_record(page, url, html.encode(), refers, date)
                rows.append((page, filled, len(record)))
                held.append(record)
                filled += len(record)
                if filled >= FRAME_BYTES:
                    yield close_frame()
                    filled = 0
                    if len(sizes) >= BUNDLE_FRAMES:
                        close_bundle()
        if held:
            yield close_frame()
        close_bundle()

    joined = own.join(repeats, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    return stored(joined.mapInArrow(write, _INDEX.format(id_type)), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read every record that the index names, each frame once and by its place in the seek table.

    Per record: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the
    full payload, ``record_type``, ``refers_to`` and ``url``.  The digest of a
    stored payload is computed anew and has to match the record's header.
    """
    id_type = index.schema["page_id"].dataType.simpleString()
    number = id_type in ("bigint", "int", "smallint", "tinyint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = _file_system(folder)
        unpack = zstandard.ZstdDecompressor()
        name, file, places = None, None, []
        own_id = lambda x: None if x in (None, "None") else int(x) if number else x
        for batch in batches:
            for bundle, frame in zip(batch.column("bundle").to_pylist(), batch.column("frame").to_pylist()):
                if bundle != name:
                    if file is not None:
                        file.close()
                    name, file = bundle, source.open_input_file(f"{root}/{bundle}")
                    places = frame_places(file)
                file.seek(places[frame][0])
                rows = []
                for head, payload in read_records(unpack.decompress(file.read(places[frame][1]))):
                    digest, kind = head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"]
                    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{bundle}: the payload of {head['WARC-Record-ID']} does not match its digest")
                    size = len(payload) if kind == "response" else int(head["Payload-Length"])
                    page, refers = (head.get(k, "")[10:-1] or None for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append((own_id(page), size, digest, kind, own_id(refers), head["WARC-Target-URI"]))
                id_kind = {"bigint": pa.int64(), "int": pa.int32(), "smallint": pa.int16(), "tinyint": pa.int8()}.get(id_type, pa.string())
                kinds = (id_kind, pa.int64(), pa.string(), pa.string(), id_kind, pa.string())
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if file is not None:
            file.close()

    frames = index.select("bundle", "frame").distinct()
    return frames.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(read, _RECORD.format(id_type))


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write all pages to new bundles under the shared root and read them back."""
    folder = fresh_path(spark, "archives")
    return read_archives(write_archives(pages, folder), folder)
