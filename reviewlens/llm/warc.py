"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so that any record can be read by its place in a
file. The index has two levels: lines sorted by URL key (reversed host first, so that a site's pages
lie together), compressed in blocks, and a sparse directory with each block's first key. A lookup
searches the directory by bisection, reads one or a few blocks, and then only the records wanted.

Files go through pyarrow's file systems, so the folder may be local, HDFS or an object store. Every task
attempt writes files of its own; only those whose rows reach the capture table are ever read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewlens.llm.storage import keep
from reviewlens.session import run_path

CAPTURE = "page_id long, url_key string, file string, start long, size long"
BLOCK_LINES = 3000
#: Neighbouring records are fetched together up to so many bytes.
READ_BYTES = 4_000_000
#: Compressed records that one task reads back, about. Their places alone are so small that Spark would give them all to a few tasks.
TASK_BYTES = 16_000_000


def url_key(url: str | None) -> str:
    """``http://www.example.com/a?b`` as ``com,example)/a?b``; an empty key for null or unreadable URLs."""
    try:
        parts = urlsplit((url or "").strip())
        host = re.sub(r"^www\d*\.", "", (parts.hostname or "").lower())
    except ValueError:
        return ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}".replace("\t", "%09").replace("\n", "%0A") if host else ""


def record(page_id: int | None, url: str | None, html: bytes, first: int | None) -> bytes:
    """One WARC record: a response, or a revisit of page ``first`` that leaves the payload out."""
    revisit = first is not None and first != page_id
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    body = head if revisit else head + html
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{b32encode(hashlib.sha1(html).digest()).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s+", "%20", url))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{first}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's own headers, the HTTP headers in it, and its payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    own = fields(head)
    http, _, payload = rest[: int(own["Content-Length"])].partition(b"\r\n\r\n")
    return own, fields(http), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page and return the captures: page, URL key, and place in a file.

    Takes ``page_id``, ``url`` and ``html``. A null html is an empty payload. Of pages with equal payloads the one with
    the smallest id is the response and the others revisit it. Pages without an id are never referred to.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    digest = F.sha1("html")
    first = pages.groupBy(digest.alias("_digest"), F.octet_length("html").alias("_size")).agg(F.min("page_id").alias("first"), F.count("*").alias("_n"))
    copies = first.where("_n > 1").select("_digest", "_size", "first")
    pages = pages.join(copies, (digest == copies["_digest"]) & (F.octet_length("html") == copies["_size"]), "left").select("page_id", "url", "html", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(name, compression=None) as out:
            for batch in batches:
                rows = []
                for page in batch.to_pylist():
                    data = record(page["page_id"], page["url"], page["html"], page["first"])
                    out.write(data)
                    rows.append((page["page_id"], url_key(page["url"]), name, at, len(data)))
                    at += len(data)
                yield _batch(rows, ["page_id", "url_key", "file", "start", "size"], "lsstt")

    return keep(pages.mapInArrow(write, CAPTURE), "captures")


def _batch(rows: list[tuple], names: list[str], kinds: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in names]
    types = {"l": pa.int64(), "t": pa.int64(), "s": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], names=names)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the sorted index blocks; returns the directory: ``first_key``, ``last_key``, ``file``, ``start``, ``size``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, at, lines = f"{root}/{uuid.uuid4().hex}.cdx.gz", 0, []

        def block() -> tuple:
            nonlocal at
            data = gzip.compress("\n".join("\t".join(map(str, line)) for line in lines).encode(), mtime=0)
            out.write(data)
            at += len(data)
            return lines[0][0], lines[-1][0], name, at - len(data), len(data)

        with system.open_output_stream(name, compression=None) as out:
            for batch in batches:
                done = []
                for row in batch.to_pylist():
                    lines.append((row["url_key"], "" if row["page_id"] is None else row["page_id"], row["file"], row["start"], row["size"]))
                    if len(lines) == BLOCK_LINES:
                        done.append(block())
                        lines.clear()
                yield _batch(done, ["first_key", "last_key", "file", "start", "size"], "ssstt")
            if lines:
                yield _batch([block()], ["first_key", "last_key", "file", "start", "size"], "ssstt")

    ordered = captures.repartitionByRange("url_key", "file", "start").sortWithinPartitions("url_key", "file", "start")
    return keep(ordered.mapInArrow(write, "first_key string, last_key string, file string, start long, size long"), "capture-directory")


def find_captures(keys: DataFrame, directory: DataFrame) -> DataFrame:
    """Captures of the URL keys in ``keys`` (``url_key``), by bisection in the directory and then in its blocks.

    The directory has one row for ``BLOCK_LINES`` captures, which is what each task holds in memory.
    """
    spark = keys.sparkSession
    blocks = sorted(map(tuple, directory.collect()))
    shared = spark.sparkContext.broadcast((blocks, [b[0] for b in blocks], [b[1] for b in blocks]))

    def locate(batches):
        _, first, _ = shared.value
        for batch in batches:
            wanted = batch.column(0).to_pylist()
            # the block before the first that starts with the key may end with it
            spans = [(k, max(0, bisect_left(first, k) - 1), bisect_right(first, k)) for k in wanted]
            yield _batch([(k, b) for k, low, high in spans for b in range(low, high)], ["url_key", "block"], "st")

    def fetch(batches):
        blocks, _, _ = shared.value
        for batch in batches:
            for number in batch.column(0).to_pylist():
                _, _, name, start, size = blocks[number]
                lines = (line.split("\t") for line in gzip.decompress(read_range(name, start, size)).decode().split("\n"))
                yield _batch([(int(p) if p else None, k, f, int(s), int(n)) for k, p, f, s, n in lines], ["page_id", "url_key", "file", "start", "size"], "lsstt")

    read_range = _reader(spark)
    wanted = keep(keys.select("url_key").distinct().mapInArrow(locate, "url_key string, block long"), "wanted-blocks")
    lines = wanted.select("block").distinct().mapInArrow(fetch, CAPTURE)
    return lines.join(wanted.select("url_key").distinct(), "url_key", "left_semi").select("page_id", "url_key", "file", "start", "size")


def _reader(spark: SparkSession):
    """A function that reads a range of a file on the file system under ``spark.checkpoint.dir``."""
    root = run_path(spark, "read")

    def read_range(name: str, start: int, size: int) -> bytes:
        system, _ = fs.FileSystem.from_uri(root)
        with system.open_input_file(name) as source:
            return source.read_at(size, start)

    return read_range


def read_records(captures: DataFrame) -> DataFrame:
    """Read the records of some captures: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``payload``.

    A revisit has the size and digest of the full payload, and a null ``payload``.
    """
    read_range = _reader(captures.sparkSession)
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def row(data: bytes) -> tuple:
        own, http, payload = parse(data)
        number = lambda uri: None if uri == "<urn:page:None>" else int(uri[len("<urn:page:") : -1])
        revisit = own["WARC-Type"] == "revisit"
        digest = own["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else b32encode(hashlib.sha1(payload).digest()).decode()
        return (number(own["WARC-Record-ID"]), int(http["Content-Length"]) if revisit else len(payload), digest, own["WARC-Type"],
                number(own["WARC-Refers-To"]) if revisit else None, None if revisit else payload)

    def read(batches):
        for batch in batches:
            group: list[dict] = []
            for place in [*batch.to_pylist(), None]:
                if group and (place is None or place["file"] != group[0]["file"] or place["start"] + place["size"] - group[0]["start"] > READ_BYTES):
                    first, last = group[0], group[-1]
                    data = read_range(first["file"], first["start"], last["start"] + last["size"] - first["start"])
                    rows = [row(data[(s := g["start"] - first["start"]) : s + g["size"]]) for g in group]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    group = []
                if place is not None:
                    group.append(place)

    places = keep(captures.select("file", "start", "size"), "record-places")
    tasks = -(-(places.agg(F.sum("size")).first()[0] or 1) // TASK_BYTES)
    ordered = places.repartitionByRange(tasks, "file", "start").sortWithinPartitions("file", "start")
    return ordered.mapInArrow(read, schema)


def archive(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write pages and their index to a fresh folder; returns the captures and the directory."""
    folder = run_path(pages.sparkSession, "warc")
    captures = write_archives(pages, folder)
    return captures, write_index(captures, folder)
