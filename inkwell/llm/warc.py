"""Web archives (WARC) with a two-level index of their captures."""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, bisect_right
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from inkwell.llm.staging import new_folder, staged

END = "\r\n\r\n"
LEAST_PAYLOAD = 100
MOST_BLOCKS = 50_000


def one_line(url: Column) -> Column:
    """``url`` with its line ends escaped, as they would end a header."""
    return F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def url_key(url: Column) -> Column:
    """A sort key that puts the pages of a site together: the host's names from the last to the first, then
    the rest, in lower case and without scheme, ``www`` or fragment. Null and blank URLs have the key ``-``."""
    plain = F.lower(F.regexp_replace(F.trim(one_line(url)), r"^[A-Za-z][A-Za-z0-9+.-]*://(www\.)?|#.*$", ""))
    host = F.regexp_extract(plain, "^[^/?]*", 0)
    names = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.when(F.coalesce(plain, F.lit("")) == "", "-").otherwise(
        F.concat(names, F.lit(")"), F.substring(plain, F.length(host) + 1, F.length(plain))))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   captured: str = "2026-01-01T00:00:00Z", file_bytes: int = 16 << 20) -> None:
    """Write one record per row of ``pages`` to WARC files of about ``file_bytes`` in ``folder``.

    The payload is the page in UTF-8, empty for null. Of the records with one payload of 100 bytes or more, that
    with the smallest page id is a response that holds it; the others are revisits that name the response and give
    the payload's size and digest. Rows with a null id are always responses. Line ends in a URL are escaped.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page"), F.col(url).alias("url"), payload.alias("payload")) \
                .withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    repeated = staged(rows.filter((F.col("size") >= LEAST_PAYLOAD) & F.col("page").isNotNull())
                      .groupBy("digest").agg(F.min("page").alias("first"), F.max("page").alias("last"))
                      .filter("first < last").select("digest", "first"), "repeated")
    average = rows.agg(F.avg("size")).first()[0] or 0

    again = F.coalesce(F.col("page") > F.col("first"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit(END))
    name = lambda page: F.concat(F.lit("<urn:page:"), page, F.lit(">"))
    line = lambda key, value: F.coalesce(F.concat(F.lit(f"\r\n{key}: "), value), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        line("WARC-Record-ID", F.coalesce(name(F.col("page")), F.concat(F.lit("<urn:sha256:"), "digest", F.lit(">")))),
        F.lit(f"\r\nWARC-Date: {captured}"), line("WARC-Target-URI", one_line(F.col("url"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Refers-To", F.when(again, name(F.col("first")))),
        F.lit("\r\nContent-Type: application/http;msgtype=response"),
        line("Content-Length", F.octet_length("block")), F.lit(END), F.col("block"))
    (rows.join(repeated, "digest", "left")
     .withColumn("block", F.when(again, http).otherwise(F.concat(http, "payload")))
     .select(record.alias("value"))
     .write.option("lineSep", END).option("maxRecordsPerFile", max(1, int(file_bytes / (average + 600)))).text(folder))


HEADER = re.compile(rb"WARC/1\.\d\r\n(.*?)\r\n\r\n", re.S)
LENGTH = re.compile(rb"(?i)(?:^|\r\n)Content-Length: *(\d+)")
TARGET = re.compile(rb"(?i)(?:^|\r\n)WARC-Target-URI: *([^\r]*)")


def captures(spark: SparkSession, folder: str) -> DataFrame:
    """``path, offset, length, url`` of each record in the archives of ``folder``, found by their headers."""
    def scan(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data, at, found = memoryview(content.as_buffer()), 0, []
                while at < len(data):
                    header = HEADER.match(data, at)
                    end = header.end() + int(LENGTH.search(header[1])[1])
                    target = TARGET.search(header[1])
                    found.append((path, at, end - at, target[1].decode(errors="replace") if target else None))
                    at = end + len(END)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                    ["path", "offset", "length", "url"])
    files = spark.read.format("binaryFile").load(folder).filter("length > 0").select("path", "content")
    return files.mapInArrow(scan, "path string, offset long, length long, url string")


def write_index(found: DataFrame, folder: str, lines: int = 3000) -> None:
    """Sort ``captures`` by URL key and write them in compressed blocks with the first and last key of each.

    A block has ``lines`` captures, or more where there would otherwise be over 50,000 blocks, so the directory
    of blocks stays small. Captures of one URL are sorted by place and may span many blocks."""
    found = staged(found.select(url_key(F.col("url")).alias("key"), "path", "offset", "length"), "captures")
    lines = max(lines, ceil(found.count() / MOST_BLOCKS))

    def pack(batches):
        held = []

        def block(rows):
            data = zlib.compress("\n".join(json.dumps(r) for r in rows).encode())
            return pa.RecordBatch.from_arrays([pa.array([rows[0][0]]), pa.array([rows[-1][0]]), pa.array([data])],
                                              ["first_key", "last_key", "data"])
        for batch in batches:
            held += zip(*(c.to_pylist() for c in batch.columns))
            while len(held) >= lines:
                yield block(held[:lines])
                held = held[lines:]
        if held:
            yield block(held)
    (found.repartitionByRange("key", "path", "offset").sortWithinPartitions("key", "path", "offset")
     .mapInArrow(pack, "first_key string, last_key string, data binary")
     .withColumn("block", F.monotonically_increasing_id()).write.parquet(folder))


def find_captures(keys: DataFrame, index: str) -> DataFrame:
    """``path, offset, length`` of every capture whose URL key is in ``keys`` (column ``key``).

    Each key is searched for in the sorted directory by bisection, and only blocks that can hold one are opened."""
    blocks = keys.sparkSession.read.parquet(index)
    directory = [tuple(r) for r in blocks.select("first_key", "last_key", "block").orderBy("first_key", "last_key", "block").collect()]
    first, last, number = zip(*directory) if directory else ((), (), ())

    def search(batches):
        for batch in batches:
            asked, where = [], []
            for key in batch.column("key").to_pylist():
                for k in range(bisect_left(last, key), bisect_right(first, key)):
                    asked.append(key)
                    where.append(number[k])
            yield pa.RecordBatch.from_arrays([pa.array(asked, pa.string()), pa.array(where, pa.int64())], ["key", "block"])

    def open_blocks(batches):
        for batch in batches:
            for data, asked in zip(batch.column("data").to_pylist(), batch.column("asked").to_pylist()):
                asked = set(asked)
                rows = [r[1:] for r in map(json.loads, zlib.decompress(data).decode().split("\n")) if r[0] in asked]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))],
                        ["path", "offset", "length"])
    wanted = (keys.select("key").distinct().mapInArrow(search, "key string, block long")
              .groupBy("block").agg(F.collect_list("key").alias("asked")))
    return (blocks.join(wanted, "block").select("data", "asked")
            .mapInArrow(open_blocks, "path string, offset long, length long"))


def read_records(found: DataFrame, folder: str, small: int = 1_000_000) -> DataFrame:
    """The records at ``found`` places: ``page_id, url, record_type, refers_to, payload`` (null for a revisit),
    ``payload_bytes, payload_digest``.

    Places are gathered for each file, whose size bounds their number, and cut out of it. They are sent to
    all executors if they are at most ``small`` records; otherwise files and places are joined by path."""
    found = staged(found, "found")
    places = found.groupBy("path").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    files = found.sparkSession.read.format("binaryFile").load(folder).select("path", "content")

    def cut(batches):
        for batch in batches:
            for content, own in zip(batch.column("content"), batch.column("places").to_pylist()):
                data = memoryview(content.as_buffer())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bytes(data[p["offset"]:p["offset"] + p["length"]]) for p in own], pa.binary())], ["record"])
    records = (files.join(F.broadcast(places) if found.count() <= small else places, "path")
               .select("content", "places").mapInArrow(cut, "record binary"))
    text = F.col("record").cast("string")
    records = records.withColumn("header", F.substring_index(text, END, 1)) \
                     .withColumn("http", F.substring_index(F.substring_index(text, END, 2), END, -1))
    field = lambda name, value: F.nullif(F.regexp_extract("header", f"\r\n{name}: {value}", 1), F.lit(""))
    skipped = F.octet_length("header") + F.octet_length("http") + 2 * len(END)
    revisit = F.col("record_type") == "revisit"
    return (records.withColumn("record_type", field("WARC-Type", "(\\w+)"))
            .withColumn("payload", F.when(~revisit, F.substring("record", skipped + 1, F.octet_length("record"))))
            .select(field("WARC-Record-ID", "<urn:page:(-?\\d+)>").cast("long").alias("page_id"),
                    field("WARC-Target-URI", "([^\r]*)").alias("url"), "record_type",
                    field("WARC-Refers-To", "<urn:page:(-?\\d+)>").cast("long").alias("refers_to"), "payload",
                    F.coalesce(F.octet_length("payload"), F.regexp_extract("http", "Content-Length: (\\d+)", 1).cast("int"))
                    .cast("long").alias("payload_bytes"),
                    F.coalesce(F.sha2("payload", 256), field("WARC-Payload-Digest", "sha256:(\\w+)")).alias("payload_digest")))


def archive(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> tuple[str, str]:
    """Write ``pages`` and their index to new folders in shared storage; returns both paths."""
    spark = pages.sparkSession
    archives, index = new_folder(spark, "warc"), new_folder(spark, "captures")
    write_archives(pages, archives, page_id, url, html)
    write_index(captures(spark, archives), index)
    return archives, index
