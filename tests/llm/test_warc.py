"""Pages come back from archives as they went in. All pages are made up."""

import hashlib

from inkwell.llm.warc import archive, find_captures, read_records, url_key, write_index
from pyspark.sql import functions as F

LONG = "<p>the same page</p>\r\n\r\nWARC/1.1\r\n" * 9
PAGES = [(5, "http://www.example.com/b?x=1#top", LONG), (3, "https://example.com/a", LONG), (9, None, LONG), (4, "", None),
         (6, "http://sub.example.org", "short"), (7, "http://sub.example.org", "short"), (8, "http://a.example/\nx", "é" * 80),
         (None, "http://example.net/", LONG), (5, "http://www.example.com/b?x=1#top", LONG)]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, payload string").repartition(4)
    archives, index = archive(pages)
    got = read_records(find_captures(pages.select(url_key(F.col("url")).alias("key")), index), archives).collect()
    want = []
    for page, url, html in PAGES:
        data = (html or "").encode()
        first = min((p for p, _, h in PAGES if h == html and p is not None), default=None)
        again = len(data) >= 100 and page is not None and page != first
        want.append((page or 0, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                     first if again else None, None if again else data))
    key = lambda r: (r[0], r[1], r[3])
    assert sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in got), key=key) == sorted(want, key=key)


def test_lookup_reads_single_urls_across_blocks(spark, tmp_path):
    rows = [(f"part-{k % 3}", k, 1, f"http://h{k % 50}.example/") for k in range(400)] + [("part-9", k, 2, "http://hot.example/") for k in range(300)]
    write_index(spark.createDataFrame(rows, "path string, offset long, length long, url string"), str(tmp_path / "index"), lines=20)
    asked = spark.createDataFrame([("http://hot.example/",), ("http://h7.example",), ("http://none.example/",)], "url string")
    got = find_captures(asked.select(url_key(F.col("url")).alias("key")), str(tmp_path / "index")).collect()
    assert sorted((r.path, r.offset) for r in got) == sorted((p, o) for p, o, _, u in rows if u == "http://hot.example/")


def test_url_keys(spark):
    given = {"https://www.Example.com/A/b?q=1#x": "com,example)/a/b?q=1", "http://a.b.example": "example,b,a)", " ": "-", None: "-"}
    rows = spark.createDataFrame([(u,) for u in given], "url string").select("url", url_key(F.col("url")).alias("key"))
    assert {r.url: r.key for r in rows.collect()} == given


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives, index = archive(pages)
    assert read_records(find_captures(pages.select(F.lit("-").alias("key")), index), archives).count() == 0
