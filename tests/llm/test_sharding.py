"""Shards of equal size that hold every document once."""

from collections import defaultdict

from inkwell.llm.sharding import shard_by_bytes


def test_sizes_places_and_copies(spark, docs, corpus):
    got = shard_by_bytes(docs.filter("length(text) < 5000 or text is null"), shards=4, lane_bytes=4000).collect()
    given = {i: t for i, t in corpus if t is None or len(t) < 5000}
    assert sorted(r.doc_id for r in got) == sorted(given)
    bytes_in, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        assert r.text == given[r.doc_id] and r.size == len((r.text or "").encode()) + 16 and r.source == "src"
        bytes_in[r.shard] += r.size
        slots[r.shard].append(r.slot)
        where[r.text].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r.size for r in got)
    assert max(bytes_in.values()) - min(bytes_in.values()) <= 2 * largest
    assert sum(len(s) > 1 for s in where.values()) <= 3


def test_one_text_on_every_row_is_still_spread(spark):
    rows = spark.range(4000).selectExpr("id as doc_id", "'the same text' as text")
    sizes = [r["count"] for r in shard_by_bytes(rows, shards=8).groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 10


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert shard_by_bytes(spark.createDataFrame([], schema)).count() == 0
    got = shard_by_bytes(spark.createDataFrame([(None, None), (1, "a"), (1, "a"), (2, "")], schema), shards=3).collect()
    assert len(got) == 4 and len({(r.shard, r.slot) for r in got}) == 4


def test_columns_with_names_of_intermediate_ones_stay(spark):
    rows = [(k, "t" * k, k, k, k, k) for k in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, before int, lane int, key int, slot int")
    got = shard_by_bytes(docs, shards=2).collect()
    assert sorted((r.doc_id, r.before, r.lane, r.key) for r in got) == [(k, k, k, k) for k in range(9)]
