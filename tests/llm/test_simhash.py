"""SimHash groups against fingerprints worked out bit by bit and compared pair by pair."""

import re

import pytest
from xxhash import xxh64_intdigest

from inkwell.llm import neighbours
from inkwell.llm.simhash import near_duplicates


def fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_matches_pairwise_comparison(docs, corpus, groups_of):
    prints = {i: fingerprint(t) for i, t in corpus}
    want = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(want)


def test_large_keys_are_cut_without_losing_links(spark, groups_of, monkeypatch):
    from inkwell.llm import simhash
    bits = [0b11 << k for k in range(0, 60, 3)] + [0b1111 << k for k in range(0, 60, 7)] + [0, -1, 1 << 62]
    rows = spark.createDataFrame([(b, k) for k, b in enumerate(bits)], "fingerprint long, first long")
    dealt = neighbours.dealt_in_parts
    monkeypatch.setattr(simhash, "dealt_in_parts", lambda df, key, row: dealt(df, key, row, most=3))
    links = {(r.a, r.b) for r in simhash._links(rows, 4).collect()}
    near = lambda a, b: ((bits[a] ^ bits[b]) % (1 << 64)).bit_count() <= 4
    members = list(range(len(bits)))
    assert groups_of(members, lambda a, b: (a, b) in links or (b, a) in links) == groups_of(members, near)


@pytest.mark.parametrize("rows", [[], [(None, "a b"), (None, None), (3, "a b"), (3, "a b")]])
def test_empty_tables_and_null_ids(spark, rows):
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == sorted((i or 0, i or 0) for i, _ in rows)
