"""Periodic runs against a search over all periods and places."""

import hashlib
import random

import numpy as np
import pytest

from inkwell.llm.periods import WaveletTree, runs_of, with_periodic_runs
from inkwell.llm.queries import run_report


def searched(words):
    """Runs by trying every period at every place: start, length, smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place + period - start
            if length >= max(12, 2 * period):
                found.setdefault((start, length), period)
            place += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def sequences():
    r = random.Random(5)
    yield from ([], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 500, fibonacci(400), list("abcabcab" * 2) + list("abcabcab" * 3))
    for _ in range(150):
        words = [r.choice("abcdefgh"[:r.choice([1, 2, 3, 8])]) for _ in range(r.randint(0, 130))]
        for _ in range(r.randint(0, 3)):
            a = r.randrange(len(words) + 1)
            period = r.randint(1, 40)
            words[a:] = [words[a + k % period] if a + k % period < len(words) else "z" for k in range(len(words) - a)]
        yield words


def test_runs_of_one_sequence():
    for words in sequences():
        start, end, period = runs_of(np.array([ord(w) for w in words], np.int64))
        assert list(zip(start.tolist(), (end - start).tolist(), period.tolist())) == searched(words), words


def test_wavelet_tree():
    values = np.random.default_rng(1).integers(0, 90, 200)
    left, right = np.array([0, 10, 50, 7]), np.array([200, 11, 120, 7])
    tree = WaveletTree(values)
    for limit in (0, 1, 45, 89, 90, 1000):
        assert tree.below(left, right, np.full(4, limit)).tolist() == [(values[a:b] < limit).sum() for a, b in zip(left, right)]
    assert tree.smallest(left[:3], right[:3], np.array([77, 0, 30])).tolist() == [
        np.sort(values[a:b])[k] for a, b, k in zip(left, right, (77, 0, 30))]


@pytest.fixture(scope="module")
def texts(corpus):
    made = [" \n".join(words) for words in sequences()]
    return [(i, t) for i, t in corpus] + [(100_000 + k, t) for k, t in enumerate(made)] + [(None, "a " * 20), (10, "a " * 20)]


def test_texts_are_judged_one_by_one(spark, texts):
    docs = spark.createDataFrame([(k, t, 1, "x") for k, (_, t) in enumerate(texts)], "k int, text string, runs int, start string")
    got = {r.k: r for r in with_periodic_runs(docs.repartition(3)).collect()}
    for k, (_, text) in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        if len(words) > 2000:
            continue
        runs = searched(words)
        dropped = {j for s, n, p in runs for j in range(s + p, s + n)}
        assert [tuple(r) for r in got[k].runs] == runs
        assert got[k].collapsed == " ".join(w for j, w in enumerate(words) if j not in dropped)
    assert len(got) == len(texts)
    assert with_periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run_and_digests(spark):
    words = ["a"] * 14 + ["b", "c"] * 7 + ["d"]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "a b")], "doc_id long, text string")
    got = {r.doc_id: r for r in run_report(docs).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(got[1]) == (1, 2, 0, 14, 1, 14000, digest("0,14,1\n14,14,2\n"), digest("a b c d"))
    assert tuple(got[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert got[3].collapsed_sha256 == digest("a b")
