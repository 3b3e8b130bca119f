"""Removal of repeated passages against a search through all windows."""

import re

import pytest

from inkwell.llm.passages import without_repeated_passages


def expected(corpus, length):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in corpus}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][k:k + length]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < i for j in range(length)}
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


@pytest.mark.parametrize("length", [50, 7, 2])
def test_matches_search_through_all_windows(docs, corpus, length):
    want = expected(corpus, length)
    got = without_repeated_passages(docs, length=length)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    given = dict(corpus)
    for r in got.collect():
        n, gone, kept = want[r.doc_id]
        assert (r.n_words, r.n_removed) == (n, gone)
        assert r.text == (" ".join(kept) if gone else given[r.doc_id])
    assert sum(gone for _, gone, _ in want.values()) > 500


def test_one_odd_word_in_a_long_repetition_stays(spark):
    many, some = "w " * 100, "w " * 40
    corpus = [(k, f"{many}x{k} {many}") for k in range(150)] + [(200 + k, f"{some}x{k} {some}") for k in range(150)]
    want = expected(corpus, 50)
    got = without_repeated_passages(spark.createDataFrame(corpus, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: gone for i, (_, gone, _) in want.items()}
    assert all(f"x{r.doc_id}" in r.text.split() for r in got if r.doc_id < 150)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert without_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (1, text), (2, text), (None, text)]
    got = without_repeated_passages(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 60)]
