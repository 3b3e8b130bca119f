"""SentencePiece ids against the public library, and the best path against a search of all paths."""

import os
import random
from functools import cache

import pytest
import sentencepiece

from inkwell.llm.pieces import decode_pieces, encode_pieces, encoded_words, read_pieces
from inkwell.llm.queries import piece_ids

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not FOLDER, reason="needs TOKENIZER_DIR")
def test_same_ids_as_the_library_and_back(spark, docs, corpus):
    path = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, model = read_pieces(spark, path)
    odd = [(1, "  two  blanks\n   and        a run "), (2, "日本語 😀 naïve\tx"), (4, "▁mark"), (5, "ababababab" * 9), (7, " " * 41 + "x"),
           (8, "f();\r\n}\r\n\tsaid “so”, (12.5%)!!! n°7 l·l x² «a», \r"), (11, "=" * 70 + "word" * 20 + "-" * 61 + "é" * 63)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    got = decode_pieces(encode_pieces(rows, pieces, model), model).collect()
    given = dict(corpus) | dict(odd)
    assert len(got) == len(given)
    for r in got:
        text = given[r.doc_id]
        assert r.ids == (None if text is None else library.encode(text))
        assert r.text == (None if text is None else text.replace("▁", " "))


@pytest.mark.skipif(not FOLDER, reason="needs TOKENIZER_DIR")
def test_long_texts_without_blanks(spark):
    path = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    r = random.Random(5)
    texts = ["".join(r.choices(letters, k=100_000)) for letters in ("日本語中文的人是不了在有", "etaoinshrdlu", "ab", " ")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = encode_pieces(rows, *read_pieces(spark, path)).collect()
    assert {r.doc_id: r.ids for r in got} == dict(enumerate(map(library.encode, texts)))


@pytest.mark.skipif(not FOLDER, reason="needs TOKENIZER_DIR")
def test_all_documents_are_decoded(spark, docs, corpus, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id: r.text for r in piece_ids(spark, str(tmp_path)).collect()} == dict(corpus)


def test_highest_scored_path(spark):
    table = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -3.2, "aba": -6.5, "bab": -4.0, "abab": -7.5}
    pieces = spark.createDataFrame([(p, k, s) for k, (p, s) in enumerate(table.items())], "piece string, id int, score double")
    words = ["a", "ab", "abab", "babab", "aabbaabab", "acb", "bbbbabababa", "aabbaabab" * 9 + "c"]

    @cache
    def best(word):
        if not word:
            return 0.0, []
        found = [(table[word[:n]] + best(word[n:])[0], [list(table).index(word[:n]), *best(word[n:])[1]])
                 for n in range(1, len(word) + 1) if word[:n] in table]
        return max(found) if found else (-17.5 + best(word[1:])[0], [99, *best(word[1:])[1]])
    model = {"merged": False, "unknown": 99, "bytes": None}
    got = encoded_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces, model).collect()
    score = lambda ids: sum(-17.5 if k == 99 else list(table.values())[k] for k in ids)
    assert {r.word for r in got} == set(words)
    for r in got:
        assert score(r.ids) == pytest.approx(best(r.word)[0])
        assert "".join("c" if k == 99 else list(table)[k] for k in r.ids) == r.word
