"""Windows of a token stream: the tokenizer's own ids, every id once, and no gaps."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from inkwell.llm.queries import token_windows
from inkwell.llm.windows import concatenate_and_cut

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs TOKENIZER_DIR")


@pytest.fixture(scope="module")
def vocabulary():
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("size", [2048, 7])
def test_windows_are_full_and_documents_whole(spark, corpus, vocabulary, size):
    coder = Tokenizer.from_str(vocabulary)
    coder.encode_special_tokens = True
    odd = ["It's 12<|endoftext|>OK_x", "ΣΑΣ İx café \x1c\x85a b", "\x00 a\x07b !!??", "naïve don'T I'LL"]
    rows = corpus + [(-k, text) for k, text in enumerate(odd, 1)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, task int, before int")
    got = concatenate_and_cut(docs.repartition(5), vocabulary, size=size).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
        assert r.length == len(r.ids) > 0 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for i, text in rows:
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = [x for r in own for x in r.ids]
        assert ids == coder.encode(text or "", add_special_tokens=False).ids + [1]
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for k, own in windows.items():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) == size or k == max(windows)
    assert sorted(windows) == list(range(len(windows)))


def test_null_and_repeated_ids_and_an_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    got = concatenate_and_cut(docs, vocabulary, size=4).collect()
    assert sum(r.length for r in got) == 10
    assert {r.doc_id for r in got} == {None, 1, 2}
    assert concatenate_and_cut(docs.limit(0), vocabulary).count() == 0


def test_query_leaves_out_the_ids(spark, corpus, tmp_path):
    spark.createDataFrame(corpus, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = token_windows(spark, str(tmp_path))
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert {r.doc_id for r in got.collect()} == {i for i, _ in corpus}
