"""Packed sequences: ids of the public tokenizer, whole documents, and few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from inkwell.llm.packing import best_two_fit, pack_documents, read_ranks

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not FOLDER, reason="needs TOKENIZER_DIR")
@pytest.mark.parametrize("size", [1024, 40])
def test_documents_come_back_whole(docs, corpus, size):
    coder = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    coder.encode_special_tokens = True
    got = pack_documents(docs, read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"), size=size).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    total = 0
    for i, text in corpus:
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = [x for r in own for x in r.ids]
        assert ids == coder.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert all(r.length == size for r in own[1:])
        total += len(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= size
    assert len(sequences) <= -(-total // size) * 1.02 + 1


def test_plan_uses_every_item_once():
    r = random.Random(3)
    for _ in range(40):
        counts = {n: r.randint(1, 50) for n in r.sample(range(1, 101), r.randint(1, 40))}
        used = defaultdict(int)
        for bins, items in best_two_fit(counts, 100):
            assert sum(items) <= 100 and bins > 0
            for n in items:
                used[n] += bins
        assert used == counts
    assert best_two_fit({}, 100) == []
    # The greedy filling 60 + 30 leaves a gap of 10, which 25 + 15 closes in place of 30.
    assert sorted(best_two_fit({60: 1, 30: 1, 25: 1, 15: 1}, 100)[0][1]) == [15, 25, 60]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, {bytes([k]): k for k in range(256)}).count() == 0
