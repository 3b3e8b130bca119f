"""The columns that the queries derive from the operators' results, worked out again in Python."""

import hashlib
import re
import zlib

import pytest

from inkwell.llm import queries


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "aa" if i % 2 else "bb", f"src{i % 3}", None) for i, t in corpus]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{place}/documents.parquet")
    return place


def test_kept_words_are_joined_by_single_spaces(spark, corpus, folder):
    got = {r.doc_id: r for r in queries.repeated_passage_report(spark, folder).collect()}
    for i, text in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert got[i].n_words == len(words)
        if not got[i].n_removed:
            assert got[i].kept_sha256 == hashlib.sha256(" ".join(words).encode()).hexdigest()
    assert sum(r.n_removed > 0 for r in got.values()) > 5


def test_checksums_of_sharded_texts(spark, corpus, folder):
    got = {r.doc_id: r for r in queries.equal_shards(spark, folder).collect()}
    for i, text in corpus:
        assert (got[i].text_crc32, got[i].law, got[i].grown_shard) == (zlib.crc32((text or "").encode()), "bytes", None)


def test_fingerprints_are_sixteen_digits(spark, corpus, folder):
    got = queries.text_duplicates(spark, folder).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in got)
    assert {r.fingerprint for r in got if not (dict(corpus)[r.doc_id] or "").encode().split()} == {"0" * 16}


def test_a_quarter_of_the_documents_is_held_out(spark, corpus, folder):
    got = queries.predicted_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in got} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, _ in corpus}
    assert {r.lang_pred for r in got} <= {"aa", "bb", "und"}
