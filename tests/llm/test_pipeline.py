"""The stages from raw documents to packed sequences, on the odd tables."""

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_stages_keep_columns_and_shrink(spark, data_dir):
    folder = str(data_dir / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] == sizes[4] > sizes[0] / 2
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == sizes[4]
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").count() == 0


def test_one_of_each_keeps_null_ids_and_one_of_repeated_rows(spark):
    text = {name: " ".join(f"{name}{k}" for k in range(40)) for name in "abcd"}
    rows = [(None, text["a"]), (None, text["a"]), (None, None), (4, text["a"]), (4, text["a"]), (6, text["a"].upper()),
            (3, text["b"]), (5, text["b"]), (5, text["c"]), (5, text["d"]), (7, text["d"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    want = [*rows[:4], (3, text["b"]), (5, text["c"]), (5, text["d"])]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_texts_stay_where_no_language_is_given(spark):
    rows = [(1, "plain words", None), (2, "日本語", None), (3, "12 + 30 = 42", None), (4, "", None), (5, None, None), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.known_languages(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(r.text for r in got.collect()) == ["plain words", "é", "日本語"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_a_corpus_without_rows(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
