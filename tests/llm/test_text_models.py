"""Quality and language models on held-out rows, and their treatment of odd ones. All texts are made up."""

import random

import pytest

from inkwell.llm.language import fit_language_model, with_language
from inkwell.llm.quality import _weight_in_hosts, fit_text_classifier, with_site_quality

SYLLABLES = {"aa": ["ka", "to", "ri", "ne", "lo"], "bb": ["sch", "ung", "ver", "eit", "ö"], "cc": ["eau", "è", "qu", "tion", "les"]}


@pytest.fixture(scope="module")
def texts(spark):
    r = random.Random(2)
    rows = []
    for k in range(600):
        lang = r.choice(list(SYLLABLES))
        bad = k % 3 == 0
        words = ["".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 4))) for _ in range(r.randint(15, 80))]
        text = " ".join(w + r.choice(["###", "$$$"]) for w in words) if bad else " ".join(words) + "."
        rows.append((k, text, lang, f"site{k % 7}", int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")


def test_languages_of_unseen_texts(texts):
    model = fit_language_model(texts.filter("doc_id % 4 != 2"))
    got = with_language(texts.filter("doc_id % 4 = 2"), model).collect()
    assert sum(r.lang == r.lang_pred and r.lang_accepted for r in got) >= 0.98 * len(got)
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_without_a_language(spark, texts):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12² ½ ① Ⅷ %", "x")], "doc_id long, text string, score string")
    for model in (fit_language_model(texts), fit_language_model(rows.selectExpr("doc_id", "text", "string(null) as lang"))):
        assert [(r.lang_pred, r.score, r.lang_accepted) for r in with_language(rows, model).collect()] == [("und", 0.0, False)] * 3


def test_quality_of_unseen_texts(texts):
    classifier = fit_text_classifier(texts, texts.filter("doc_id % 2 = 0").select("doc_id", "quality"))
    got = with_site_quality(texts, classifier).collect()
    assert len(got) == 600
    assert all(r.quality_kept == bool(r.quality) for r in got)


def given():
    """A classifier that takes a text for its own probability."""
    class Given:
        def probability(self, texts):
            import numpy as np
            return np.array([float(t) if t and t.strip() else 0.5 for t in texts])
    return Given()


def test_small_sites_lean_on_larger_ones(spark):
    rows = [(f"{p}", host, "p") for host, p, n in (("good", 0.95, 400), ("bad", 0.05, 400), ("new", 0.05, 2)) for _ in range(n)]
    rows += [("0.5", h, "p") for h in ("good", "bad", "new")] + [(None, "bad", None), (" ", None, None), ("0.6", None, None)]
    got = with_site_quality(spark.createDataFrame(rows, "text string, source string, lang string"), given()).collect()
    site = {r.source: r for r in got if r.text == "0.5"}
    assert site["bad"].site_quality < 0.1 < site["new"].site_quality < site["good"].site_quality
    assert site["good"].quality_kept and not site["bad"].quality_kept
    assert [(r.quality_score, r.quality_kept) for r in got if not (r.text or "").strip()] == [(0.0, False)] * 2
    assert len(got) == len(rows)


def test_paths_lean_on_their_host_where_its_paths_agree(spark):
    """How much hosts differ tells nothing about the paths in one of them."""
    def places(*rates):
        return spark.createDataFrame([(host, f"p{k}", 50, 50 * rate) for host, own in enumerate(rates) for k, rate in enumerate(own)],
                                     "host int, path string, n long, good double")
    assert _weight_in_hosts(places([0.9] * 20, [0.1] * 20)) == 1e6
    assert _weight_in_hosts(places([0.9, 0.1] * 10, [0.1, 0.9] * 10)) < 3
    assert _weight_in_hosts(places([0.9], [0.1])) == 1.0


def test_columns_with_names_of_counts_stay(spark):
    rows = spark.createDataFrame([("0.9", "h", "p", 1, 2, 3)] * 3, "text string, source string, lang string, n int, good int, host_n int")
    got = with_site_quality(rows, given()).collect()
    assert [(r.n, r.good, r.host_n, r.quality_kept) for r in got] == [(1, 2, 3, True)] * 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, evidence string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert with_site_quality(none, fit_text_classifier(none, labels)).count() == 0
    assert with_language(none, fit_language_model(none)).count() == 0
