"""Quality rules against counts worked out one text at a time."""

import base64
import random
import re
from collections import Counter

from inkwell.llm.rules import with_quality_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(runs)
    repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_counts_match(docs, corpus):
    given = dict(corpus)
    for r in with_quality_rules(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(given[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_bands_reject_repetition_and_noise_and_keep_prose(spark):
    r = random.Random(1)
    syllables = ["ka", "to", "ri", "ne", "lo", "mi", "sa", "ve", "du", "po"]
    word = lambda: "".join(r.choice(syllables) for _ in range(r.randint(1, 4)))
    prose = [" ".join(word() for _ in range(n)) for n in (12, 60, 400, 3000, 20000)]
    noise = " ".join(base64.b64encode(r.randbytes(30)).decode() for _ in range(400))
    turning = " ".join(f"the next item {k}" for k in range(3000))
    rows = [(k, t) for k, t in enumerate([*prose, noise, turning, None])]
    got = with_quality_rules(spark.createDataFrame(rows, "id long, text string")).orderBy("id").collect()
    assert [x.kept for x in got] == [True] * 5 + [False] * 3
    assert not got[5].base_failed and not got[6].base_failed


def test_empty_table(spark):
    assert with_quality_rules(spark.createDataFrame([], "text string, kept string")).count() == 0
