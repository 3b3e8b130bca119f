"""Filter interactions against a count that applies every order to every document."""

import re
from collections import Counter
from itertools import permutations

from inkwell.llm.audit import filter_interactions, packed_outcomes, unpacked, with_failed_filters
from inkwell.llm.queries import filter_audit

WORDS = " ".join(f"w{k}" for k in range(60))
# Texts made up for this test, so that all kinds of failures meet.
ROWS = [(1, WORDS, "a"), (2, WORDS, "a"), (2, WORDS, "a"), (3, WORDS, None), (4, "short", "a"), (5, "short", ""),
        (6, None, "b"), (7, "", "b"), (8, "SHOUT # " * 40, "b"), (9, WORDS + " |", "b"), (10, "x y " * 30, "a"),
        (11, "x y " * 30, "b"), (12, WORDS.upper(), "a"), (13, "É" * 60 + " ABC", "a"), (None, WORDS, "a"), (None, "short", "b"),
        (14, "É" * 59 + " ABCD", "a"), (15, "W w " * 30, "a")]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, 1, None), (8, None, 1), (10, 1, 0), (11, 1, 1), (12, 1, 0), (12, 1, 0), (99, 1, 1)]


def failures(rows):
    out = []
    for i, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({name for name, fails in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)}.items() if fails})
    return out


def expected(rows, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    found = Counter()
    failed = failures(rows)
    for order in permutations("ABCDE"):
        for (i, _, part), fails in zip(rows, failed):
            gone = False
            for step, name in enumerate(order, 1):
                key = (part or "", "".join(order), step)
                removed = not gone and name in fails
                found[key, "redundant"] += gone and name in fails
                gone = gone or removed
                found[key, "kept"] += not gone
                found[key, "removed"] += removed
                found[key, "unique_fails"] += fails == {name}
                found[key, "good_lost"] += removed and i in good
                found[key, "toxic_lost"] += removed and i in toxic
                found[part or "", name] += removed
    return found


def test_all_steps_of_all_orders(spark, tmp_path):
    spark.createDataFrame(ROWS, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit(spark, str(tmp_path)).collect()
    counts = expected(ROWS, LABELS)
    assert len(got) == 3 * 600 == len({(r.part, r.filter_order, r.step) for r in got})
    for r in got:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == counts[(r.part, r.filter_order, r.step), name], (r, name)
        assert r.shapley == counts[r.part, r.filter_order[r.step - 1]]


def test_wide_counters_hold_large_counts():
    removed, redundant = packed_outcomes()[0b11111]
    many = (1 << 62) + 12345
    assert (unpacked(removed * many)[:, 0] == many).all() and (unpacked(removed * many)[:, 1:] == 0).all()
    assert (unpacked(redundant * many)[:, 1:] == many).all()


def test_extra_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "p", b"x", 5), (2, "a", "p", b"y", 6)],
                                 "doc_id long, text string, part string, digest binary, mask int")
    judged = with_failed_filters(docs)
    assert sorted((r.doc_id, r.mask) for r in judged.collect()) == [(1, 1), (2, 17)]
    marked = judged.selectExpr("part", "mask", "null as good", "false as toxic")
    assert filter_interactions(marked, "part").count() == 600
    assert filter_interactions(marked.limit(0), "part").count() == 0
