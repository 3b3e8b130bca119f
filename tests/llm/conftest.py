"""A small corpus for the tests of text operators. All of its words are made up."""

import random

import pytest


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Ids and texts: prose, exact and near copies, shared passages, nulls, blanks, repeated lines,
    one long text and characters outside ASCII."""
    r = random.Random(7)
    vocabulary = ["".join(r.choice(["ba", "ne", "to", "ri", "sü", "ka", "é"]) for _ in range(r.randint(1, 4)))
                  for _ in range(400)]
    prose = lambda n: [r.choice(vocabulary) for _ in range(n)]
    texts: list[str | None] = [" ".join(prose(r.choice([3, 30, 90, 200]))) for _ in range(60)]
    for k in range(12):
        words = texts[k * 3].split(" ")
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [texts[5]] * 9 + [texts[7].upper(), texts[8].replace(" ", "\n\t ")]
    passage, other = prose(70), prose(64)
    for k in range(10):
        texts.append(" ".join(prose(20) + passage[k % 4:] + prose(15) + other[:64 - k] + prose(5)))
    texts += [None, None, "", " \t\n", "one", " ", "a b c", "x " * 60, "the same line\n" * 30]
    texts.append(" ".join(prose(6000) + passage + prose(3000)))
    ids = list(range(10, 10 + 3 * len(texts), 3))
    r.shuffle(ids)
    return list(zip(ids, texts))


@pytest.fixture(scope="session")
def docs(spark, corpus):
    """The corpus with extra columns, some of them named like results."""
    rows = [(i, t, "src", i, "x") for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, part string").repartition(5)


@pytest.fixture(scope="session")
def groups_of():
    """Smallest member that links reach, for each member."""
    def find(members, linked):
        root = {m: m for m in members}

        def top(m):
            while root[m] != m:
                m = root[m]
            return m
        for a in members:
            for b in members:
                if a < b and linked(a, b):
                    x, y = top(a), top(b)
                    root[max(x, y)] = min(x, y)
        return {m: top(m) for m in members}
    return find
