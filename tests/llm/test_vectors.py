"""Links between vectors against the cosine of every pair."""

import numpy as np
import pytest

from inkwell.llm import vectors
from inkwell.llm.neighbours import dealt_in_parts
from inkwell.llm.vectors import near_vectors


@pytest.mark.parametrize("most", [2048, 5])
def test_matches_every_pair(spark, groups_of, monkeypatch, most):
    monkeypatch.setattr(vectors, "dealt_in_parts", lambda df, key, row, n: dealt_in_parts(df, key, row, most))
    r = np.random.default_rng(5)
    base = r.standard_normal((150, 32))
    near = np.repeat(base[:12], 10, 0) + r.standard_normal((120, 32)) * 0.12
    good = np.concatenate([base, near, base[:3], base[:2] * 7]).astype(np.float32)
    odd = [None, [0.0] * 32, [1.0] * 31 + [None], [1.0] * 31 + [float("nan")], [float("inf")] * 32, [1.0, 2.0], []]
    rows = [(3 * k + 1, v.tolist()) for k, v in enumerate(good)] + [(5000 + k, v) for k, v in enumerate(odd)]
    got = {x.vec_id: x for x in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = good.astype(float) / np.linalg.norm(good.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = groups_of(list(range(len(good))), lambda a, b: linked[a, b])
    for k in range(len(good)):
        x = got[3 * k + 1]
        assert (x.n_links, x.component_id, x.kept) == (linked[k].sum(), 3 * root[k] + 1, root[k] == k)
    assert all((got[5000 + k].n_links, got[5000 + k].component_id, got[5000 + k].kept) == (0, 5000 + k, True)
               for k in range(len(odd)))
    assert linked.sum() > 500


def test_vectors_of_several_lengths_and_null_ids(spark):
    rows = [(5, [1.0, 2.0]), (3, [2.0, 4.0]), (4, [1.0, 2.0, 0.0]), (8, [1.0, 2.0, 0.0]), (9, [1.0, 2.0, 0.01]), (None, [1.0, 2.0]),
            (11, [5.0]), (12, [-5.0]), (2, [3.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {tuple(r) for r in got} == {(5, 1, 3, False), (3, 1, 3, True), (4, 2, 4, True), (8, 2, 4, False), (9, 2, 4, False),
                                       (None, 0, None, True), (11, 1, 2, False), (12, 0, 12, True), (2, 1, 2, True)}


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
