"""Whitening against numpy's own covariance."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.llm import whitening


def embeddings(spark, vectors, extra=()):
    rows = [(k, [float(c) for c in v]) for k, v in enumerate(vectors)] + list(extra)
    return spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, n string")


def test_components_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] + [0.0] * 5), (903, [float("-inf")] + [0.0] * 5), (904, [1.0])]
    rows = whitening.whiten(embeddings(spark, vectors, odd), most=4).collect()
    x = np.floor(64 * vectors) + 1_000_000
    apart = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / len(x))
    want = (apart @ directions / np.sqrt(values))[:, ::-1]
    got = np.zeros((300, 4))
    for r in rows:
        got[r.vec_id, r.component - 1] = r.whitened
    assert len(rows) == 1200
    signs = np.sign((got * want[:, :4]).sum(axis=0))
    assert np.allclose(got * signs, want[:, :4], atol=1e-7)
    first = {r.component: r for r in rows if r.vec_id == 0}
    assert [first[k + 1].explained for k in range(4)] == pytest.approx(values[::-1][:4] / values.sum())
    whole = [[int(c) for c in v] for v in x]
    sums = [sum(column) for column in zip(*whole)]
    assert {r.vec_id: r.deviation for r in rows} == {k: sum((300 * c - s) ** 2 for c, s in zip(v, sums)) for k, v in enumerate(whole)}
    assert {r.n for r in rows} == {300} and max(r.identity_error for r in rows) < 1e-9


def test_large_values_stay_exact():
    matrix = np.array([[2**40, -(2**40)], [3, 5]])
    assert whitening.pair_squares(matrix).tolist() == [4 * (2**80 + 9), 64, 4 * (2**80 + 25)]
    model = whitening.Whitening(2, np.zeros(2, np.int64), np.zeros(2, np.int64), np.zeros((2, 0)), np.zeros(0))
    assert model.deviations(matrix) == [None, 4 * 34]


def test_no_rows_without_variance(spark):
    assert whitening.whiten(embeddings(spark, [[1, 2], [1, 2]])).collect() == []
    assert whitening.whiten(embeddings(spark, [[1, 2]]).limit(0)).collect() == []
    flat = whitening.whiten(embeddings(spark, [[1, 2], [1, 3], [1, 3]])).collect()
    assert {r.component for r in flat} == {1} and len(flat) == 3
