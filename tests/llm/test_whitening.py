"""Whitening against plain integer and floating-point arithmetic."""

import math

import numpy as np
import pytest

from postlake.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, row string, x string"


@pytest.mark.parametrize("scale", [1, 50, 1 << 40])
def test_cross_products_are_exact(scale):
    x = np.random.default_rng(1).integers(-scale, scale, (150, 5), endpoint=True)
    want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(5)] for i in range(5)]
    assert whitening.cross_products(x).tolist() == want


def frame(spark, vectors):
    rows = [(i, v, "own", "own") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_whitened_components(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(200, 6)) @ draw.normal(size=(6, 6)) / 10).tolist()
    odd = [None, [], [1.0], [None] * 6, [math.nan] * 6, [0.1] * 5 + [math.inf]]
    rows = whitening.whiten(frame(spark, vectors + vectors[:1] * 50 + [[0.0] * 6] + odd), components=4).collect()
    used = vectors + vectors[:1] * 50 + [[0.0] * 6]
    assert sorted(r.row.vec_id for r in rows) == list(range(len(used)))
    x = np.floor(np.array(used) * 64)
    fit = np.unique(x, axis=0)
    values, vecs = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - fit.mean(axis=0)) @ vecs[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    n, sums = len(fit), fit.sum(axis=0)
    for r in rows:
        assert np.allclose(np.abs(r.whitened), np.abs(white[r.row.vec_id]), atol=1e-9)
        assert int(r.deviation) == int(((n * x[r.row.vec_id] - sums) ** 2).sum()) and r.n == n
        assert np.allclose(r.explained, values[::-1][:4] / values.sum()) and r.identity_error < 1e-9


def test_vectors_without_variance_and_empty_tables(spark):
    assert whitening.whiten(frame(spark, [])).collect() == []
    assert whitening.whiten(frame(spark, [[0.5, 0.5]] * 3)).collect() == []
    # One direction only: one component.
    [a, b] = whitening.whiten(frame(spark, [[0.5, 0.5], [1.0, 1.0]])).collect()
    assert len(a.whitened) == 1 and abs(a.whitened[0] + b.whitened[0]) < 1e-9 and abs(abs(a.whitened[0]) - 1) < 1e-9
