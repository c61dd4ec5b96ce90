"""Whitened vectors against numpy's own decomposition."""

from __future__ import annotations

import numpy as np
import pytest

from pricelens.llm import whitening


@pytest.mark.parametrize("size, rank", [(1, 1), (7, 7), (30, 30), (30, 11), (4, 0)])
def test_principal_components(size, rank):
    a = np.random.default_rng(size).normal(size=(size, rank)) * np.logspace(0, -3, rank)
    v = a @ a.T
    variances, components = whitening.principal_components(v)
    assert len(variances) == rank
    assert np.allclose(variances, np.linalg.svd(a, compute_uv=False)[:rank] ** 2, rtol=1e-9)
    assert np.allclose(components.T @ components, np.eye(rank), atol=1e-12)
    assert np.allclose(components * variances @ components.T, v, atol=1e-12 * (1 + np.abs(v).max(initial=0)))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40)) / 10
    other = rng.normal(size=(50, 3))
    rows = [(i, v.tolist()) for i, v in enumerate([*x, x[0], *other])]
    odd = [None, [], [None] + [1.0] * 39, [float("nan")] * 40, [float("inf")] + [1.0] * 39, [1e300] * 40]
    rows += [(1000 + i, v) for i, v in enumerate([*odd, [1.0, 2.0]])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, size int").repartition(4)
    got = {r.vec_id: r for r in whitening.whiten(spark, table, most=32).collect()}
    assert set(got) == {*range(len(rows) - 7), 1006}
    assert got[1006].components == [] and got[1006].n == 1 and got[1006].deviation == 0
    for first, given in ((0, np.concatenate([x, x[:1]])), (301, other)):
        fixed = np.floor(64 * given).astype(np.int64) + 1_000_000
        n, k = fixed.shape[0], min(fixed.shape[1], 32)
        found = [got[first + i] for i in range(n)]
        far = fixed * n - fixed.sum(axis=0)
        assert [int(r.deviation) for r in found] == (far**2).sum(axis=1).tolist() and {r.n for r in found} == {n}
        white = np.array([[c.whitened for c in r.components] for r in found])
        assert white.shape == (n, k) and np.allclose(white.T @ white / n, np.eye(k), atol=1e-9)
        e, u = np.linalg.eigh(np.cov((far / n).T, bias=True))
        along = (far / n) @ u[:, ::-1][:, :k] / np.sqrt(e[::-1][:k])
        assert np.allclose(np.abs(white), np.abs(along), atol=1e-6)
        assert np.allclose([c.explained for c in found[0].components], e[::-1][:k] / e.sum())
        assert all(r.identity_error < 1e-9 for r in found)
    assert whitening.whiten(spark, table.limit(0)).count() == 0


def test_deviation_beyond_64_bits():
    w = whitening.Whitening(10**7, np.array([0, 0]), *[np.zeros(0)] * 3)
    assert w.deviation(np.array([[10**6, 1]])) == [10**26 + 10**14]
