"""Whitened vectors against exact fractions and a plain eigenvalue solver."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tradelake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, entries string, n int"


def entries_of(vector):
    return [math.floor(64 * np.float64(np.float32(x))) + 1_000_000 for x in vector]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    mixed = rng.standard_normal((400, 20)) * np.geomspace(3, 0.05, 20) @ rng.standard_normal((20, 20)) + 5
    rows = [(i, v, "x", i) for i, v in enumerate(mixed.astype(np.float32).tolist())]
    rows += [(900 + i, rows[7][1], None, None) for i in range(50)]
    odd = [None, [], [1.0, None] * 10, [float("nan")] * 20, [float("-inf")] * 20]
    return rows + [(2000 + i, v, "x", 1) for i, v in enumerate(odd)]


def test_whitened_vectors(spark, vectors):
    got = whitening.whiten(spark.createDataFrame(vectors, SCHEMA).repartition(5)).collect()
    kept = {r[0]: entries_of(r[1]) for r in vectors if r[0] < 2000}
    fit = sorted({tuple(x) for x in kept.values()})
    n, sums = len(fit), [sum(c) for c in zip(*fit, strict=True)]
    away = [[Fraction(x) - Fraction(s, n) for x, s in zip(v, sums, strict=True)] for v in fit]
    centred = np.array(away, dtype=float)
    values, columns = np.linalg.eigh(centred.T @ centred / n)
    values, columns = values[::-1], columns[:, ::-1]
    assert len(got) == 16 * len(kept)
    signs = {}
    for row in got:
        x = kept[row.vec_id]
        assert row.n == n and row.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True))
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert 0 <= row.identity_error < 1e-9
        k = row.component - 1
        want = (np.array(x) - np.array(sums) / n) @ columns[:, k] / math.sqrt(values[k])
        if abs(want) > 1e-3:
            assert signs.setdefault(k, np.sign(want * row.whitened)) == np.sign(want * row.whitened)
        assert abs(row.whitened) == pytest.approx(abs(want), abs=1e-7)


def test_few_and_flat_vectors(spark):
    run = lambda rows: whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert run([]) == [] and run([(1, [1.0, 2.0], "", 0)] * 3) == []
    # Two different vectors span one direction; a vector of another length is whitened apart.
    got = run([(1, [1.0, 2.0, 0.0], "", 0), (2, [3.0, 2.0, 0.0], "", 0), (3, [3.0], "", 0)])
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in got) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
    huge = run([(1, [1e30, 0.0], "", 0), (2, [0.0, 1.0], "", 0), (3, [0.0, 5.0], "", 0)])
    # Next to such an entry, the other direction's variance is nil in double precision.
    assert [r.component for r in huge] == [1, 1, 1] and all(math.isfinite(r.whitened) for r in huge)


@pytest.mark.parametrize("values", [
    [1.0] * 9, [5, 5, 5, 2, 2, 2, 0, 0, 0], np.geomspace(1, 1e-13, 9), [1, 1 + 1e-9, 1 - 1e-9, 3, 3, 0, 0, 7, 7], np.arange(9.0),
])
def test_principal_components(values):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.standard_normal((9, 9)))[0]
    matrix = (basis * np.array(values, float)) @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.principal_components(matrix)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * np.max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(9), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * np.max(values))
