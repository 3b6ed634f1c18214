import math

import numpy as np
import pytest

from hindcast.llm import whitening


@pytest.mark.parametrize("d", [1, 2, 3, 17, 64])
def test_eigenpairs_equal_those_of_numpy(d):
    rng = np.random.default_rng(d)
    a = rng.standard_normal((3 * d, d)) * np.logspace(0, -3, d)
    a = a.T @ a
    diagonal, off, q = whitening.tridiagonal(a)
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    assert np.allclose(q @ t @ q.T, a, atol=1e-12 * np.abs(a).max()) and np.allclose(q.T @ q, np.eye(d))
    k = min(d, 16)
    values = whitening.leading_values(diagonal, off, k)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:k], atol=1e-13 * np.abs(a).max() * d)
    v = q @ whitening.leading_vectors(diagonal, off, values)
    assert np.allclose(a @ v, v * values, atol=1e-11 * np.abs(a).max()) and np.allclose(v.T @ v, np.eye(k))


def test_equal_eigenvalues_give_orthogonal_vectors():
    rng = np.random.default_rng(5)
    basis, _ = np.linalg.qr(rng.standard_normal((30, 30)))
    a = basis @ np.diag([9.0] * 6 + [4.0] * 6 + [1.0] * 18) @ basis.T
    for matrix in (a, np.eye(8), np.diag([3.0, 3.0, 1.0, 0.0])):
        diagonal, off, q = whitening.tridiagonal(matrix)
        values = whitening.leading_values(diagonal, off, 4)
        v = q @ whitening.leading_vectors(diagonal, off, values)
        assert np.allclose(v.T @ v, np.eye(4)) and np.allclose(matrix @ v, v * values, atol=1e-12)


def test_rows_are_whitened_by_their_distinct_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((200, 20)) @ rng.standard_normal((20, 20)) / 4
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(base)]
    rows += [(500 + i, rows[3][1]) for i in range(150)] + [rows[4]]
    odd = [(1000, None), (1001, [None] * 20), (1002, [math.nan] * 20), (1003, [math.inf] * 20), (1004, []), (1005, [1.0]), (None, rows[7][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, component int")
    found = whitening.whiten(table).collect()
    kept = [*rows, odd[-1]]
    assert len(found) == 16 * len(kept)
    x = {i: [math.floor(64 * c) for c in v] for i, v in kept}
    distinct = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    for r in found:
        assert r.n == n and r.deviation == sum(int(n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums.tolist()))
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
    white = np.zeros((n, 16))
    place = {v: k for k, v in enumerate(map(tuple, distinct.tolist()))}
    for r in found:
        white[place[tuple(x[r.vec_id])], r.component - 1] = r.whitened
    assert np.allclose(white.T @ white / n, np.eye(16), atol=1e-9) and np.allclose(white.mean(axis=0), 0)


def test_tables_without_spread_give_nothing(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    two = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, abs(r.whitened), r.explained) for r in two) == [(1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]


def test_deviations_beyond_64_bits_are_exact(spark):
    rows = [(i, [float(i * 2**30), 0.0]) for i in range(40)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=1).collect()
    assert {r.vec_id: int(r.deviation) for r in found} == {i: (40 * 64 * i * 2**30 - 780 * 64 * 2**30) ** 2 for i in range(40)}
