"""Whitening against plain numpy over every row, with repeated and unusable vectors."""

import numpy as np

from leadlens.llm import whitening

ROWS = "vec_id long, embedding array<float>, key string, n long"


def test_equals_numpy_over_all_rows(spark):
    random = np.random.default_rng(5)
    base = (random.normal(size=(40, 12)) * np.linspace(0.2, 2, 12)).astype(np.float32)
    good = np.concatenate([base, np.repeat(base[:1], 30, 0), base[3:5]])
    odd = [None, [None] * 12, [1.0] * 11 + [float("nan")], [float("inf")] * 12, []]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(good)] + [(900 + i, v, None, None) for i, v in enumerate(odd)]
    found = whitening.whiten(spark, spark.createDataFrame(rows, ROWS)).collect()

    x = np.floor(1024 * good.astype(np.float64)).astype(np.int64) + 100_000
    n, total = len(x), x.sum(0)
    y = x - total / n
    e, axes = np.linalg.eigh(y.T @ y / n)
    expected = (y @ axes[:, ::-1][:, :8]) / np.sqrt(e[::-1][:8])
    got = np.full((n, 8), np.nan)
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r.vec_id], total, strict=True))
        assert abs(r.explained - e[::-1][r.component - 1] / e.sum()) < 1e-9 and r.identity_error < 1e-9
    assert len(found) == n * 8
    signs = np.sign((got * expected).sum(0))
    assert np.allclose(got, expected * signs, atol=1e-9)


def test_lengths_apart_single_vectors_and_no_rows(spark):
    rows = [(1, [1.0, 2.0], "", 0), (1, [1.0, 2.0], "", 0), (2, [3.0, 2.0], "", 0), (3, [5.0], "", 0)]
    found = {(r.vec_id, r.component): r for r in whitening.whiten(spark, spark.createDataFrame(rows, ROWS)).collect()}
    assert sorted(found) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 1)]
    assert found[3, 1].whitened is None and found[2, 2].whitened is None and found[3, 1].n == 1
    assert abs(abs(found[2, 1].whitened) - 2**0.5) < 1e-9
    assert whitening.whiten(spark, spark.createDataFrame([], ROWS)).count() == 0
