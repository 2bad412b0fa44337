"""Whitened embeddings against exact arithmetic on small invented vectors."""

from fractions import Fraction

import numpy as np

from martwright.llm import whitening


def test_clustered_eigenvalues_are_told_apart():
    rng = np.random.default_rng(3)
    turn = np.eye(12, dtype=np.longdouble)
    for _ in range(12):
        v = rng.normal(size=12).astype(np.longdouble)
        turn -= 2 * np.outer(turn @ v, v) / (v @ v)
    values = np.array([9, 5, 5 + 1e-9, 5 - 1e-9, 3, 2, 1, 1 + 1e-12, 1e-3, 1e-3, 1e-6, 0], np.longdouble)
    a = (turn * values) @ turn.T
    found, axes = whitening.eigenvectors((a + a.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-17
    assert np.abs(axes.T @ axes - np.eye(12)).max() < 1e-17
    order = np.argsort(-values, kind="stable")
    assert np.abs(a @ axes - axes * found).max() < 1e-17
    for k in (0, 1, 2, 3, 4, 5, 10, 11):
        assert 1 - abs(axes[:, k] @ turn[:, order[k]]) < 1e-15, k


def test_rows_are_whitened_exactly(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(200, 5)) * [3, 2, 1, 1, 0.1]).astype(np.float32).tolist()
    rows = [(k, v, "x", 1) for k, v in enumerate(vectors)]
    rows += [(500, vectors[0], "copy", 1), (501, None, "null", 1), (502, [1.0, None, 1.0, 1.0, 1.0], "hole", 1),
             (503, [float("nan")] * 5, "nan", 1), (504, [float("inf")] * 5, "inf", 1), (505, [1.0], "short", 1), (506, [], "empty", 1)]
    df = spark.createDataFrame(rows, "id long, v array<float>, key string, x int").repartition(3)
    found = {}
    for r in whitening.whiten(df, "id", "v").collect():
        found.setdefault(r.id, {})[r.component] = r
    assert set(found) == {*range(200), 500} and all(set(c) == set(range(1, 6)) for c in found.values())

    grid = {tuple(int(np.floor(64.0 * c)) + 1_000_000 for c in v) for v in vectors}
    n, sums = len(grid), [sum(c) for c in zip(*grid, strict=True)]
    mean = [Fraction(s, n) for s in sums]
    spread = np.array([[float(sum((g[i] - mean[i]) * (g[j] - mean[j]) for g in grid) / n) for j in range(5)] for i in range(5)])
    values, axes = np.linalg.eigh(spread)
    for k in (0, 7, 500):
        own = [int(np.floor(64.0 * c)) + 1_000_000 for c in vectors[k % 500]]
        first = found[k][1]
        assert first.n == n and first.deviation == sum((n * x - s) ** 2 for x, s in zip(own, sums, strict=True))
        for c, r in found[k].items():
            plain = np.array([float(x - m) for x, m in zip(own, mean, strict=True)]) @ axes[:, -c] / values[-c] ** 0.5
            assert abs(abs(r.whitened) - abs(plain)) < 1e-9 and abs(r.explained - values[-c] / values.sum()) < 1e-12
            assert r.identity_error < 1e-10
    assert found[0][1].whitened == found[500][1].whitened


def test_vectors_too_large_for_floating_point_sums_stay_exact():
    rows = np.array([[2**40, 3], [2**40 + 1, -5]])
    assert whitening.exact_products(rows)[0, 0] == 2**80 + (2**40 + 1) ** 2


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").collect() == []
