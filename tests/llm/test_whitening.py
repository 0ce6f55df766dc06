"""Whitened embeddings against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np
import pytest

from furrow.llm.whitening import count_above, leading_components, whitened

SCHEMA = "vec_id long, embedding array<float>, n string"


def test_counts_equal_the_signs_of_eigenvalues():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 40):
        a = rng.standard_normal((size, size))
        a = a + a.T - np.diag(a.diagonal()) * (size % 2)
        for shift in (-3, 0, 0.5, 4):
            assert count_above(a, shift) == (np.linalg.eigvalsh(a) > shift).sum()
    assert count_above(np.zeros((3, 3)), 0) == 0


@pytest.mark.parametrize("spectrum", [[9, 4, 3.999999, 1, 0.1, 0], [5, 5, 5, 2, 1], [1e9, 1e-3, 1e-4], [7], [0, 0], [2, 1, 0]])
def test_components_of_known_spectra(spectrum):
    turned = np.linalg.qr(np.random.default_rng(2).standard_normal((len(spectrum),) * 2))[0]
    matrix = turned * np.array(spectrum) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found = leading_components(matrix, 4)
    assert np.allclose([value for value, _ in found], [v for v in spectrum if v][:4], rtol=1e-9)
    vectors = np.array([vector for _, vector in found]).reshape(len(found), len(spectrum))
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    for value, vector in found:
        assert np.linalg.norm(matrix @ vector - value * vector) <= 1e-13 * max(spectrum)


def test_whitened_rows_equal_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.1]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    # A third of all rows share one vector; others are unusable.
    rows += [(1000 + i, x[0].tolist(), "x") for i in range(150)]
    bad = [None, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6]
    found = whitened(spark.createDataFrame(rows + [(2000 + i, v, None) for i, v in enumerate(bad)], SCHEMA)).toPandas()
    steps = np.floor(x.astype(np.float64) * 256)
    fit = np.unique(steps, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(found) == 4 * len(rows) and (found["n"] == n).all() and found["identity_error"].max() < 1e-9
    for component in range(1, 5):
        part = found[(found["component"] == component) & (found["vec_id"] < 300)].sort_values("vec_id")
        want = (steps - mean) @ vectors[:, -component] / values[-component] ** 0.5
        assert np.allclose(part["whitened"] * np.sign(part["whitened"].iloc[0] * want[0]), want, atol=1e-9)
        assert np.allclose(part["explained"], values[-component] / values.sum())
        assert part["deviation"].tolist() == ((n * steps - fit.sum(axis=0)) ** 2).sum(axis=1).astype(int).tolist()


def test_vectors_without_variance(spark):
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([(1, [1.0, 2.0], "x")] * 3, SCHEMA)).count() == 0
    line = whitened(spark.createDataFrame([(i, [float(i), 2.0], "x") for i in range(5)], SCHEMA)).collect()
    assert len(line) == 5 and all(r.component == 1 and abs(r.explained - 1) < 1e-12 for r in line)
    with pytest.raises(ValueError):
        whitened(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0], "x")], SCHEMA))
