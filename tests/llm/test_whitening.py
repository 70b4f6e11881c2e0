"""Whitening against the eigenvectors of the full covariance matrix."""

import numpy as np
import pytest

from pitchcast.llm import whitening


@pytest.mark.parametrize("size,close", [(64, False), (64, True), (5, False), (3, True)])
def test_eigenpairs_to_double_precision(size, close):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.normal(size=(size, size)))
    values = np.linspace(1, 0.9, size) if close else 2.0 ** -np.arange(size)
    matrix = turn * values @ turn.T
    passes = []

    def multiply(columns):
        passes.append(columns.shape[1])
        return matrix @ columns

    found, vectors = whitening.largest_eigenpairs(multiply, size, 4)
    count = min(size, 4)
    assert np.allclose(found, values[:count], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-13
    assert np.abs(np.abs((vectors * turn[:, :count]).sum(axis=0)) - 1).max() < 1e-12
    assert len(passes) < 200


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(700, 12)) * np.linspace(1, 0.2, 12) + 0.5).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(5000, vectors[0].tolist(), "x")] * 300
    odd = [(9000, None, "x"), (9001, [], "x"), (9002, [float("nan")] * 12, "x"),
           (9003, [None] * 12, "x"), (9004, [1.0], "x"), (None, vectors[1].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id string")
    used = whitening.whole_vectors(table.repartition(4), "vec_id", "embedding")
    found = whitening.whiten(used, whitening.fit(spark, used)).toPandas()
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * (700 + 300 + 1) and (found["n"] == n).all()
    own = found[found["id"] < 700].sort_values(["id", "component"])
    got = own["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    assert own["deviation"].tolist() == np.repeat(((n * x - sums) ** 2).sum(axis=1), 4).tolist()
    assert np.allclose(own["explained"][:4], values[::-1][:4] / values.sum(), rtol=1e-12)
    assert found["identity_error"].max() < 1e-9


def test_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    for rows in (table, table.limit(0)):
        used = whitening.whole_vectors(rows, "vec_id", "v")
        assert whitening.whiten(used, whitening.fit(spark, used)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], table.schema)
    used = whitening.whole_vectors(line, "vec_id", "v")
    assert whitening.whiten(used, whitening.fit(spark, used)).count() == 9
