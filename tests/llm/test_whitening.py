import math

import numpy as np
import pytest

from tessera.llm.whitening import squared_deviation, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash") for i, v in enumerate(vectors)], SCHEMA)


@pytest.mark.parametrize("size, components", [(70, 12), (5, 32)])
def test_components_equal_those_of_the_whole_covariance(spark, size, components):
    rng = np.random.default_rng(size)
    vectors = (rng.standard_normal((300, size)) * np.linspace(3, 1, size)).astype(np.float32)
    rows = [*vectors, vectors[0], None, [], [1.0, None] * size, [math.nan] * size, [math.inf] * size, [1.0] * (size + 1)]
    got = whiten_embeddings(table(spark, rows), components).toPandas()
    x = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(np.float64)).astype(np.int64)
    y = x - x.mean(0)
    values, axes = np.linalg.eigh(y.T @ y / len(y))
    k = min(size, components)
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    want, found = y @ axes / np.sqrt(values), got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert found.shape == (301, k)
    assert np.abs(found * np.sign((found * want).sum(0)) - want).max() < 1e-8
    assert np.allclose(got.explained[:k], values / np.square(y).mean(0).sum(), rtol=1e-9) and got.identity_error.max() < 1e-9
    exact = [sum((301 * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(0))) for row in x]
    assert got.groupby("vec_id").deviation.first().tolist() == exact and set(got.n) == {301}


def test_nothing_to_whiten(spark):
    assert whiten_embeddings(table(spark, [])).collect() == []
    assert whiten_embeddings(table(spark, [None, []])).collect() == []
    assert whiten_embeddings(table(spark, [[1, 2], [1, 2]])).collect() == []


def test_directions_without_variance_are_no_components(spark):
    got = whiten_embeddings(table(spark, [[i, 5, 2 * i] for i in range(9)])).toPandas()
    assert set(got.component) == {1} and len(got) == 9 and abs(got.explained[0] - 1) < 1e-12


def test_deviation_stays_exact_beyond_a_long():
    x = np.array([[10**6 + 5, 3]], np.int64)
    sums = np.array([10**9, 7])
    assert squared_deviation(x, 10**6, sums) == [((10**6 + 5) * 10**6 - 10**9) ** 2 + (3 * 10**6 - 7) ** 2]
