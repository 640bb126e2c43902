"""Whitened vectors against numpy, on small made-up tables."""

import numpy as np
import pytest

from reelstats.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in vectors], SCHEMA)


def test_cross_products_are_exact():
    values = np.random.default_rng(0).integers(0, 1 << 20, (500, 6))
    values[:, 2] = 0
    values[0, 3] = 1 << 45
    exact = values.astype(object)
    assert (cross_products(values) == exact.T @ exact).all()


def test_whitened_rows_equal_numpy(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(400, 5)) @ random.normal(size=(5, 5))
    vectors[:, 4] = 0.5  # no variance here: one component less
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(900, None), (901, []), (902, [None] * 5), (903, [float("nan")] * 5), (904, [float("inf")] * 5), (905, [1.0]), (906, [1e30] * 5)]
    found = whiten(_table(spark, rows + odd)).orderBy("vec_id", "component").toPandas()
    entries = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64)
    n, centred = len(entries), entries - entries.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / n)
    white = (centred @ components[:, :0:-1]) / np.sqrt(values[:0:-1])
    assert list(found.vec_id.unique()) == list(range(n)) and list(found.component[:4]) == [1, 2, 3, 4] and len(found) == 4 * n
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(n, 4)), np.abs(white))
    assert np.allclose(found.explained[:4], values[:0:-1] / values.sum())
    assert list(found.deviation[::4]) == ((n * entries - entries.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert set(found.n) == {n} and found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0])]])
def test_tables_without_variance_give_no_components(spark, vectors):
    assert whiten(_table(spark, vectors)).count() == 0


def test_repeated_rows_and_null_ids_stay(spark):
    found = whiten(_table(spark, [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [1.0, 3.0])]))
    assert sorted((r.vec_id is None, r.n, round(abs(r.whitened), 6)) for r in found.collect()) == [(False, 3, 0.707107)] * 2 + [(True, 3, 1.414214)]
