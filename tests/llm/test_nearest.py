"""Nearest neighbours, against all inner products."""

import numpy as np
import pytest

from reelstats.llm import nearest
from reelstats.llm.nearest import nearest_neighbours


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "'x' AS vector", "2 AS block", "3 AS part")


def exact(rows, queries, neighbours):
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows], "f4").astype("f8")
    result = {}
    for q in queries:
        score = (data * data[ids == q][0]).sum(axis=1)
        result[q] = [(int(ids[i]), float(score[i])) for i in np.lexsort((ids, -score)) if ids[i] != q][:neighbours]
    return result


def found(result):
    rows = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r["rank"])):
        rows.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(rows[r.query_id])
    return rows


@pytest.mark.parametrize("unit", [True, False])
def test_recall_over_several_blocks(spark, monkeypatch, unit):
    monkeypatch.setattr(nearest, "BLOCK", 700)
    monkeypatch.setattr(nearest, "QUERIES", 40)
    rng = np.random.default_rng(1)
    data = rng.normal(size=(60, 48))[rng.integers(0, 60, 3000)] + 0.7 * rng.normal(size=(3000, 48))
    data = data / np.linalg.norm(data, axis=1, keepdims=True) if unit else data * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    frame = vectors(spark, rows)
    got = found(nearest_neighbours(frame, frame.where("vec_id % 30 = 0"), neighbours=10))
    want = exact(rows, range(0, 3000, 30), 10)
    scores = dict(enumerate(data.astype("f4").astype("f8")))
    assert all(s == pytest.approx(scores[q] @ scores[i], abs=1e-9) for q, near in got.items() for i, s in near)
    shared = [len({i for i, _ in got.get(q, [])} & {i for i, _ in near}) / 10 for q, near in want.items()]
    assert np.mean(shared) >= 0.9


def test_queries_far_from_all_others(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 400)
    rng = np.random.default_rng(2)
    data = np.repeat(rng.normal(size=(30, 32)), 40, axis=0) + 0.01 * rng.normal(size=(1200, 32))
    data[:5] = -data[40::240] * 0.9 + 0.1 * rng.normal(size=(5, 32))
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    frame = vectors(spark, rows)
    got, want = found(nearest_neighbours(frame, frame.where("vec_id % 100 = 0 or vec_id < 5"))), exact(rows, [*range(5), *range(100, 1200, 100)], 20)
    assert {q: len(near) for q, near in got.items()} == dict.fromkeys(want, 20)
    assert all([i for i, _ in got[q]] == [i for i, _ in want[q]] for q in range(5))


@pytest.mark.parametrize("count", [15, 20, 21])
def test_all_candidates_if_there_are_few(spark, count):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(3).normal(size=(count, 16)))]
    frame = vectors(spark, rows)
    got, want = found(nearest_neighbours(frame, frame)), exact(rows, range(count), 20)
    assert {q: [i for i, _ in near] for q, near in got.items()} == {q: [i for i, _ in near] for q, near in want.items()}


def test_ties_and_few_candidates(spark):
    rows = [(i, [1.0, 0.0, 1.0]) for i in range(8, 0, -1)]
    frame = vectors(spark, rows)
    assert found(nearest_neighbours(frame, frame.where("vec_id = 3"), neighbours=4)) == {3: [(1, 2.0), (2, 2.0), (4, 2.0), (5, 2.0)]}
    assert len(found(nearest_neighbours(frame, frame.where("vec_id = 3")))[3]) == 7


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(10, None), (11, [0.0, 0.0]), (12, [nan, 1.0]), (13, [inf, 1.0]), (14, [None, 1.0]), (15, []), (16, [1.0, 1.0, 1.0]), (None, [1.0, 1.0])]
    frame = vectors(spark, [(1, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 0.9]), *odd])
    got = found(nearest_neighbours(frame, frame))
    assert {q: [i for i, _ in near] for q, near in got.items()} == {1: [2, 3], 2: [1, 3], 3: [1, 2]}


def test_no_rows(spark):
    frame = vectors(spark, [])
    assert nearest_neighbours(frame, frame).count() == 0
    some = vectors(spark, [(1, [1.0, 2.0])])
    assert nearest_neighbours(some, frame).count() == 0
    assert nearest_neighbours(some, some).count() == 0


def test_repeated_ids_are_no_neighbours_of_their_own(spark):
    rows = spark.createDataFrame([(i % 5, [float(i % 7 - 3), 1.0, float(i)]) for i in range(15)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id = 1").limit(1), neighbours=20).collect()
    assert len(found) == 12 and all(r.vec_id != r.query_id for r in found)
