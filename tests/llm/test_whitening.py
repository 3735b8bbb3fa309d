"""Whitened vectors against a dense eigenvalue solver and exact integer sums."""

import math
import random

import numpy as np
import pytest

from memberflow.llm import whitening


def symmetric(values: list[float], seed: int = 1) -> np.ndarray:
    axes = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    full = axes @ np.diag(values) @ axes.T
    return (full + full.T) / 2


@pytest.mark.parametrize("values", [
    np.linspace(1, 2, 40), [1e6, 5, 5, 5, 5, 1, 1, 1, 1, 1, 1e-9], [3.0] * 12, [7, 2, 0, 0, 0, 0, 0, 0, 0, 0],
    1 + np.arange(64) * 1e-3, [2.0], [5, 4, 3]])
def test_largest_eigenpairs(values):
    matrix, k = symmetric(list(values)), min(8, len(values))
    found, axes = whitening.largest_eigenpairs(matrix, k)
    norm = max(values)
    assert np.allclose(found, np.sort(values)[::-1][:k], rtol=0, atol=1e-13 * norm * len(values))
    assert np.abs(axes.T @ axes - np.eye(k)).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() < 1e-13 * norm * len(values)


def test_counts_above_a_shift():
    matrix = symmetric([-2, -1, 0.5, 1, 4, 4])
    assert [whitening.count_above(matrix, s) for s in (-3, -1.5, 0, 2, 5)] == [6, 5, 4, 2, 0]
    assert whitening.count_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_whitened_rows(spark):
    draw = random.Random(4)
    vectors = {i: [draw.gauss(0, 3 / (j + 1)) for j in range(12)] for i in range(300)}
    bad = [(900, None), (901, []), (902, [None] * 12), (903, [math.nan] * 12), (904, [math.inf] * 12)]
    rows = [*vectors.items(), *bad, (7, vectors[7]), (None, vectors[8])]
    df = spark.createDataFrame([(k, v, 1.0) for k, v in rows], "vec_id bigint, embedding array<float>, whitened double").repartition(5)
    got = whitening.whiten(df).collect()

    kept = [(k, np.floor(1024 * np.float32(v).astype(float)).astype(int) + 100000) for k, v in rows if k not in range(900, 905)]
    x = np.array([v for _, v in kept])
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    assert len(got) == n * 8 and {r.n for r in got} == {n}
    assert {r.identity_error for r in got} != {None} and max(r.identity_error for r in got) < 1e-9
    for component in range(1, 9):
        axis, value = axes[:, -component], values[-component]
        mine = sorted((r for r in got if r.component == component), key=lambda r: (r.vec_id is None, r.vec_id))
        want = sorted(((k is None, k, int(((n * v - sums) ** 2).sum()), (v - sums / n) @ axis / value**.5) for k, v in kept), key=lambda r: r[:2])
        assert [int(r.deviation) for r in mine] == [w[2] for w in want]
        ours, theirs = np.array([r.whitened for r in mine]), np.array([w[3] for w in want])
        assert min(np.abs(ours - theirs).max(), np.abs(ours + theirs).max()) < 1e-8
        assert abs(mine[0].explained / (value / values.sum()) - 1) < 1e-9


def test_rows_without_variance_or_of_other_lengths(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1e13])], "vec_id bigint, embedding array<double>")
    rows = sorted((r.vec_id, r.component, r.n, int(r.deviation), r.whitened) for r in whitening.whiten(df).collect())
    assert rows == [(1, 1, 2, 0, None), (1, 2, 2, 0, None), (2, 1, 2, 0, None), (2, 2, 2, 0, None), (3, 1, 1, 0, None)]
    assert whitening.whiten(df.limit(0)).count() == 0
    far = spark.createDataFrame([(1, [1e12]), (2, [-1e12])], "vec_id bigint, embedding array<double>")
    assert {int(r.deviation) for r in whitening.whiten(far).collect()} == {(2 * 1024 * 10**12) ** 2}
