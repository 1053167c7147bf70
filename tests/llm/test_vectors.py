"""Whitening and clustering of embeddings against plain numpy."""

import hashlib

import numpy as np
import pytest

from tallyflow.llm import clusters
from tallyflow.llm.whitening import cross_products, fit_whitening, whiten


@pytest.mark.parametrize("rows,bits", [(1, 1), (64, 3), (130, 11), (65, 30)])
def test_bit_planes_give_exact_products(rows, bits):
    values = np.random.default_rng(rows).integers(0, 1 << bits, (rows, 5))
    values[0] = (1 << bits) - 1
    exact = values.astype(object)
    assert (cross_products(values, bits) == np.triu(exact.T @ exact)).all()


def test_whitened_vectors_are_uncorrelated_and_odd_ones_go(spark):
    rng = np.random.default_rng(1)
    good = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    good[:, 5] = 0.25  # a direction without variance
    rows = [(i, v) for i, v in enumerate(good.tolist())] + [(0, good[0].tolist())]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "'x' as whitened", "'y' as n").repartition(5)
    fit = fit_whitening(vectors, components=6, scale=4096)
    out = whiten(vectors, fit).collect()
    assert fit.rows == len(out) == len(rows) and out[0].n == "y"
    ids, x = [r.vec_id for r in out], np.floor(np.array([r.embedding for r in out]) * 4096).astype(int).astype(object)
    assert [int(r.deviation) for r in out] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    new = np.array([r.whitened for r in out])
    assert np.abs(np.cov(new.T, bias=True) - np.diag([1] * 5 + [0])).max() < 1e-9 and fit.identity_error < 1e-9
    assert abs(sum(fit.explained) - 1) < 1e-9 and sorted(fit.explained, reverse=True) == fit.explained
    assert len({tuple(r.whitened) for r in out if r.vec_id == 0}) == 1 and ids.count(0) == 2


def test_whitening_of_widely_spread_few_or_no_vectors(spark):
    wide = spark.createDataFrame([([0.0, 1.0],), ([3e6, -2.0],), ([1.5, 1e6],)], "embedding array<double>")
    out = whiten(wide, fit_whitening(wide)).collect()
    x = np.floor(np.array([r.embedding for r in out]) * 1024).astype(int).astype(object)
    assert [int(r.deviation) for r in out] == ((3 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    one = wide.limit(1)
    only = whiten(one, fit_whitening(one)).first()
    assert list(only.whitened) == [0, 0] and only.deviation == 0 and fit_whitening(one).explained == [None, None]
    none = wide.limit(0)
    assert fit_whitening(none) is None and whiten(none, None).count() == 0


def plain_kmeans(keys, x, k, rounds):
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"1:{keys[i]}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:k]].copy()
    for left in range(rounds, -1, -1):
        apart = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        for j in range(len(centroids)) if left else ():
            if (nearest == j).any():
                centroids[j] = x[nearest == j].sum(axis=0) // (nearest == j).sum()
    return nearest, apart.min(axis=1), centroids


@pytest.mark.parametrize("n,k,spread", [(500, 7, 30), (300, 5, 2), (3, 16, 9), (40, 1, 5)])
def test_clusters_equal_plain_kmeans(spark, n, k, spread):
    rng = np.random.default_rng(n)
    x = rng.integers(-spread, spread, (n, 4)) + rng.integers(0, 3, (n, 1)) * 3 * spread
    keys = list(range(n - 1)) + [0]
    vectors = spark.createDataFrame([(i, v) for i, v in zip(keys, x.tolist())] + [(n + 5, None)], "vec_id long, vector array<long>").selectExpr("*", "'x' as cluster", "1 as key").repartition(3)
    out, centroids = clusters.cluster_vectors(vectors, k=k, rounds=6)
    nearest, apart, plain = plain_kmeans(keys, x, k, 6)
    assert sorted(map(tuple, out.collect())) == sorted(zip(keys, nearest.tolist(), apart.tolist()))
    assert (centroids == plain).all()


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(5)
    middles = rng.integers(-1000, 1000, (8, 6))
    x = middles[rng.integers(0, 8, 4000)] + rng.integers(-20, 20, (4000, 6))
    history, state, compared = [middles + 15], [np.full(4000, -1), np.zeros(4000, int), np.zeros(4000, int), np.zeros(4000, int)], []
    for _ in range(5):
        state, scan = clusters.reassigned(x, state, history, exact=False)
        assert (state[0] == clusters.squared_distances(x, history[-1]).argmin(axis=1)).all()
        compared.append(int(scan.sum()))
        history.append(np.array([x[state[0] == j].sum(axis=0) // (state[0] == j).sum() for j in range(8)]))
    assert compared[0] == 4000 and max(compared[1:]) < 400


def test_clusters_of_no_vectors(spark):
    out, centroids = clusters.cluster_vectors(spark.createDataFrame([], "vec_id long, vector array<int>"))
    assert out.count() == 0 and len(centroids) == 0
