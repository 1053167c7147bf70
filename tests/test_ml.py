"""k-means and k-NN over the flower table against plain Python versions of the same rules."""

import math
import os

import pyarrow.parquet as pq
import pytest

from tallyflow.operators.ml import first_cell_size, nearest_neighbours
from tallyflow.plans import flowers

FEATURES = list(flowers.FEATURES)


def load_points(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "flowers.parquet")).to_pylist()
    return [r for r in rows if all(r[f] is not None for f in FEATURES)]


def brute_kmeans(points, k=2, tol=0.001, max_iter=20):
    pts = {r["Id"]: [r[f] for f in FEATURES] for r in points}
    ids = sorted(pts)
    cents = [pts[i] for i in ids[:k]]
    used, assign = cents, {}
    for _ in range(max_iter):
        used = cents
        assign = {i: min(range(k), key=lambda j: (math.dist(pts[i], used[j]), j)) for i in ids}
        new = []
        for j in range(k):
            members = [pts[i] for i in ids if assign[i] == j]
            new.append([sum(c) / len(members) for c in zip(*members)] if members else used[j])
        moved = max(sum(abs(a - b) for a, b in zip(o, n)) for o, n in zip(used, new))
        cents = new
        if moved <= tol:
            break
    return {i: (assign[i], cents[assign[i]]) for i in ids}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_kmeans_matches_plain_loop(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = brute_kmeans(load_points(data_dir))
    got = {r.Id: (r.cluster, [r.c0, r.c1, r.c2, r.c3]) for r in flowers.flower_kmeans(spark, data_dir).collect()}
    assert set(got) == set(want)
    for i, (c, cent) in want.items():
        assert got[i][0] == c
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[i][1], cent))


def test_knn_vote_matches_brute_force(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    pts = load_points(data_dir)
    train = {r["Id"]: r for r in pts if r["Species"] is not None}
    probes = {r["Id"]: r for r in pts if r["Species"] is None}
    want = {}
    for pid, p in probes.items():
        near = sorted(train.values(), key=lambda t: (round(math.dist([p[f] for f in FEATURES], [t[f] for f in FEATURES]), 9), t["Id"]))[:5]
        votes = {}
        for t in near:
            votes[t["Species"]] = votes.get(t["Species"], 0) + 1
        label = sorted(votes.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want[pid] = label
    got = {r.probe_id: (r.label, r.votes) for r in flowers.flower_knn_vote(spark, data_dir).collect()}
    assert got == want


def test_one_far_row_does_not_widen_the_first_cells(spark):
    rows = spark.range(2000).selectExpr("id as Id", "id % 50 / 50D as x", "id div 50 / 50D as y", "'a' as Species")
    far = rows.unionByName(spark.createDataFrame([(5000, 1e3, 0.0, "b")], "Id long, x double, y double, Species string"))
    assert first_cell_size(far, ["x", "y"], 1e3, 3) < 0.1
    probes = spark.createDataFrame([(1, 0.501, 0.3), (2, 900.0, 0.0)], "Id long, x double, y double")
    got = {r["probe_id"]: r["train_id"] for r in nearest_neighbours(far, probes, ["x", "y"], 3).where("nn_rank = 1").collect()}
    assert got == {1: 15 * 50 + 25, 2: 5000}
