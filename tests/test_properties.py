"""Distributed operators agree with brute-force versions on generated inputs."""

import heapq
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyflow.operators import graph as G
from tallyflow.operators.relational import global_positions, hot_keys, range_join, spread_join
from tallyflow.operators.sessions import sessions

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

memberships = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 40)), min_size=0, max_size=120)


ranges_st = st.lists(st.tuples(st.integers(0, 500), st.integers(0, 80)), min_size=1, max_size=25)
points_st = st.lists(st.integers(0, 600), min_size=0, max_size=60)


@SETTINGS
@given(ranges=ranges_st, points=points_st, width=st.sampled_from([None, 1, 7, 1000]))
def test_range_join_equals_naive(spark, ranges, points, width):
    r = spark.createDataFrame([(i, lo, lo + w) for i, (lo, w) in enumerate(ranges)], "rid long, lo long, hi long")
    p = spark.createDataFrame([(i, v) for i, v in enumerate(points)] or [(0, 0)], "pid long, v long")
    if not points:
        p = p.where("false")
    got = sorted((x.pid, x.rid) for x in range_join(p, r, "v", "lo", "hi", bin_width=width).collect())
    want = sorted((i, j) for i, v in enumerate(points) for j, (lo, w) in enumerate(ranges) if lo <= v <= lo + w)
    assert got == want


edges_st = st.lists(st.tuples(st.integers(1, 30), st.integers(1, 30), st.integers(1, 9)), min_size=1, max_size=60)


@SETTINGS
@given(edges=edges_st)
def test_components_equal_union_find(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long, weight int")
    got = {r.id: r.component for r in G.connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in {x for e in edges for x in e[:2]}:
        members.setdefault(find(v), []).append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    assert got == want


@SETTINGS
@given(edges=edges_st, source=st.integers(1, 30))
def test_shortest_paths_equal_dijkstra(spark, edges, source):
    e = spark.createDataFrame(edges, "src long, dst long, weight int")
    v = spark.createDataFrame([(source,)], "id long")
    got = {r.id: r.distance for r in G.shortest_paths(v, e, source).collect()}
    adj = {}
    for a, b, w in edges:
        adj.setdefault(a, []).append((b, w))
    dist = {source: 0}
    heap = [(0, source)]
    while heap:
        d, u = heapq.heappop(heap)
        if d > dist.get(u, float("inf")):
            continue
        for b, w in adj.get(u, []):
            if d + w < dist.get(b, float("inf")):
                dist[b] = d + w
                heapq.heappush(heap, (d + w, b))
    ids = {source} | {x for ed in edges for x in ed[:2]}
    assert got == {i: dist.get(i) for i in ids}


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=1, max_size=80))
def test_global_positions_are_a_total_order(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "id long, age int").repartition(3)
    got = [r.id for r in global_positions(df, [F.col("age").desc_nulls_last(), F.col("id")], "pos").orderBy("pos").collect()]
    want = [i for i, _ in sorted(enumerate(values), key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))]
    assert got == want


@SETTINGS
@given(ranges=st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 5000)), min_size=1, max_size=15),
       points=st.lists(st.integers(0, 11000), min_size=1, max_size=40))
def test_range_join_with_coarse_levels_equals_naive(spark, ranges, points):
    r = spark.createDataFrame([(i, lo, lo + w) for i, (lo, w) in enumerate(ranges)], "rid long, lo long, hi long")
    p = spark.createDataFrame(list(enumerate(points)), "pid long, v long")
    got = sorted((x.pid, x.rid) for x in range_join(p, r, "v", "lo", "hi", bin_width=3, max_bins=4).collect())
    want = sorted((i, j) for i, v in enumerate(points) for j, (lo, w) in enumerate(ranges) if lo <= v <= lo + w)
    assert got == want


coords = st.tuples(st.integers(0, 6), st.integers(0, 6))


@SETTINGS
@given(train=st.lists(st.tuples(coords, st.sampled_from(["x", "y", "z"])), min_size=1, max_size=40),
       probes=st.lists(coords, min_size=1, max_size=8), k=st.sampled_from([1, 3, 5]))
def test_nearest_neighbours_equal_brute_force(spark, train, probes, k):
    from tallyflow.operators.ml import nearest_neighbours

    t = spark.createDataFrame([(i, float(a), float(b), lab) for i, ((a, b), lab) in enumerate(train)],
                              "Id long, a double, b double, Species string")
    p = spark.createDataFrame([(1000 + j, float(a), float(b), None) for j, (a, b) in enumerate(probes)],
                              "Id long, a double, b double, Species string")
    got = {(r.probe_id, r.nn_rank): r.train_id for r in nearest_neighbours(t, p, ["a", "b"], k, cell_size=0.5).collect()}
    want = {}
    for j, (pa, pb) in enumerate(probes):
        order = sorted(range(len(train)), key=lambda i: (round(((train[i][0][0] - pa) ** 2 + (train[i][0][1] - pb) ** 2) ** 0.5, 9), i))
        for rank, i in enumerate(order[:k], start=1):
            want[(1000 + j, rank)] = i
    assert got == want


@SETTINGS
@given(events=st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", None]), st.integers(0, 40), st.sampled_from(["p", "q", None])), min_size=1, max_size=80))
def test_sessions_equal_a_walk_through_time(spark, events):
    # Times are multiples of ten minutes, so many pauses last exactly thirty.
    df = spark.createDataFrame([(c, a, t * 600, p) for c, a, t, p in events], "client string, agent string, s long, page string").withColumn("at", F.timestamp_seconds("s"))
    got = sorted(((r.client, r.agent, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.requests, r.pages)
                  for r in sessions(df, ["client", "agent"], "at", 1800, F.col("page")).collect()), key=str)
    want = []
    for client in {e[:2] for e in events}:
        visit = []
        for t, p in sorted((t * 600, p or "") for c, a, t, p in events if (c, a) == client):
            if visit and t - visit[-1][0] > 1800:
                want.append((client, visit))
                visit = []
            visit.append((t, p))
        want.append((client, visit))
    assert got == sorted(((*c, v[0][0], v[-1][0], len(v), len({p for _, p in v if p})) for c, v in want), key=str)


@settings(SETTINGS, max_examples=4)
@given(edges=st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), min_size=1, max_size=40))
def test_influence_is_near_the_exact_scores(spark, edges):
    got = {r.id: r.score for r in G.influence(spark.createDataFrame(edges, "src long, dst long")).collect()}
    ids, links = {x for e in edges for x in e}, {e for e in edges if e[0] != e[1]}
    out = {v: sum(a == v for a, _ in links) for v in ids}
    score = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(200):
        idle = sum(score[v] for v in ids if not out[v])
        score = {v: (0.15 + 0.85 * idle) / len(ids) + 0.85 * sum(score[a] / out[a] for a, b in links if b == v) for v in ids}
    assert set(got) == ids and all(abs(got[v] / score[v] - 1) < 0.003 for v in ids)


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(1, 14), st.integers(1, 14)), min_size=1, max_size=90), limit=st.sampled_from([2, 1000]))
def test_suggestions_equal_brute_force(spark, edges, limit):
    got = sorted(tuple(r) for r in G.suggestions(spark.createDataFrame(edges, "src long, dst long"), 3, limit).collect())
    follows = {}
    for a, b in edges:
        if a != b:
            follows.setdefault(a, set()).add(b)
    want = []
    for a, own in follows.items():
        scores = {}
        for c in (c for b in own for c in follows.get(b, ()) if c != a and c not in own):
            scores[c] = scores.get(c, 0) + 1
        want += [(a, i, c, n) for i, (n, c) in enumerate(sorted((-n, c) for c, n in scores.items())[:3], 1)]
    assert got == sorted((a, i, c, -n) for a, i, c, n in want)


def test_a_frequent_key_is_joined_in_several_tasks(spark):
    many = spark.range(1000).select(F.when(F.col("id") < 900, 1).otherwise(F.col("id")).alias("k"), "id")
    few = spark.createDataFrame([(1, "a"), (1, "b"), (950, "c"), (2, "d")], "k long, v string")
    hot = hot_keys(many, "k", 100)
    assert [tuple(r) for r in hot.collect()] == [(1, 9)]
    joined = spread_join(many, few, "k", hot)
    assert joined.count() == 1801 and joined.select("id", "v").distinct().count() == 1801
