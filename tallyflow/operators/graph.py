"""Property graphs as two DataFrames, and iterative graph algorithms as DataFrame loops.

A graph is ``Graph(vertices, edges)``: ``vertices`` has an ``id`` column and
attributes, ``edges`` has ``src`` and ``dst`` and attributes.  Iterative
algorithms run one set of joins per round on the cluster and cut the plan's
lineage each round with a reliable checkpoint; the Spark driver only sees a
convergence count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.relational import bucket_table, hot_keys, left_join, spread_join, top_n_per_group
from tallyflow.session import ensure_checkpoint_dir


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing as ``src`` or ``dst`` (one scan of the edges)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def build_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """One vertex row per id of ``vertices`` or an edge endpoint; missing attributes are NULL.

    Parallel and repeated edges stay as they are.
    """
    ids = vertices.select("id").union(edges.select(F.explode(F.array("src", "dst")).alias("id"))).distinct()
    return Graph(ids.join(vertices, "id", "left"), edges)


def edges_from_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Edges of a text edge list: lines 'src dst'; blank and '#' lines skipped; every attribute is 1."""
    text = F.trim(F.col(col))
    kept = lines.where(text.isNotNull() & (text != "") & ~text.startswith("#"))
    parts = F.split(F.trim(F.col(col)), r"\s+")
    return kept.select(
        F.get(parts, 0).try_cast("long").alias("src"), F.get(parts, 1).try_cast("long").alias("dst"), F.lit(1).alias("attr")
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def edges_from_nested(df: DataFrame, col: str = "edges") -> DataFrame:
    """Edge rows from vertex rows that each carry an array of edge structs."""
    return df.select(F.inline(F.col(col)))


def counts(g: Graph) -> DataFrame:
    """One row: number of distinct vertex ids and number of edge rows, in one aggregation.

    Every edge contributes its source flagged as an edge row and its target
    unflagged; vertex rows are unflagged.  The distinct count runs as a
    two-phase aggregation, so no single task sees all ids.
    """
    ends = F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("e")), F.struct(F.col("dst").alias("id"), F.lit(0).alias("e")))
    sides = g.vertices.select("id", F.lit(0).alias("e")).unionByName(g.edges.select(F.inline(ends)))
    return sides.agg(F.count_distinct("id").alias("vertices"), F.sum("e").cast("long").alias("edges"))


def find_vertices(g: Graph, predicate: Column) -> DataFrame:
    """Vertices satisfying a predicate."""
    return g.vertices.where(predicate)


def find_edges(g: Graph, predicate: Column, order: list[Column] | None = None) -> DataFrame:
    """Edges satisfying a predicate, optionally ordered."""
    out = g.edges.where(predicate)
    return out.orderBy(*order) if order else out


def map_vertices(g: Graph, **exprs: Column) -> Graph:
    """The graph with vertex columns replaced or added."""
    return Graph(g.vertices.withColumns(exprs), g.edges)


def map_edges(g: Graph, **exprs: Column) -> Graph:
    """The graph with edge columns replaced or added."""
    return Graph(g.vertices, g.edges.withColumns(exprs))


def subgraph(g: Graph, vertex_predicate: Column) -> Graph:
    """Vertices satisfying the predicate and the edges whose two ends both do."""
    kept = g.vertices.where(vertex_predicate)
    ids = kept.select("id")
    edges = g.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    return Graph(kept, edges.select(*g.edges.columns))


def triplets(g: Graph, src_attrs: dict[str, str], dst_attrs: dict[str, str]) -> DataFrame:
    """Every edge with attributes of both endpoints (NULL for ids without a vertex row)."""
    s = g.vertices.select(F.col("id").alias("src"), *[F.col(a).alias(n) for n, a in src_attrs.items()])
    d = g.vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(n) for n, a in dst_attrs.items()])
    return g.edges.join(s, "src", "left").join(d, "dst", "left")


def degrees(edges: DataFrame) -> DataFrame:
    """(id, in_degree, out_degree, degree) for every id touching an edge, in one aggregation.

    Each edge contributes an 'out' row for its source and an 'in' row for its
    target; a single grouping with partial aggregation counts both.
    """
    ends = F.array(F.struct(F.col("src").alias("id"), F.lit(0).alias("is_in")),
                   F.struct(F.col("dst").alias("id"), F.lit(1).alias("is_in")))
    sides = edges.select(F.inline(ends))
    out = sides.groupBy("id").agg(
        F.sum("is_in").cast("long").alias("in_degree"),
        F.sum(1 - F.col("is_in")).cast("long").alias("out_degree"),
    )
    return out.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def max_degrees(edges: DataFrame) -> DataFrame:
    """(direction, id, degree) for 'in', 'out' and 'total'; ties go to the smallest id."""
    d = degrees(edges)
    best = d.agg(
        *[F.max_by(F.struct(F.col(c).alias("degree"), (-F.col("id")).alias("neg_id"), F.col("id").alias("id")),
                   F.struct(F.col(c), -F.col("id"))).alias(name)
          for name, c in (("in", "in_degree"), ("out", "out_degree"), ("total", "degree"))]
    )
    rows = F.array(*[F.struct(F.lit(n).alias("direction"), F.col(n)["id"].alias("id"), F.col(n)["degree"].alias("degree"))
                     for n in ("in", "out", "total")])
    return best.select(F.inline(rows))


def with_degrees(g: Graph) -> DataFrame:
    """Every vertex (ids of vertices or edge endpoints) with in- and out-degree, 0 when none."""
    ids = build_graph(g.vertices.select("id"), g.edges.select("src", "dst")).vertices
    d = degrees(g.edges).select("id", "in_degree", "out_degree")
    return left_join(ids.select("id"), d, "id", {"in_degree": 0, "out_degree": 0})


def balanced_vertices(g: Graph) -> DataFrame:
    """Vertices whose in-degree equals their out-degree."""
    d = with_degrees(g)
    return d.where(F.col("in_degree") == F.col("out_degree"))


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored_out_edges(edges: DataFrame, limit: int = 1_000_000) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that joins rows with a column ``src`` to the out-edges of that vertex.

    The edges are stored in buckets by source once, so a loop shuffles only the
    rows it brings along.  Edges of a vertex with more than ``limit`` of them lie
    in several buckets.  The stored table is dropped when the block ends, so what
    is built from it must be checkpointed by then.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot, parts = _cut(hot_keys(edges, "src", limit)), F.coalesce("parts", F.lit(1))
    split = hot.limit(1).count() > 0
    keys = ["src", "_part"] if split else ["src"]

    def dealt(rows: DataFrame, part: Column) -> DataFrame:
        return rows.join(F.broadcast(hot), "src", "left").withColumn("_part", part).drop("parts") if split else rows

    name = f"out_edges_{uuid.uuid4().hex}"
    stored = bucket_table(dealt(edges, F.pmod(F.xxhash64("dst"), parts).cast("int")).repartition(buckets, *keys), name, keys, buckets)

    def out(rows: DataFrame) -> DataFrame:
        return dealt(rows, F.explode(F.sequence(F.lit(0), parts - 1))).join(stored, keys).drop("_part")

    try:
        yield out
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int, weight: str = "weight") -> DataFrame:
    """(id, distance): least total weight of a directed path from ``source``; NULL if unreachable.

    Bellman-Ford over a changing frontier: each round joins only the vertices
    whose distance improved in the previous round to their out-edges, keeps
    the best candidate per target and merges it into the distance table,
    flagging the rows that improved.  One checkpoint per round cuts the
    lineage.  Parallel edges are first reduced to their cheapest.  Only the
    frontier travels to the edges, which stay in their buckets.  Negative
    weights are rejected.
    """
    e = edges.where(F.col(weight).isNotNull()).groupBy("src", "dst").agg(F.min(weight).cast("long").alias("w"))
    if e.where(F.col("w") < 0).limit(1).count() > 0:
        raise ValueError("negative edge weight")
    dist = _cut(edges.sparkSession.createDataFrame([(int(source), 0, True)], "id long, d long, changed boolean"))
    with stored_out_edges(e) as out_edges:
        while dist.where("changed").limit(1).count() > 0:
            frontier = dist.where("changed").select(F.col("id").alias("src"), "d")
            cand = out_edges(frontier).groupBy(F.col("dst").alias("id")).agg(F.min(F.col("d") + F.col("w")).alias("nd"))
            merged = dist.select("id", "d").join(cand, "id", "full_outer")
            better = F.col("nd").isNotNull() & (F.col("d").isNull() | (F.col("nd") < F.col("d")))
            dist = _cut(merged.select("id", F.when(better, F.col("nd")).otherwise(F.col("d")).alias("d"), better.alias("changed")))
    all_ids = vertices.select("id").union(endpoint_ids(edges)).distinct()
    return all_ids.join(dist, "id", "left").select("id", F.col("d").alias("distance"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): undirected components labelled by their smallest id.

    Alternating large-star and small-star rounds (Kiveris et al., SoCC 2014)
    turn every component into a star around its smallest vertex in a
    logarithmic number of rounds.  Each round is a few joins and groupings;
    a round that leaves the edge set unchanged ends the loop.
    """
    base = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull()
    )
    vertices = base.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    e = _cut(base.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).distinct())

    def signature(df: DataFrame) -> tuple:
        r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        return r["n"], r["h"]

    last = signature(e)
    while True:
        # Large star: every neighbour larger than u links to the smallest of u's closed neighbourhood.
        both = e.select(F.inline(F.array(F.struct(F.col("u").alias("u"), F.col("v").alias("v")),
                                         F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        # Stored first: Spark splits a hot vertex over tasks only if neither side of the join is a fresh aggregate.
        mins = _cut(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = both.join(mins, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).where(F.col("u") != F.col("v")).distinct()
        # Small star: u and its smaller neighbours link to the smallest of them.
        mins2 = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(mins2, "u")
        small = joined.select(F.inline(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                               F.struct(F.col("u").alias("u"), F.col("m").alias("v"))))
                              ).where(F.col("u") != F.col("v")).select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
        ).distinct()
        small = _cut(small)
        sig = signature(small)
        # A matching count and hash sum is confirmed exactly before stopping.
        unchanged = sig == last and small.subtract(e).limit(1).count() == 0
        e, last = small, sig
        if unchanged:
            break
    root = e.groupBy("u").agg(F.min("v").alias("component"))
    return vertices.join(root.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def _links(edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) between two different vertices."""
    return edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 0.002) -> DataFrame:
    """(id, score): PageRank of every vertex, each within ``tolerance`` of its exact score.

    Parallel edges count once and self-loops not at all; vertices without
    out-edges share their score among all.  Every round adds to each score what
    arrives by paths one edge longer.  If what arrives is between ``low`` and
    ``high`` times that of the round before at every vertex, so are all later
    rounds; this bounds what is still to come, vertex by vertex, and the middle
    of the bounds is added at the end.  Where paths alternate for ever, the loop
    ends once all that is still to come is too little for any vertex.
    """
    links = _cut(_links(edges))
    ids = _cut(endpoint_ids(edges).where(F.col("id").isNotNull()))
    n = ids.count()
    base = (1 - damping) / max(n, 1)
    out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out"))
    state = _cut(ids.join(out, "id", "left").select("id", "out", F.lit(base).alias("score"), F.lit(base).alias("step")))
    idle = state.agg(F.sum(F.when(F.col("out").isNull(), F.col("step")))).first()[0] or 0.0
    rest = 0.0
    with stored_out_edges(links) as out_edges:
        while n:
            given = out_edges(state.where("out is not null").select(F.col("id").alias("src"), (F.col("step") / F.col("out")).alias("part")))
            gained = given.groupBy(F.col("dst").alias("id")).agg(F.sum("part").alias("gained"))
            new = damping * (F.coalesce("gained", F.lit(0.0)) + idle / n)
            growth = F.when(F.col("step") > 0, new / F.col("step")).when(new > 0, F.lit(float("inf")))
            state = _cut(state.join(gained, "id", "left").select("id", "out", (F.col("score") + new).alias("score"), new.alias("step"), growth.alias("growth")))
            seen = state.agg(F.min("growth").alias("low"), F.max("growth").alias("high"), F.max(F.col("step") / F.col("score")).alias("share"), F.sum("step").alias("total"),
                             F.sum(F.when(F.col("out").isNull(), F.col("step"))).alias("idle")).first()
            idle = seen["idle"] or 0.0
            if seen["total"] * damping / (1 - damping) <= tolerance * base:
                break
            if seen["high"] < 1:
                low, high = (r / (1 - r) for r in (seen["low"], seen["high"]))
                if (high - low) / 2 * seen["share"] <= tolerance:
                    rest = (low + high) / 2
                    break
    return state.select("id", (F.col("score") + rest * F.col("step")).alias("score"))


def suggestions(edges: DataFrame, most: int = 10, limit: int = 100_000) -> DataFrame:
    """(id, place, suggested, score): for every vertex the ``most`` ends of two-step paths with the most middles.

    Parallel edges count once and self-loops not at all; ends that the vertex
    already points to are left out, and ties go to the smaller id.  Paths through
    a vertex with more than ``limit`` followers are made in several tasks.
    """
    links = _cut(_links(edges))
    first = links.select(F.col("src").alias("id"), F.col("dst").alias("middle"))
    second = links.select(F.col("src").alias("middle"), F.col("dst").alias("suggested"))
    paths = spread_join(first, second, "middle", _cut(hot_keys(first, "middle", limit)))
    counted = paths.where(F.col("id") != F.col("suggested")).groupBy("id", "suggested").agg(F.count(F.lit(1)).alias("score"))
    new = counted.join(links.select(F.col("src").alias("id"), F.col("dst").alias("suggested")), ["id", "suggested"], "left_anti")
    ranked = top_n_per_group(new, "id", [F.col("score").desc(), F.col("suggested").asc()], most, "place")
    return ranked.select("id", F.col("place").cast("int").alias("place"), "suggested", "score")
