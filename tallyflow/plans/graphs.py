"""Jobs over the follow graph (people as vertices, follows as weighted directed edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import graph as G
from tallyflow.operators.relational import anti_join, cogroup, top_k
from tallyflow.plans.common import load
from tallyflow.sources.files import read_lines


def follow_graph(spark: SparkSession, data_dir: str) -> G.Graph:
    """The follow graph: people as vertices, follows as edges."""
    return G.Graph(load(spark, data_dir, "people"), load(spark, data_dir, "follows"))


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex id with its attributes (NULL for endpoints without a person row)."""
    g = G.build_graph(load(spark, data_dir, "people"), load(spark, data_dir, "follows"))
    return g.vertices.select("id", "name", "age")


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the number of vertices and of edges."""
    return G.counts(follow_graph(spark, data_dir))


def graph_vertex_filter(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """People older than ``min_age``."""
    return G.find_vertices(follow_graph(spark, data_dir), F.col("age") > min_age).select("id", "name", "age")


def graph_subgraph(spark: SparkSession, data_dir: str, min_age: int = 30) -> DataFrame:
    """Edges whose two endpoints are people older than ``min_age``."""
    return G.subgraph(follow_graph(spark, data_dir), F.col("age") > min_age).edges.select("src", "dst", "weight")


def graph_heavy_edges(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    """Edges heavier than ``min_weight``, heaviest first."""
    return G.find_edges(follow_graph(spark, data_dir), F.col("weight") > min_weight,
                        [F.col("weight").desc(), F.col("src").asc(), F.col("dst").asc()]).select("src", "dst", "weight")


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with both endpoints' names and ages."""
    t = G.triplets(follow_graph(spark, data_dir), {"src_name": "name", "src_age": "age"}, {"dst_name": "name", "dst_age": "age"})
    return t.select("src", "src_name", "src_age", "weight", "dst", "dst_name", "dst_age")


def graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and total degree of every id touching an edge."""
    return G.degrees(load(spark, data_dir, "follows"))


def graph_max_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id with the largest in-, out- and total degree (ties to the smallest id)."""
    return G.max_degrees(load(spark, data_dir, "follows"))


def graph_balanced_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose in-degree equals their out-degree, isolated people included."""
    return G.balanced_vertices(follow_graph(spark, data_dir))


def graph_vertex_age_shift(spark: SparkSession, data_dir: str, shift: int = 100) -> DataFrame:
    """Vertices with ``shift`` added to every age."""
    g = G.map_vertices(follow_graph(spark, data_dir), age=(F.col("age") + F.lit(shift)).cast("int"))
    return g.vertices.select("id", "name", "age")


def graph_edge_weight_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges with every weight doubled."""
    g = G.map_edges(follow_graph(spark, data_dir), weight=(F.col("weight") * 2).cast("int"))
    return g.edges.select("src", "dst", "weight")


def graph_shortest_paths(spark: SparkSession, data_dir: str, source: int = 1) -> DataFrame:
    """Least total weight from ``source`` to every vertex (NULL if unreachable)."""
    g = follow_graph(spark, data_dir)
    return G.shortest_paths(g.vertices, g.edges, source)


def graph_components(spark: SparkSession, data_dir: str, edge_list_path: str | None = None) -> DataFrame:
    """Components of the follow edges, or of a 'src dst' text edge list when a path is given."""
    if edge_list_path:
        edges = G.edges_from_lines(read_lines(spark, edge_list_path))
    else:
        edges = load(spark, data_dir, "follows").select("src", "dst", F.lit(1).alias("attr"))
    return G.connected_components(edges)


def graph_from_nested(nested: DataFrame) -> DataFrame:
    """Edge table derived from vertex rows carrying arrays of their outgoing edges."""
    return G.edges_from_nested(nested, "edges").select("src", "dst", "weight")


def reciprocal_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(a, b, weight_ab, weight_ba): pairs a < b that follow each other, with each direction's lightest weight.

    Parallel edges are reduced per direction first, so the self-join sees one
    row per ordered pair; self-loops are not pairs.
    """
    e = load(spark, data_dir, "follows").where(F.col("src") != F.col("dst")).groupBy("src", "dst").agg(
        F.min("weight").alias("w"))
    fwd = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("w").alias("weight_ab"))
    back = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"), F.col("w").alias("weight_ba"))
    return fwd.join(back, ["a", "b"])


def influence_rank(spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 0.002) -> DataFrame:
    """PageRank score of every member of the follow graph."""
    return G.influence(load(spark, data_dir, "follows"), damping, tolerance)


def follow_suggestions(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """Up to ``most`` people for everyone to follow: those that most of the people they follow also follow."""
    return G.suggestions(load(spark, data_dir, "follows"), most)


def identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity_id, ids, tags): records linked through shared ids merged into one profile.

    Each record links its ids to the record's smallest id; components of those
    links are entities.  Tag weights are summed per (entity, tag) before the
    per-entity map is built.
    """
    rec = load(spark, data_dir, "identity_records").where(F.size("ids") > 0)
    rec = rec.withColumn("rid", F.array_min("ids"))
    links = rec.select(F.explode("ids").alias("src"), F.col("rid").alias("dst")).where(F.col("src").isNotNull())
    comp = G.connected_components(links)
    member = rec.join(comp.withColumnRenamed("id", "rid"), "rid")
    ids = member.select("component", F.explode("ids").alias("id")).where(F.col("id").isNotNull()).distinct().groupBy(
        "component").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    tags = member.select("component", F.explode("tags").alias("t")).where(
        F.col("t.tag").isNotNull() & F.col("t.weight").isNotNull()
    ).groupBy("component", F.col("t.tag").alias("tag")).agg(F.sum("t.weight").alias("w")).groupBy("component").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "w"))).alias("tags")
    )
    out = ids.join(tags, "component", "left")
    return out.select(F.col("component").alias("entity_id"), "ids",
                      F.coalesce("tags", F.create_map().cast("map<string,double>")).alias("tags"))


def copartitioned_join(spark: SparkSession, data_dir: str, buckets: int = 8, warehouse: str | None = None) -> DataFrame:
    """follows ⋈ people on src = id after storing both as tables bucketed by the key into ``buckets``."""
    from tallyflow.session import work_dir
    from tallyflow.operators.relational import bucket_table

    import uuid

    base = warehouse or work_dir(spark, "bucketed")
    suffix = uuid.uuid4().hex[:12]
    people = bucket_table(load(spark, data_dir, "people").withColumnRenamed("id", "src"), f"people_by_id_{suffix}", "src",
                          buckets, f"{base}/people")
    follows = bucket_table(load(spark, data_dir, "follows"), f"follows_by_src_{suffix}", "src", buckets, f"{base}/follows")
    return follows.join(people, "src").select("src", "dst", "weight", "name", "age")


def cogroup_people_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: sorted names of its people rows and sorted targets of its edges."""
    c = cogroup(load(spark, data_dir, "people"), load(spark, data_dir, "follows").withColumnRenamed("src", "id"),
                "id", "name", "dst", "names", "targets")
    return c.select("id", "names", "targets")


def people_without_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who follow nobody."""
    people = load(spark, data_dir, "people")
    return anti_join(people, load(spark, data_dir, "follows").select(F.col("src").alias("id")), "id").select("id", "name", "age")


def oldest_people(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` oldest people with their rank (ties by id)."""
    people = load(spark, data_dir, "people").where(F.col("age").isNotNull())
    top = top_k(people, [F.col("age").desc(), F.col("id").asc()], k)
    from pyspark.sql import Window
    return top.select(F.row_number().over(Window.orderBy(F.col("age").desc(), F.col("id").asc())).cast("int").alias("rank"), "id", "name", "age")


def people_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person with a 1-based position by age descending (NULL last), then id.

    The position comes from a range-partitioned sort plus per-partition
    offsets, so no single task orders the whole table.
    """
    from tallyflow.operators.relational import global_positions
    people = load(spark, data_dir, "people")
    return global_positions(people, [F.col("age").desc_nulls_last(), F.col("id").asc()], "pos").select("id", "name", "age", "pos")


# Reference SQL (DuckDB dialect).

GRAPH_BUILD_SQL = """
WITH ids AS (SELECT id FROM people UNION SELECT src FROM follows UNION SELECT dst FROM follows)
SELECT ids.id, p.name, p.age FROM ids LEFT JOIN people p ON ids.id = p.id
"""

GRAPH_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT id FROM people UNION SELECT src FROM follows UNION SELECT dst FROM follows)) AS vertices,
       (SELECT count(*) FROM follows) AS edges
"""

GRAPH_VERTEX_FILTER_SQL = "SELECT id, name, age FROM people WHERE age > 30"

GRAPH_SUBGRAPH_SQL = """
SELECT f.src, f.dst, f.weight FROM follows f
WHERE f.src IN (SELECT id FROM people WHERE age > 30) AND f.dst IN (SELECT id FROM people WHERE age > 30)
"""

GRAPH_HEAVY_EDGES_SQL = "SELECT src, dst, weight FROM follows WHERE weight > 5 ORDER BY weight DESC, src, dst"

GRAPH_TRIPLETS_SQL = """
SELECT f.src, s.name AS src_name, s.age AS src_age, f.weight, f.dst, d.name AS dst_name, d.age AS dst_age
FROM follows f LEFT JOIN people s ON f.src = s.id LEFT JOIN people d ON f.dst = d.id
"""

_DEGREES_SQL = """
WITH d AS (
  SELECT id, CAST(sum(is_in) AS BIGINT) AS in_degree, CAST(sum(1 - is_in) AS BIGINT) AS out_degree
  FROM (SELECT src AS id, 0 AS is_in FROM follows UNION ALL SELECT dst, 1 FROM follows) GROUP BY id)
"""

GRAPH_DEGREES_SQL = _DEGREES_SQL + "SELECT id, in_degree, out_degree, in_degree + out_degree AS degree FROM d"

GRAPH_MAX_DEGREES_SQL = _DEGREES_SQL + """
SELECT 'in' AS direction, (SELECT id FROM d ORDER BY in_degree DESC, id LIMIT 1) AS id, (SELECT max(in_degree) FROM d) AS degree
UNION ALL SELECT 'out', (SELECT id FROM d ORDER BY out_degree DESC, id LIMIT 1), (SELECT max(out_degree) FROM d)
UNION ALL SELECT 'total', (SELECT id FROM d ORDER BY in_degree + out_degree DESC, id LIMIT 1), (SELECT max(in_degree + out_degree) FROM d)
"""

GRAPH_BALANCED_VERTICES_SQL = _DEGREES_SQL + """,
ids AS (SELECT id FROM people UNION SELECT src FROM follows UNION SELECT dst FROM follows)
SELECT ids.id, coalesce(d.in_degree, 0) AS in_degree, coalesce(d.out_degree, 0) AS out_degree
FROM ids LEFT JOIN d ON ids.id = d.id WHERE coalesce(d.in_degree, 0) = coalesce(d.out_degree, 0)
"""

GRAPH_VERTEX_AGE_SHIFT_SQL = "SELECT id, name, CAST(age + 100 AS INTEGER) AS age FROM people"

GRAPH_EDGE_WEIGHT_DOUBLE_SQL = "SELECT src, dst, CAST(weight * 2 AS INTEGER) AS weight FROM follows"

GRAPH_SHORTEST_PATHS_SQL = """
WITH RECURSIVE e AS (SELECT src, dst, min(weight) AS w FROM follows WHERE weight IS NOT NULL GROUP BY 1, 2),
paths(id, d) USING KEY (id) AS (
  SELECT 1::BIGINT, 0::BIGINT
  UNION
  SELECT e.dst, min(p.d + e.w) FROM paths p JOIN e ON p.id = e.src
  LEFT JOIN recurring.paths q ON q.id = e.dst
  GROUP BY e.dst HAVING min(p.d + e.w) < coalesce(min(q.d), 9223372036854775807)),
ids AS (SELECT id FROM people UNION SELECT src FROM follows UNION SELECT dst FROM follows)
SELECT ids.id, paths.d AS distance FROM ids LEFT JOIN paths ON ids.id = paths.id
"""

GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows),
lab(id, c) USING KEY (id) AS (
  SELECT a, min(least(a, b)) FROM e GROUP BY a
  UNION
  SELECT e.a, min(l.c) FROM e JOIN lab l ON e.b = l.id LEFT JOIN recurring.lab r ON r.id = e.a
  GROUP BY e.a HAVING min(l.c) < min(r.c))
SELECT id, c AS component FROM lab
"""

COGROUP_PEOPLE_FOLLOWS_SQL = """
WITH ids AS (SELECT id FROM people UNION SELECT src FROM follows),
n AS (SELECT id, list_sort(list(name) FILTER (WHERE name IS NOT NULL)) AS names FROM people GROUP BY id),
t AS (SELECT src AS id, list_sort(list(dst)) AS targets FROM follows GROUP BY src)
SELECT ids.id, coalesce(n.names, []::VARCHAR[]) AS names, coalesce(t.targets, []::BIGINT[]) AS targets
FROM ids LEFT JOIN n ON ids.id = n.id LEFT JOIN t ON ids.id = t.id
"""

COPARTITIONED_JOIN_SQL = "SELECT f.src, f.dst, f.weight, p.name, p.age FROM follows f JOIN people p ON f.src = p.id"

PEOPLE_WITHOUT_FOLLOWS_SQL = "SELECT id, name, age FROM people WHERE id NOT IN (SELECT src FROM follows)"

OLDEST_PEOPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age DESC, id) AS INTEGER) AS rank, id, name, age
FROM people WHERE age IS NOT NULL ORDER BY age DESC, id LIMIT 10
"""

PEOPLE_SORTED_SQL = "SELECT id, name, age, row_number() OVER (ORDER BY age DESC NULLS LAST, id) AS pos FROM people"

GRAPH_FROM_NESTED_SQL = "SELECT src, dst, weight FROM follows WHERE src IN (SELECT id FROM people)"

IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE r AS (SELECT row_number() OVER () AS rid, ids, tags FROM identity_records WHERE len(ids) > 0),
links AS (SELECT DISTINCT unnest(ids) AS id, list_min(ids) AS m FROM r),
e AS (SELECT id AS a, m AS b FROM links UNION SELECT m, id FROM links),
lab(id, c) USING KEY (id) AS (
  SELECT a, min(least(a, b)) FROM e GROUP BY a
  UNION
  SELECT e.a, min(l.c) FROM e JOIN lab l ON e.b = l.id LEFT JOIN recurring.lab q ON q.id = e.a
  GROUP BY e.a HAVING min(l.c) < min(q.c)),
rc AS (SELECT r.rid, r.ids, r.tags, lab.c FROM r JOIN lab ON list_min(r.ids) = lab.id),
i AS (SELECT c, list_sort(list(DISTINCT x)) AS ids FROM (SELECT c, unnest(ids) AS x FROM rc) WHERE x IS NOT NULL GROUP BY c),
t AS (SELECT c, tg.tag AS tag, sum(tg.weight) AS w FROM (SELECT c, unnest(tags) AS tg FROM rc)
      WHERE tg.tag IS NOT NULL AND tg.weight IS NOT NULL GROUP BY 1, 2)
SELECT i.c AS entity_id, i.ids, coalesce(map_from_entries(list(struct_pack(k := t.tag, v := t.w)) FILTER (WHERE t.tag IS NOT NULL)), MAP {}) AS tags
FROM i LEFT JOIN t ON i.c = t.c GROUP BY i.c, i.ids
"""

RECIPROCAL_FOLLOWS_SQL = """
WITH e AS (SELECT src, dst, min(weight) AS w FROM follows WHERE src <> dst GROUP BY 1, 2)
SELECT x.src AS a, x.dst AS b, x.w AS weight_ab, y.w AS weight_ba FROM e x JOIN e y ON x.src = y.dst AND x.dst = y.src
WHERE x.src < x.dst
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
c AS (SELECT a.src AS id, b.dst AS suggested, count(*) AS score FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY 1, 2),
n AS (SELECT c.* FROM c ANTI JOIN e ON c.id = e.src AND c.suggested = e.dst),
r AS (SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY score DESC, suggested) AS INTEGER) AS place, suggested, score FROM n)
SELECT * FROM r WHERE place <= 10
"""
