"""Small hand-built inputs with answers worked out by hand."""

import pytest

from pyspark.sql import functions as F

from tallyflow.operators import graph as G
from tallyflow.operators import ml
from tallyflow.operators.relational import cogroup, date_segments, explode_delimited, top_n_per_group, yoy_growth
from tallyflow.plans import ads, graphs
from tallyflow.functions.registry import register_functions

PEOPLE = [(10, "ana", 61), (20, "ben", 19), (30, "cem", 72), (40, "dot", 33), (50, "eli", 58)]
FOLLOWS = [(10, 20, 4), (10, 30, 9), (10, 50, 2), (30, 50, 7), (40, 10, 2), (50, 20, 3), (40, 20, 8)]


@pytest.fixture()
def people_graph(spark, tables):
    return tables(
        people=spark.createDataFrame(PEOPLE, "id long, name string, age int"),
        follows=spark.createDataFrame(FOLLOWS, "src long, dst long, weight int"),
    )


def test_ad_impressions_and_clicks(spark, tables):
    # Made-up requests: ad 8 is shown once and clicked twice, ad 9 shown twice and clicked once, ad 12 only shown.
    uri = "requestURI:/{}?app=3&p=2&adid=70001&industry=12&adid={}"
    rows = [("WARN", "2024-05-06", "07:08:09,010", uri.format(kind, ad)) for kind, ad in
            [("click", 8), ("imp", 9), ("click", 8), ("imp", 12), ("imp", 8), ("click", 9), ("imp", 9)]]
    folder = tables(ad_requests=spark.createDataFrame(rows, "level string, day string, time string, uri string"))
    got = sorted(tuple(r) for r in ads.ad_impressions_clicks(spark, folder).collect())
    assert got == [(8, 1, 2), (9, 2, 1), (12, 1, 0)]


def test_top_ads_ties_break_by_ad_id_as_text(spark, tables):
    # Made-up click lines: province p1 has a tie for third place.
    lines = [f"1700000000000 p1 c u{i} {ad}" for i, ad in enumerate([5, 5, 5, 7, 7, 10, 9])]
    lines += ["1700000000000 p2 c u 3", "short line", "", "  1700000003600000\tp2 c u 3 extra "]
    folder = tables(ad_clicks=spark.createDataFrame([(x,) for x in lines], "line string"))
    got = {r.province: r.top_ads for r in ads.top_ads_by_province(spark, folder).collect()}
    assert got == {"p1": "5:7:10", "p2": "3"}
    hourly = {(r.hour, r.province): r.top_ads for r in ads.top_ads_by_province_hour(spark, folder).collect()}
    assert hourly[(22, "p1")] == "5:7:10"


def test_date_segments_join_all_endpoints(spark):
    spans = spark.createDataFrame([("a", "2021-01-10", "2021-03-01"), ("b", "2021-02-05", "2021-02-20"), ("c", " 2021-02-30", None)],
                                  "id string, startdate string, enddate string")
    got = [(str(r.startdate), str(r.enddate)) for r in date_segments(spans, "startdate", "enddate").orderBy("startdate").collect()]
    assert got == [("2021-01-10", "2021-02-05"), ("2021-02-05", "2021-02-20"), ("2021-02-20", "2021-03-01"), ("2021-03-01", "2021-03-01")]


# Symmetric made-up contacts: a ring of three (11, 12, 13), then 14 beside 12 and 13, and 15 beside 14 alone.
FRIENDS = ["11, 12 13", "12, 11 13 14", "13, 11 12 14", "14, 13 15 12", "15, 14"]


def test_people_graph_reports(spark, people_graph):
    folder = people_graph
    assert sorted(r.id for r in graphs.graph_vertex_filter(spark, folder).collect()) == [10, 30, 40, 50]
    assert sorted((r.src, r.dst) for r in graphs.graph_subgraph(spark, folder).collect()) == [(10, 30), (10, 50), (30, 50), (40, 10)]
    assert [(r.src, r.dst) for r in graphs.graph_heavy_edges(spark, folder).collect()] == [(10, 30), (40, 20), (30, 50)]
    maxd = {r.direction: (r.id, r.degree) for r in graphs.graph_max_degrees(spark, folder).collect()}
    assert maxd == {"in": (20, 3), "out": (10, 3), "total": (10, 4)}
    assert [r.id for r in graphs.graph_balanced_vertices(spark, folder).collect()] == [30]
    dist = {r.id: r.distance for r in graphs.graph_shortest_paths(spark, folder, source=40).collect()}
    assert dist == {10: 2, 20: 6, 30: 11, 40: 0, 50: 4}
    from_twenty = {r.id: r.distance for r in graphs.graph_shortest_paths(spark, folder, source=20).collect()}
    assert from_twenty[20] == 0 and from_twenty[10] is None


def test_negative_weight_is_rejected(spark):
    v = spark.createDataFrame([(1,), (2,)], "id long")
    e = spark.createDataFrame([(1, 2, -1)], "src long, dst long, weight int")
    with pytest.raises(ValueError):
        G.shortest_paths(v, e, 1).collect()


def test_tram_stops_from_nested_rows(spark):
    nested = spark.createDataFrame(
        [(7, "Mill", [(7, 8, 350)]), (8, "Park", [(8, 9, 1200), (8, 7, 360)]), (9, "Quay", [])],
        "id long, name string, edges array<struct<src:long,dst:long,distance:int>>")
    g = G.Graph(nested.select("id", "name"), G.edges_from_nested(nested))
    c = G.counts(g).first()
    assert (c.vertices, c.edges) == (3, 3)
    far = [tuple(r) for r in G.find_edges(g, F.col("distance") > 355, [F.col("distance").desc()]).collect()]
    assert far == [(8, 9, 1200), (8, 7, 360)]


def test_edge_list_components(spark, tmp_path):
    # Two made-up chains, their links in no order.
    lines = ["# links", "22 5", "41 40", "", "23 22", "5 21", "42 41"]
    (tmp_path / "edges.txt").write_text("\n".join(lines) + "\n")
    comp = {r.id: r.component for r in graphs.graph_components(spark, "unused", str(tmp_path / "edges.txt")).collect()}
    assert comp == {5: 5, 21: 5, 22: 5, 23: 5, 40: 40, 41: 40, 42: 40}


def test_identity_resolution(spark, tables):
    # Made-up records: 5, 6, 9 and 14 are one person through three records; 2 and 3 another.
    tag = lambda name: (f"kw${name}", 1.0)
    rows = [([9, 14], [tag("z"), tag("x")]), ([2], [tag("w")]), ([5, 6], [tag("x"), tag("y")]), ([], [tag("q")]),
            ([3, 2], [tag("w"), tag("v")]), ([6, 9], [tag("y")]), ([14], [(None, 1.0), ("kw$z", None)])]
    folder = tables(identity_records=spark.createDataFrame(rows, "ids array<long>, tags array<struct<tag:string,weight:double>>"))
    got = {r.entity_id: (list(r.ids), dict(r.tags)) for r in graphs.identity_resolution(spark, folder).collect()}
    assert got == {5: ([5, 6, 9, 14], {"kw$x": 2.0, "kw$y": 2.0, "kw$z": 1.0}), 2: ([2, 3], {"kw$w": 2.0, "kw$v": 1.0})}


def test_knn_nearest_point(spark):
    columns = "Id long, a double, b double, c double, d double, Species string"
    train = spark.createDataFrame([(1, 0.0, 0.0, 0.0, 0.0, "near zero"), (2, 4.0, 3.0, 0.0, 0.0, "above")], columns)
    probe = spark.createDataFrame([(9, 4.0, 0.0, 0.0, 0.0, None), (8, 1e6, 0.0, 0.0, 0.0, None)], columns)
    got = {r.probe_id: r for r in ml.knn_classify(train, probe, ["a", "b", "c", "d"], k=1, cell_size=1e-6).collect()}
    assert got[9].label == "above" and abs(got[9].distance - 3) < 1e-9 and got[8].label == "above"


def test_kmeans_two_separated_clusters(spark):
    pts = [(i, 0.0 + i * 0.01, 0.0) for i in range(1, 6)] + [(i, 10.0 + i * 0.01, 10.0) for i in range(6, 11)]
    df = spark.createDataFrame(pts, "Id long, x double, y double")
    assigned, cents = ml.kmeans(df, ["x", "y"], k=2)
    clusters = {r.Id: r.cluster for r in assigned.collect()}
    assert len({clusters[i] for i in range(1, 6)}) == 1 and len({clusters[i] for i in range(6, 11)}) == 1
    assert clusters[1] != clusters[6]
    assert sorted(round(c[1], 6) for c in cents) == [0.0, 10.0]


def test_yoy_growth_sums_each_year_separately(spark):
    sales = spark.createDataFrame([(40.0, "2021-12-31"), (60.0, "2022-06-01"), (10.0, "2021-01-01"), (15.0, "2022-01-01"), (9.0, "2020-07-07")],
                                  "amount double, stime string").withColumn("d", F.to_date("stime"))
    assert yoy_growth(sales, "amount", "d", 2021, 2022).first().rate == 0.5
    assert yoy_growth(sales, "amount", "d", 2019, 2022).first().rate == 0.0


def test_explode_tags_keeps_empty_items(spark):
    df = spark.createDataFrame([("x", "red,blue", "a|bc"), ("y", None, None), ("z", "green,,red", "|")], "id string, tags string, marks string")
    rows = [tuple(r) for r in explode_delimited(df, "tags", ",", keep=("id",)).collect()]
    assert len(rows) == 5 and ("z", 1, "") in rows
    assert [r.tag for r in explode_delimited(df, "marks", "|").collect()] == ["a", "bc", "", ""]


def test_empty_and_extreme_click_lines(spark, tables):
    none = tables(ad_clicks=spark.createDataFrame([], "line string"))
    assert ads.ad_clicks_parse(spark, none).count() == 0
    late = tables(ad_clicks=spark.createDataFrame([("9223372036854775807 p c u 3",)], "line string"))
    assert [(r.ts, r.ad_id) for r in ads.ad_clicks_parse(spark, late).collect()] == [(None, 3)]


def test_registered_sql_functions(spark):
    register_functions(spark)
    r = spark.sql("SELECT name_length('héllo wörld') AS n, name_length(NULL) AS z, ip_number('255.255.255.255') AS hi, "
                  "ip_number('256.1.1.1') AS bad, ip_number(' 1.2.3.4') AS spaced, log_hour('[05/Mar/2024:10:11:12') AS h").first()
    assert (r.n, r.z, r.hi, r.bad, r.spaced, r.h) == (11, None, 4294967295, None, None, "2024-03-05 10")


def test_cogroup_keeps_one_sided_keys(spark):
    users = spark.createDataFrame([(0, "u1"), (0, "u2"), (9, "u3")], "key int, user string")
    cities = spark.createDataFrame([(0, "c1"), (0, "c2"), (1, "c3")], "key int, city string")
    got = {r.key: (list(r.users), list(r.cities)) for r in cogroup(users, cities, "key", "user", "city", "users", "cities").collect()}
    assert got == {0: (["u1", "u2"], ["c1", "c2"]), 1: ([], ["c3"]), 9: (["u3"], [])}


def test_top_n_takes_exactly_n_on_ties(spark):
    df = spark.createDataFrame([("g", i, 1) for i in range(5)], "g string, k int, v int")
    assert top_n_per_group(df, "g", [F.col("v").desc(), F.col("k")], 3).count() == 3


def test_reports_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from tallyflow.plans import cdn, weblog

    jobs = (cdn.cdn_hourly_requests, weblog.city_hourly_requests, ads.top_ads_by_province_hour, ads.ad_requests_parse)
    utc = [sorted(map(tuple, job(spark, small_dir).collect()), key=repr) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        other = [sorted(map(tuple, job(spark, small_dir).collect()), key=repr) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc[:3] == other[:3]
    assert [[(r[0], r[2], r[3]) for r in rows] for rows in utc[3:]] == [[(r[0], r[2], r[3]) for r in rows] for rows in other[3:]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_laws(spark, data_root, folder, tmp_path):
    import os

    from tallyflow.plans import weblog

    data_dir = os.path.join(data_root, folder)
    out = str(tmp_path / "http")
    good = weblog.http_log_validate(spark, data_dir, out).count()
    bad = spark.read.parquet(out).where("status = 'quarantined'").select("r.*")
    total = spark.read.parquet(f"{data_dir}/web_requests.parquet").count()
    assert good + bad.count() == total
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"bad_timestamp", "bad_ip"}
    out2 = str(tmp_path / "clicks")
    accepted = ads.ad_clicks_parse(spark, data_dir, out2).count()
    rejected = spark.read.parquet(out2).where("status = 'quarantined'").count()
    assert accepted + rejected == spark.read.parquet(f"{data_dir}/ad_clicks.parquet").count()


def test_bad_timestamp_is_reported_before_bad_ip(spark, tables, tmp_path):
    from tallyflow.plans import weblog

    # Made-up request rows: one fine, one with both problems, one with a bad address only.
    rows = [("2024-03-01 00:00:00.000", "1.2.3.4", "d", "/", None, "-"), ("-", "unknown", "d", "/", "a", None),
            ("2024-03-01 00:00:00.000", "256.1.1.1", None, None, None, None)]
    folder = tables(web_requests=spark.createDataFrame(rows, "timestamp string, ip string, domain string, url string, agent string, file string"))
    out = str(tmp_path / "v")
    assert [r.ip_num for r in weblog.http_log_validate(spark, folder, out).collect()] == [16909060]
    reasons = sorted(r.reason for r in spark.read.parquet(out).where("status = 'quarantined'").select("r.reason").collect())
    assert reasons == ["bad_ip", "bad_timestamp"]


def test_sample_rows(spark):
    from tallyflow.operators.relational import sample_rows

    df = spark.range(2000).withColumnRenamed("id", "Id")
    a = sorted(r.Id for r in sample_rows(df, 0.1, key="Id").collect())
    assert a == sorted(r.Id for r in sample_rows(df.repartition(5), 0.1, key="Id").collect())
    assert 100 < len(a) < 300
    assert sample_rows(df, 1.0, seed=3).count() == 2000
