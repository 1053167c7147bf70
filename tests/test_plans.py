"""Physical plans: no nested-loop range join, no exchange in the bucketed join, no Python in hot paths."""

import os

from pyspark.sql import functions as F

from tallyflow.operators.graph import stored_out_edges
from tallyflow.operators.relational import range_join, top_n_per_group
from tallyflow.plans import cdn, graphs, weblog
from tallyflow.session import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_join_is_an_equi_join(spark, small_dir):
    ranges = read_table(spark, small_dir, "ip_ranges")
    points = spark.range(1000).select((F.col("id") * 4000000).alias("v"))
    text = plan(range_join(points, ranges, "v", "range1", "range2"))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "HashJoin" in text or "SortMergeJoin" in text


def test_bucketed_join_has_no_exchange(spark, small_dir, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = graphs.copartitioned_join(spark, small_dir, buckets=4, warehouse=str(tmp_path / "wh"))
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_top_n_is_planned_with_a_group_limit(spark):
    df = spark.range(100).select((F.col("id") % 7).alias("g"), F.col("id"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(top_n_per_group(df, "g", [F.col("id").desc()], 3))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "WindowGroupLimit" in text


def test_log_reports_stay_in_the_jvm(spark, small_dir):
    for df in (cdn.cdn_hourly_requests(spark, small_dir), weblog.city_hourly_requests(spark, small_dir),
               cdn.video_unique_ips(spark, small_dir)):
        text = plan(df)
        assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark, small_dir):
    df = weblog.domain_top_urls(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<domain:string,url:string>" in text
    assert os.path.isdir(small_dir)


def test_filters_reach_the_parquet_scan(spark, small_dir):
    text = plan(graphs.graph_vertex_filter(spark, small_dir))
    assert "GreaterThan(age,30)" in text
    heavy = plan(graphs.graph_heavy_edges(spark, small_dir))
    assert "GreaterThan(weight,5)" in heavy


def test_cdn_lines_are_parsed_once_with_empty_and_quoted_fields(spark, tables):
    # Made-up lines: an empty field, and a quote inside a field.
    lines = ['1.1.1.1  - [01/Jan/2024:10:00:00 +0000] "GET /a b" 200', 'a"b c"d - x', "", None]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file string, line_no long, line string")
    got = [[r.f[i] if r.f and i < len(r.f) else None for i in range(3)] for r in cdn.split_lines(df, "line", ("line_no",)).orderBy("line_no").collect()]
    assert got == [["1.1.1.1", "", "-"], ['a"b c"d', "-", "x"], ["", None, None], [None] * 3]
    first = cdn.parse_cdn_log(df).where("line_no = 0").first()
    assert (first.ip, first.request, first.status) == ("1.1.1.1", "GET /a b", 200)
    folder = tables(access_log=df)
    for job in (cdn.cdn_hourly_requests, cdn.cdn_status_hourly, cdn.video_unique_ips):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all") == 1


def test_stored_edges_are_not_shuffled_again(spark, small_dir):
    edges = read_table(spark, small_dir, "follows").select("src", "dst")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for limit in (1_000_000, 2):
            with stored_out_edges(edges, limit) as out_edges:
                joined = out_edges(spark.range(60).select(F.col("id").alias("src")))
                assert joined.count() == edges.where("src < 60").count()
                text = plan(joined)
            # One exchange for the rows that come along, none over the scan of the edges.
            assert "SortMergeJoin" in text and text.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
