"""Approximate distinct counts stay within 5% of the exact counts, row by row, with the exact key set."""

import os

import pytest

from tallyflow.operators.relational import approx_distinct
from tallyflow.plans import ads, cdn

from .reference import duckdb_rows


def within(approx: dict, exact: dict, tol: float = 0.05) -> None:
    assert set(approx) == set(exact)
    for k, d in exact.items():
        assert abs(approx[k] - d) <= tol * d, (k, approx[k], d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_counts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.ad_id: r.approx_users for r in ads.approx_ad_unique_users(spark, data_dir).collect()}
    exact = dict(duckdb_rows(data_dir, ads._CLICK_FIELDS_SQL + 'SELECT ad_id, count(DISTINCT "user") FROM v GROUP BY ad_id'))
    within(got, exact)
    got = {r.video: r.approx_count for r in cdn.approx_video_unique_ips(spark, data_dir).collect()}
    within(got, dict(duckdb_rows(data_dir, cdn.VIDEO_UNIQUE_IPS_SQL)))
    approx = cdn.approx_cdn_unique_ips(spark, data_dir).first().approx_count
    exact_all = duckdb_rows(data_dir, cdn.CDN_UNIQUE_IPS_SQL)[0][0]
    assert abs(approx - exact_all) <= 0.05 * exact_all


def test_small_groups_are_near_exact(spark):
    rows = spark.range(240_000).selectExpr("id % 20000 as g", "cast(id as string) as u")
    got = rows.groupBy("g").agg(approx_distinct("u").alias("n"))
    assert got.where("abs(n - 12) > 0.6").count() == 0
