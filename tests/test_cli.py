from tallyflow.cli import main, parse_value


def test_cli_runs_a_job_with_parameters(spark, small_dir, tmp_path):
    out = str(tmp_path / "hourly")
    assert main(["cdn_hourly_requests", "--data", small_dir, "--out", out, "--param", "first_year=2024"]) == 0
    assert spark.read.parquet(out).count() > 0


def test_parameters_are_converted():
    assert [parse_value(t) for t in ("7", "0.5", "a", '["x", "y"]', '{"path": "p"}', "[x")] == [7, 0.5, "a", ["x", "y"], {"path": "p"}, "[x"]


def test_cli_combines_request_logs(spark, tmp_path):
    # Made-up request lines in two logs.
    for name, kind in (("imp", "imp"), ("click", "click")):
        (tmp_path / name).write_text(f"INFO 2024-01-01 10:00:00,000 requestURI:/{kind}?adid=1&adid=7\n")
    out = str(tmp_path / "out")
    paths = f'paths=["{tmp_path}/imp", "{tmp_path}/click"]'
    assert main(["ad_impressions_clicks", "--data", str(tmp_path), "--out", out, "--param", paths, "--param", "fmt=csv"]) == 0
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(7, 1, 1)]
