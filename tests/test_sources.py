"""Round trips through files, a catalog table and a JDBC database."""

import pytest

from tallyflow.plans import flowers
from tallyflow.plans import tables as export
from tallyflow.sources import catalog
from tallyflow.sources.files import read_csv, read_lines, register_file_view, write_parquet

from .reference import normalise

SPANS = [("s1", "2020-01-01", None), ("s1", "2020-01-01", None), ("s2", " 2019/05/06", ""), ("s3", "n/a", "2021-01-01"),
         ("s4", 'quo"te, comma', "x")]


def rows(df):
    return sorted((tuple(normalise(x) for x in r) for r in df.collect()), key=repr)


def test_export_copies_equal_the_input(spark, tables, tmp_path):
    src = spark.createDataFrame(SPANS, "id string, startdate string, enddate string")
    folder = tables(date_spans=src)
    out = str(tmp_path / "export")
    assert rows(export.file_format_export(spark, folder, out)) == rows(src)
    for name, copy in export.export_copies(spark, out).items():
        assert rows(copy) == rows(src), name


def test_csv_with_declared_schema_binds_by_header_name(spark, tmp_path):
    path = tmp_path / "f.csv"
    path.write_text("Species,Id,SepalLengthCm,SepalWidthCm,PetalLengthCm,PetalWidthCm\nA ,1,1.0,2.0,,4.0\nB,2,1,2,3\n")
    got = [tuple(r) for r in flowers.read_flower_csv(spark, str(path)).orderBy("Id").collect()]
    assert got == [(1, 1.0, 2.0, None, 4.0, "A "), (2, 1.0, 2.0, 3.0, None, "B")]


def test_csv_missing_declared_column_fails(spark, tmp_path):
    path = tmp_path / "g.csv"
    path.write_text("Id,SepalLengthCm\n1,2.0\n")
    with pytest.raises(Exception):
        flowers.read_flower_csv(spark, str(path)).collect()


def test_inferred_csv_types(spark, tmp_path):
    path = tmp_path / "r.csv"
    path.write_text("a|b|c\n1|2.5|x\n3||y\n")
    df = read_csv(spark, str(path), sep="|", header=True, infer=True, nullValue="")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string"]
    assert [tuple(r) for r in df.collect()] == [(1, 2.5, "x"), (3, None, "y")]


def test_sql_view_over_files(spark, tmp_path):
    write_parquet(spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "k int, g string"), str(tmp_path / "t"), legacy=True)
    register_file_view(spark, "t_files", "parquet", str(tmp_path / "t"))
    got = {r.g: r.n for r in spark.sql("SELECT g, count(*) AS n FROM t_files GROUP BY g").collect()}
    assert got == {None: 1, "a": 2}


def test_text_lines_source(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x y\n\nz\n")
    assert [r.value for r in read_lines(spark, str(tmp_path / "a.txt")).collect()] == ["x y", "", "z"]


def test_catalog_append_creates_then_appends(spark, tables, tmp_path):
    folder = tables(people=spark.createDataFrame([(1, "a", 3), (2, None, None)], "id long, name string, age int"))
    location = str(tmp_path / "tbl")
    assert export.catalog_append(spark, folder, database="graph_test", location=location).count() == 2
    assert export.catalog_append(spark, folder, database="graph_test", location=location).count() == 4
    assert "graph_test" in catalog.list_databases(spark)


def test_cdn_reports_read_raw_log_files_like_the_table(spark, small_dir, tmp_path):
    from tallyflow.plans import cdn

    logs = str(tmp_path / "logs")
    spark.read.parquet(f"{small_dir}/access_log.parquet").select("line").write.text(logs)
    for job in (cdn.cdn_unique_ips, cdn.video_unique_ips, cdn.cdn_hourly_requests):
        assert rows(job(spark, small_dir, log_path=logs)) == rows(job(spark, small_dir)), job.__name__
