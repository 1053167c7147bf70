"""Table jobs: ranges per group, growth rates, date segments, file and catalog round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.operators.relational import date_segments as segments
from tallyflow.operators.relational import union, value_range_by, yoy_growth
from tallyflow.plans.common import load, output_dir
from tallyflow.sources import catalog
from tallyflow.sources.files import (
    read_csv, read_csv_copy, read_json, register_file_view, write_csv, write_json, write_parquet,
)

SPAN_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "startdate", "enddate")])


def salary_range_by_job(spark: SparkSession, data_dir: str, limit: float = -900.0) -> DataFrame:
    """Smallest and largest salary per job, keeping jobs whose smallest salary exceeds ``limit``.

    Customers stand for employees: the nation key is the job and the
    account balance the salary.
    """
    out = value_range_by(load(spark, data_dir, "customer"), "c_nationkey", "c_acctbal", limit,
                         key_name="job", min_name="min_sal", max_name="max_sal")
    return out.select(F.col("job").cast("int"), "min_sal", "max_sal")


def yoy_sales_growth(spark: SparkSession, data_dir: str, base: int = 1999, target: int = 2000) -> DataFrame:
    """Growth rate of yearly order value from ``base`` to ``target``."""
    return yoy_growth(load(spark, data_dir, "orders"), "o_totalprice", "o_orderdate", base, target)


def read_span_files(spark: SparkSession, path: str) -> DataFrame:
    """Space-separated interval files with a header line, all columns text."""
    return read_csv(spark, path, schema=SPAN_SCHEMA, sep=" ", header=True, nullValue="\\N",
                    ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


def date_segments(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Segments between consecutive distinct interval endpoints; ``path`` may name interval files."""
    spans = read_span_files(spark, path) if path else load(spark, data_dir, "date_spans")
    return segments(spans, "startdate", "enddate")


def file_format_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write date_spans as Parquet, JSON lines and header-less CSV, and read each copy back.

    Returns the CSV copy.  All three are read back with the declared schema, and
    the job fails unless each holds the rows of the table.
    """
    base = output_dir(spark, out_dir, "export")
    spans = load(spark, data_dir, "date_spans").select(*[F.col(f.name).cast("string") for f in SPAN_SCHEMA.fields])
    write_parquet(spans, f"{base}/parquet")
    write_json(spans, f"{base}/json")
    write_csv(spans, f"{base}/csv")
    copies = export_copies(spark, base)
    tagged = spans.select(F.lit("table").alias("copy"), "*")
    for name, copy in copies.items():
        tagged = union(tagged, copy.select(F.lit(name).alias("copy"), "*"), distinct=False)
    # A count and a sum of hashes tell whether two sets of rows are the same; a NULL hashes unlike an empty text.
    texts = [F.struct(F.col(c).isNull(), c) for c in SPAN_SCHEMA.fieldNames()]
    sums = tagged.groupBy("copy").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*texts).cast("decimal(38,0)")).alias("h")).collect()
    if sums and (len(sums) != 4 or len({(r["n"], r["h"]) for r in sums}) != 1):
        raise ValueError(f"copies differ from the table: {sums}")
    return copies["csv"]


def export_copies(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three copies written by :func:`file_format_export`, read with the declared schema."""
    return {
        "parquet": spark.read.schema(SPAN_SCHEMA).parquet(f"{base}/parquet"),
        "json": read_json(spark, f"{base}/json", SPAN_SCHEMA),
        "csv": read_csv_copy(spark, f"{base}/csv", SPAN_SCHEMA),
    }


PROVINCE_RANGES_SQL = """
SELECT province, count(*) AS ranges, sum(range2 - range1 + 1) AS addresses
FROM ip_ranges_files
GROUP BY province
"""


def file_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges and covered addresses per province, in SQL over a view of the stored range files."""
    register_file_view(spark, "ip_ranges_files", "parquet", f"{data_dir}/ip_ranges.parquet")
    return spark.sql(PROVINCE_RANGES_SQL)


def csv_infer_load(spark: SparkSession, csv_path: str) -> DataFrame:
    """Pipe-separated header CSV files with column types inferred from the values."""
    return read_csv(spark, csv_path, sep="|", header=True, infer=True, nullValue="")


PEOPLE_DDL = "id BIGINT, name STRING, age INT"


def catalog_append(spark: SparkSession, data_dir: str, database: str = "graph", table: str = "people",
                   location: str | None = None) -> DataFrame:
    """List databases, create ``graph.people`` if missing, append people, read the table back by name."""
    catalog.list_databases(spark)
    loc = location or output_dir(spark, None, "catalog")
    catalog.create_table_if_missing(spark, database, table, PEOPLE_DDL, loc)
    catalog.append_table(load(spark, data_dir, "people").select("id", "name", "age"), f"{database}.{table}")
    return catalog.read_table(spark, f"{database}.{table}")


def click_fields_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log's first five whitespace-separated fields by name (NULL where a line is short)."""
    from tallyflow.operators.relational import split_fields

    lines = load(spark, data_dir, "ad_clicks").select(F.regexp_replace("line", r"\A[ \t]+|[ \t]+\z", "").alias("line"))
    return split_fields(lines, "line", "[ \t]+", {"time": 0, "province": 1, "city": 2, "user": 3, "ad_id": 4}, trim=False)


def events_without_types(spark: SparkSession, data_dir: str, types=("error", "click")) -> DataFrame:
    """Events whose type is not in a short list (events without a type are dropped too)."""
    from tallyflow.operators.relational import exclude_values

    return exclude_values(load(spark, data_dir, "events"), "event_type", types).select("event_id", "user_id", "event_type")


ORDERS_BY_SEGMENT_SQL = """
SELECT c.c_mktsegment AS segment, o.status, count(*) AS orders
FROM (SELECT o_custkey, o_orderstatus AS status FROM orders) o
JOIN (SELECT c_custkey, c_mktsegment FROM customer) c ON o.o_custkey = c.c_custkey
GROUP BY c.c_mktsegment, o.status
"""


def orders_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per market segment and status, in SQL over named frames with subqueries in FROM."""
    from tallyflow.operators.relational import run_sql

    return run_sql(spark, ORDERS_BY_SEGMENT_SQL, orders=load(spark, data_dir, "orders"), customer=load(spark, data_dir, "customer"))


def lineitem_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, price and discount totals per return flag and status in one aggregation, summed as decimals."""
    from tallyflow.operators.relational import sum_by

    li = load(spark, data_dir, "lineitem").select(
        "l_returnflag", "l_linestatus", F.col("l_quantity").cast("decimal(18,2)").alias("l_quantity"),
        F.col("l_extendedprice").cast("decimal(18,2)").alias("l_extendedprice"),
        F.col("l_discount").cast("decimal(18,2)").alias("l_discount"))
    return sum_by(li, ["l_returnflag", "l_linestatus"], "l_quantity", "l_extendedprice", "l_discount")


def span_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct endpoint texts of all intervals: the start column unioned with the end column."""
    from tallyflow.operators.relational import union

    spans = load(spark, data_dir, "date_spans")
    return union(spans.select(F.col("startdate").alias("endpoint")), spans.select(F.col("enddate").alias("endpoint")))


# Reference SQL (DuckDB dialect).

SALARY_RANGE_BY_JOB_SQL = """
SELECT CAST(c_nationkey AS INTEGER) AS job, min(c_acctbal) AS min_sal, max(c_acctbal) AS max_sal
FROM customer WHERE c_acctbal IS NOT NULL GROUP BY c_nationkey HAVING min(c_acctbal) > -900
"""

YOY_SALES_GROWTH_SQL = """
WITH s AS (SELECT coalesce(sum(CAST(o_totalprice AS DECIMAL(38, 6))) FILTER (WHERE year(o_orderdate) = 1999), 0) AS b,
                  coalesce(sum(CAST(o_totalprice AS DECIMAL(38, 6))) FILTER (WHERE year(o_orderdate) = 2000), 0) AS t
           FROM orders WHERE o_totalprice IS NOT NULL AND o_orderdate IS NOT NULL)
SELECT CASE WHEN abs(CAST(b AS DOUBLE)) < 1e-7 THEN 0.0 ELSE (CAST(t AS DOUBLE) - CAST(b AS DOUBLE)) / CAST(b AS DOUBLE) END AS rate FROM s
"""

DATE_SEGMENTS_SQL = """
WITH e AS (SELECT trim(startdate) AS d FROM date_spans UNION ALL SELECT trim(enddate) FROM date_spans),
v AS (SELECT DISTINCT try_strptime(d, '%Y-%m-%d')::DATE AS d FROM e WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
w AS (SELECT d FROM v WHERE d IS NOT NULL)
SELECT d AS startdate, coalesce(lead(d) OVER (ORDER BY d), d) AS enddate FROM w
"""

FILE_FORMAT_EXPORT_SQL = "SELECT id, startdate, enddate FROM date_spans"

FILE_VIEW_SQL_SQL = """
SELECT province, count(*) AS ranges, CAST(sum(range2 - range1 + 1) AS BIGINT) AS addresses FROM ip_ranges GROUP BY province
"""

CSV_INFER_LOAD_SQL = """
SELECT ip1, ip2, range1, range2, continent, country_cn, province, city, region, unit, country_en, country_code,
       CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude FROM ip_ranges
"""

CATALOG_APPEND_SQL = "SELECT id, name, age FROM people"

JDBC_ROUND_TRIP_SQL = "SELECT id, startdate, enddate FROM date_spans WHERE enddate IS NOT NULL"

CLICK_FIELDS_TABLE_SQL = """
WITH s AS (SELECT regexp_split_to_array(regexp_replace(line, '^[ 	]+|[ 	]+$', '', 'g'), '[ 	]+') AS f FROM ad_clicks)
SELECT f[1] AS time, f[2] AS province, f[3] AS city, f[4] AS "user", f[5] AS ad_id FROM s
"""

EVENTS_WITHOUT_TYPES_SQL = "SELECT event_id, user_id, event_type FROM events WHERE event_type NOT IN ('error', 'click')"

LINEITEM_SUMS_SQL = """
SELECT l_returnflag, l_linestatus, sum(CAST(l_quantity AS DECIMAL(18, 2))) AS l_quantity,
       sum(CAST(l_extendedprice AS DECIMAL(18, 2))) AS l_extendedprice, sum(CAST(l_discount AS DECIMAL(18, 2))) AS l_discount
FROM lineitem GROUP BY 1, 2
"""

SPAN_ENDPOINTS_SQL = "SELECT startdate AS endpoint FROM date_spans UNION SELECT enddate FROM date_spans"
