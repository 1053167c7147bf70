"""CDN access-log reports: unique clients, unique clients per video, requests per hour.

Lines are split positionally on single spaces with double-quoted fields kept
whole: field 0 is the client, 3 the bracketed time, 5 the request line and
6 the status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.parsing import DIGITS, cdn_field, cdn_fields, cdn_time, utc_date, utc_hour_text
from tallyflow.operators.relational import approx_distinct, distinct_count
from tallyflow.plans.common import load

VIDEO_MARK = ".mp4 "


def split_lines(lines: DataFrame, col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with the list ``f`` of their positional fields."""
    # Filters do not pass a generator, so each line is parsed once however many fields they test.
    return lines.select(*keep, F.col(col).alias("line"), F.inline(F.array(F.struct(cdn_fields(col).alias("f")))))


def access_lines(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Log lines: raw log files at ``log_path`` (no file or line number), else the stored access_log table."""
    if log_path:
        lines = spark.read.text(log_path)
        return lines.select(F.lit(None).cast("string").alias("file"), F.lit(None).cast("long").alias("line_no"),
                            F.col("value").alias("line"))
    return load(spark, data_dir, "access_log")


def parse_cdn_log(df: DataFrame) -> DataFrame:
    """(file, line_no, ip, ts, request, status) per line; missing or malformed fields are NULL."""
    s = split_lines(df, "line", ("file", "line_no"))
    status = cdn_field("f", 6)
    return s.select(
        "file", "line_no",
        F.when(F.col("line") != "", cdn_field("f", 0)).alias("ip"),
        cdn_time(cdn_field("f", 3)).alias("ts"),
        cdn_field("f", 5).alias("request"),
        F.when(status.rlike(DIGITS), status.try_cast("int")).alias("status"),
    )


def cdn_log_parse(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """(file, line_no, ip, ts, request, status) for every log line."""
    return parse_cdn_log(access_lines(spark, data_dir, log_path))


def clients(df: DataFrame) -> DataFrame:
    """Field 0 of every non-empty line."""
    return split_lines(df.where(F.col("line") != ""), "line").select(cdn_field("f", 0).alias("ip"))


def cdn_unique_ips(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Distinct client values over the whole log (one row)."""
    return distinct_count(clients(access_lines(spark, data_dir, log_path)), "ip", "count")


def video_requests(df: DataFrame) -> DataFrame:
    """(video, ip) for lines with six or more fields whose request contains '.mp4 '."""
    s = split_lines(df, "line")
    return s.where(cdn_field("f", 5).isNotNull() & cdn_field("f", 5).contains(VIDEO_MARK)).select(
        cdn_field("f", 5).alias("video"), cdn_field("f", 0).alias("ip")
    )


def video_unique_ips(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Distinct clients per video request line.

    Deduplicating (video, ip) first makes the hot video's work a set of
    partial distinct rows rather than one large group.
    """
    pairs = video_requests(access_lines(spark, data_dir, log_path)).distinct()
    return pairs.groupBy("video").agg(F.count("ip").alias("count"))


def hourly_requests(df: DataFrame, first_year: int = 2000, last_year: int = 2030) -> DataFrame:
    """(time 'yyyy-MM-dd HH', count) over lines with a readable time within the year range."""
    ts = cdn_time(cdn_field("f", 3))
    s = split_lines(df, "line").select(ts.alias("ts")).where(F.col("ts").isNotNull())
    s = s.where(F.year(utc_date("ts")).between(first_year, last_year))
    return s.groupBy(utc_hour_text("ts").alias("time")).agg(F.count(F.lit(1)).alias("count"))


def status_hourly(df: DataFrame, first_year: int = 2000, last_year: int = 2030) -> DataFrame:
    """(time, status, count): requests per calendar hour and HTTP status code."""
    s = split_lines(df, "line").select(cdn_time(cdn_field("f", 3)).alias("ts"), cdn_field("f", 6).alias("st"))
    s = s.where(F.col("ts").isNotNull() & F.year(utc_date("ts")).between(first_year, last_year) & F.col("st").rlike(DIGITS))
    return s.groupBy(utc_hour_text("ts").alias("time"), F.col("st").try_cast("int").alias("status")).agg(
        F.count(F.lit(1)).alias("count"))


def cdn_status_hourly(spark: SparkSession, data_dir: str, first_year: int = 2000, last_year: int = 2030) -> DataFrame:
    """Requests per hour and status code, for spotting error bursts at the edge nodes."""
    return status_hourly(access_lines(spark, data_dir), first_year, last_year)


def cdn_hourly_requests(spark: SparkSession, data_dir: str, first_year: int = 2000, last_year: int = 2030,
                        log_path: str | None = None) -> DataFrame:
    """Requests per calendar hour ('yyyy-MM-dd HH'), years outside the range dropped."""
    return hourly_requests(access_lines(spark, data_dir, log_path), first_year, last_year)


def cdn_traffic_daily(spark: SparkSession, data_dir: str, first_year: int = 2000, last_year: int = 2030) -> DataFrame:
    """Requests and bytes per CDN host and day; the same line of a log file counts once however often it was shipped."""
    lines = load(spark, data_dir, "access_log").dropDuplicates(["file", "line_no"])
    size, url = cdn_field("f", 7), F.get(F.split(cdn_field("f", 5), " "), F.lit(1))
    s = split_lines(lines).select(
        utc_date(cdn_time(cdn_field("f", 3))).alias("day"), F.lower(F.regexp_extract(url, "://([^/]*)/", 1)).alias("host"),
        F.when(size.rlike(r"\A[0-9]{1,15}\z"), size.try_cast("long")).alias("bytes"))
    s = s.where(F.year("day").between(first_year, last_year) & (F.col("host") != "") & F.col("bytes").isNotNull())
    return s.groupBy("day", "host").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))


def approx_cdn_unique_ips(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients of the whole log (HyperLogLog++), one row."""
    return clients(access_lines(spark, data_dir)).agg(
        F.approx_count_distinct(F.coalesce(F.col("ip"), F.lit("\u0000null")), rsd).cast("double").alias("approx_count")
    )


def approx_video_unique_ips(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct clients per video, from sketches of at most 2**log_size slots that stay small for rare videos."""
    return video_requests(access_lines(spark, data_dir)).groupBy("video").agg(approx_distinct("ip", log_size).alias("approx_count"))


# Reference SQL (DuckDB dialect).  Fields are runs of non-space characters or
# double-quoted strings; this agrees with the positional parser on every
# line whose quotes are balanced.
_CDN_FIELDS_SQL = """
WITH s AS (SELECT file, line_no, line,
                  list_transform(regexp_extract_all(line, '"[^"]*"|[^ "]+'), lambda x: trim(x, '"')) AS f
           FROM access_log)
"""

CDN_UNIQUE_IPS_SQL = _CDN_FIELDS_SQL + """
SELECT count(DISTINCT coalesce(f[1], '')) AS count FROM s WHERE line <> ''
"""

VIDEO_UNIQUE_IPS_SQL = _CDN_FIELDS_SQL + """
SELECT f[6] AS video, count(DISTINCT f[1]) AS count FROM s
WHERE len(f) >= 6 AND contains(f[6], '.mp4 ') GROUP BY 1
"""

CDN_HOURLY_REQUESTS_SQL = _CDN_FIELDS_SQL + """,
t AS (SELECT try_strptime(regexp_replace(f[4], '^\\[', ''), '%d/%b/%Y:%H:%M:%S') AS ts FROM s
      WHERE regexp_full_match(regexp_replace(f[4], '^\\[', ''), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT strftime(ts, '%Y-%m-%d %H') AS time, count(*) AS count FROM t
WHERE ts IS NOT NULL AND year(ts) BETWEEN 2000 AND 2030 GROUP BY 1
"""

CDN_STATUS_HOURLY_SQL = _CDN_FIELDS_SQL + """,
t AS (SELECT try_strptime(regexp_replace(f[4], '^\\[', ''), '%d/%b/%Y:%H:%M:%S') AS ts, f[7] AS st FROM s
      WHERE regexp_full_match(regexp_replace(f[4], '^\\[', ''), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT strftime(ts, '%Y-%m-%d %H') AS time, TRY_CAST(st AS INTEGER) AS status, count(*) AS count FROM t
WHERE ts IS NOT NULL AND year(ts) BETWEEN 2000 AND 2030 AND regexp_full_match(st, '[0-9]+') GROUP BY 1, 2
"""

CDN_LOG_PARSE_SQL = _CDN_FIELDS_SQL + """
SELECT file, line_no, CASE WHEN line <> '' THEN f[1] END AS ip,
       CASE WHEN regexp_full_match(regexp_replace(f[4], '^\\[', ''), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(regexp_replace(f[4], '^\\[', ''), '%d/%b/%Y:%H:%M:%S') END AS ts,
       f[6] AS request, CASE WHEN regexp_full_match(f[7], '[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS status
FROM s
"""

CDN_TRAFFIC_DAILY_SQL = """
WITH s AS (SELECT list_transform(regexp_extract_all(line, '"[^"]*"|[^ "]+'), lambda x: trim(x, '"')) AS f
           FROM (SELECT DISTINCT file, line_no, line FROM access_log)),
t AS (SELECT try_strptime(regexp_replace(f[4], '^\\[', ''), '%d/%b/%Y:%H:%M:%S') AS ts, lower(regexp_extract(string_split(f[6], ' ')[2], '://([^/]*)/', 1)) AS host, f[8] AS bytes
      FROM s WHERE regexp_full_match(regexp_replace(f[4], '^\\[', ''), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT CAST(ts AS DATE) AS day, host, count(*) AS requests, CAST(sum(CAST(bytes AS BIGINT)) AS BIGINT) AS bytes FROM t
WHERE ts IS NOT NULL AND year(ts) BETWEEN 2000 AND 2030 AND host <> '' AND regexp_full_match(bytes, '[0-9]{1,15}') GROUP BY 1, 2
"""
