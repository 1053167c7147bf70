"""HTTP request-log jobs: validation with quarantine, requests per city (and hour), top URLs.

City lookup is a range join of the request's address number into the
address-range table.  Requests are first reduced to one row per address
(and hour) with a count, so the join and the hot client address cost one
row each, and the counts are summed per city afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.net import ipv4_number
from tallyflow.functions.parsing import http_time, utc_hour_text
from tallyflow.operators.relational import range_join, top_n_per_group
from tallyflow.operators.sessions import sessions
from tallyflow.plans.common import load, output_dir, write_with_quarantine

HTTP_LOG_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("timestamp", "ip", "domain", "url", "agent", "file")])

IP_RANGE_SCHEMA = T.StructType(
    [T.StructField("ip1", T.StringType()), T.StructField("ip2", T.StringType()),
     T.StructField("range1", T.LongType()), T.StructField("range2", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in (
        "continent", "country_cn", "province", "city", "region", "unit", "country_en", "country_code", "latitude", "longitude")]
)


def read_pipe_files(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "\\N") -> DataFrame:
    """Pipe-separated text files with a declared schema."""
    return (spark.read.schema(schema).option("sep", "|").option("quote", "\u0000").option("nullValue", null_value)
            .option("emptyValue", "").csv(path))


def validate_http_log(log: DataFrame) -> tuple[DataFrame, object, list, list]:
    """The log, its acceptance test, the typed output columns and the quarantine columns with a reason."""
    ts = http_time("timestamp")
    num = ipv4_number("ip")
    typed = [ts.alias("ts"), "ip", "domain", "url", "agent", "file", num.alias("ip_num")]
    reason = F.when(ts.isNull(), F.lit("bad_timestamp")).when(num.isNull(), F.lit("bad_ip"))
    rejected = [F.col(c) for c in log.columns] + [reason.alias("reason")]
    ok = ts.isNotNull() & num.isNotNull()
    return log, ok, [F.col(c) if isinstance(c, str) else c for c in typed], rejected


def http_log_validate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed requests with parsed time and address number; failing rows are quarantined with a reason."""
    log, ok, typed, rejected = validate_http_log(load(spark, data_dir, "web_requests"))
    good, _bad = write_with_quarantine(log, ok, typed, rejected, output_dir(spark, out_dir, "http_log_validate"))
    return good


def city_ranges(ranges: DataFrame) -> DataFrame:
    """Address ranges with a known city."""
    return ranges.where(F.col("city").isNotNull()).select("range1", "range2", "city")


def requests_per_city(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """(city, count) of (request, matching range) pairs."""
    # Invalid addresses form one NULL group, which the equi-join on bins drops.
    per_ip = log.select(ipv4_number("ip").alias("ip_num")).groupBy("ip_num").agg(F.count(F.lit(1)).alias("n"))
    joined = range_join(per_ip, city_ranges(ranges), "ip_num", "range1", "range2")
    return joined.groupBy("city").agg(F.sum("n").cast("long").alias("count"))


def requests_by_city(spark: SparkSession, data_dir: str, log_path: str | None = None, ranges_path: str | None = None) -> DataFrame:
    """Requests per city.  Paths may name pipe-separated text copies of the log and the range table."""
    log = read_pipe_files(spark, log_path, HTTP_LOG_SCHEMA) if log_path else load(spark, data_dir, "web_requests")
    ranges = read_pipe_files(spark, ranges_path, IP_RANGE_SCHEMA) if ranges_path else load(spark, data_dir, "ip_ranges")
    return requests_per_city(log, ranges)


def city_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city, hour, count) for valid requests, hour as 'yyyy-MM-dd HH'."""
    log = load(spark, data_dir, "web_requests")
    ts = http_time("timestamp")
    per_ip = log.select(ipv4_number("ip").alias("ip_num"), utc_hour_text(ts).alias("hour")).groupBy(
        "ip_num", "hour").agg(F.count(F.lit(1)).alias("n"))
    per_ip = per_ip.where(F.col("hour").isNotNull())
    joined = range_join(per_ip, city_ranges(load(spark, data_dir, "ip_ranges")), "ip_num", "range1", "range2")
    return joined.groupBy("city", "hour").agg(F.sum("n").cast("long").alias("count"))


def top_client_ips(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` valid client addresses with the most requests (ties by address), with rank and count.

    Counting is partial per partition, so the one address that sends a tenth
    of all traffic costs one row per partition; the top-k step is a bounded
    ``TakeOrderedAndProject``.
    """
    from pyspark.sql import Window

    log = load(spark, data_dir, "web_requests")
    counted = log.select("ip", ipv4_number("ip").alias("ip_num")).where(F.col("ip_num").isNotNull()).groupBy("ip").agg(
        F.count(F.lit(1)).alias("count"))
    top = counted.orderBy(F.col("count").desc(), F.col("ip").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("ip").asc())).cast("int").alias("rank"),
                      "ip", "count")


def web_sessions(spark: SparkSession, data_dir: str, pause_minutes: int = 30, log_path: str | None = None) -> DataFrame:
    """Visits of every client (address and user agent), which end after ``pause_minutes`` without a request.

    ``log_path`` may name a pipe-separated text copy of the log.
    """
    log = read_pipe_files(spark, log_path, HTTP_LOG_SCHEMA) if log_path else load(spark, data_dir, "web_requests")
    valid = log.select("ip", "agent", "domain", "url", http_time("timestamp").alias("time"), ipv4_number("ip").alias("number")).where("time is not null and number is not null")
    page = F.when(F.col("domain").isNotNull() & F.col("url").isNotNull(), F.struct("domain", "url"))
    return sessions(valid, ["ip", "agent"], "time", 60 * pause_minutes, page)


def domain_top_urls(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most requested URLs of every domain, with rank and count."""
    log = load(spark, data_dir, "web_requests").where(F.col("domain").isNotNull() & F.col("url").isNotNull())
    counted = log.groupBy("domain", "url").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_n_per_group(counted, "domain", [F.col("count").desc(), F.col("url").asc()], n)
    return ranked.select("domain", F.col("rank").cast("int").alias("rank"), "url", "count")


# Reference SQL (DuckDB dialect).

_VALID_IP_SQL = """
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
                  AND list_max(list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT))) <= 255
             THEN TRY_CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
                + TRY_CAST(string_split(ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num,
         CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
             THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S.%g') END AS ts
  FROM web_requests)
"""

REQUESTS_BY_CITY_SQL = _VALID_IP_SQL + """
SELECT g.city, count(*) AS count FROM r JOIN ip_ranges g ON r.ip_num BETWEEN g.range1 AND g.range2
WHERE r.ip_num IS NOT NULL AND g.city IS NOT NULL GROUP BY g.city
"""

CITY_HOURLY_REQUESTS_SQL = _VALID_IP_SQL + """
SELECT g.city, strftime(r.ts, '%Y-%m-%d %H') AS hour, count(*) AS count
FROM r JOIN ip_ranges g ON r.ip_num BETWEEN g.range1 AND g.range2
WHERE r.ip_num IS NOT NULL AND r.ts IS NOT NULL AND g.city IS NOT NULL GROUP BY 1, 2
"""

HTTP_LOG_VALIDATE_SQL = _VALID_IP_SQL + """
SELECT ts, ip, domain, url, agent, file, ip_num FROM r WHERE ts IS NOT NULL AND ip_num IS NOT NULL
"""

DOMAIN_TOP_URLS_SQL = """
WITH c AS (SELECT domain, url, count(*) AS count FROM web_requests WHERE domain IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY domain ORDER BY count DESC, url) AS INTEGER) AS rank FROM c)
SELECT domain, rank, url, count FROM r WHERE rank <= 3
"""

TOP_CLIENT_IPS_SQL = _VALID_IP_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER) AS rank, ip, count(*) AS count
FROM r WHERE ip_num IS NOT NULL GROUP BY ip ORDER BY count(*) DESC, ip LIMIT 10
"""

WEB_SESSIONS_SQL = _VALID_IP_SQL + """,
v AS (SELECT *, lag(ts) OVER c AS before FROM r WHERE ip_num IS NOT NULL AND ts IS NOT NULL WINDOW c AS (PARTITION BY ip, agent ORDER BY ts)),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR epoch_us(ts) - epoch_us(before) > 1800000000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY ip, agent ORDER BY ts) AS visit FROM v)
SELECT ip, agent, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(DISTINCT CASE WHEN domain IS NOT NULL AND url IS NOT NULL THEN {'d': domain, 'u': url} END) AS pages
FROM n GROUP BY ip, agent, visit
"""
