"""Advertising reports: most-clicked ads per province (and hour), impressions and clicks per ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.parsing import (
    ad_request_time, decimal_long, digits_long, epoch_date, request_resource, second_param, whitespace_fields,
)
from tallyflow.functions.text import tokens
from tallyflow.operators.relational import approx_distinct, concat_by, count_by, top_n_per_group
from tallyflow.plans.common import load, output_dir, write_with_quarantine
from tallyflow.sources.files import read_lines

AD_REQUEST_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()), T.StructField("day", T.StringType()),
    T.StructField("time", T.StringType()), T.StructField("uri", T.StringType()),
])


def click_fields(lines: DataFrame, col: str = "line") -> DataFrame:
    """(time, province, city, user, ad_id) as text for lines with at least five whitespace fields."""
    f = whitespace_fields(col)
    return lines.select(f.alias("_f")).where(F.size("_f") >= 5).select(
        F.col("_f")[0].alias("time"), F.col("_f")[1].alias("province"), F.col("_f")[2].alias("city"),
        F.col("_f")[3].alias("user"), F.col("_f")[4].alias("ad_id"),
    )


def top_ads(clicks: DataFrame, by: list[str], n: int = 3) -> DataFrame:
    """The ``n`` most-clicked ad ids per group, joined with ':' best first (count desc, then id as text)."""
    return rank_ads(count_by(clicks, *by, "ad_id"), by, n)


def rank_ads(counted: DataFrame, by: list[str], n: int = 3) -> DataFrame:
    """``top_ads`` from per-(group, ad_id) click counts in a ``count`` column."""
    ranked = top_n_per_group(counted, by, [F.col("count").desc(), F.col("ad_id").asc()], n)
    return concat_by(ranked, by, "ad_id", sep=":", order="rank", name="top_ads")


def top_ads_by_province(spark: SparkSession, data_dir: str, n: int = 3, lines: DataFrame | None = None) -> DataFrame:
    """Three most-clicked ads of every province, from the raw click log read as text lines."""
    lines = lines if lines is not None else read_lines(spark, f"{data_dir}/ad_clicks.parquet", fmt="parquet", column="line")
    return top_ads(click_fields(lines, "value"), ["province"], n).select("province", "top_ads")


def top_ads_by_province_hour(spark: SparkSession, data_dir: str, n: int = 3, lines: DataFrame | None = None) -> DataFrame:
    """Three most-clicked ads of every province for each UTC hour of the day, all days pooled."""
    lines = lines if lines is not None else read_lines(spark, f"{data_dir}/ad_clicks.parquet", fmt="parquet", column="line")
    clicks = click_fields(lines, "value")
    ms = decimal_long("time")
    # Hour of day in UTC straight from the epoch milliseconds, independent of the session time zone.
    clicks = clicks.where(ms.isNotNull()).withColumn("hour", F.pmod(F.floor(ms / 3600000), F.lit(24)).cast("int"))
    return top_ads(clicks, ["hour", "province"], n).select("hour", "province", "top_ads")


def parse_clicks(lines: DataFrame, col: str = "line"):
    """Split click lines; returns the split frame, the acceptance test and the typed columns."""
    f = whitespace_fields(col)
    parsed = lines.select(F.col(col).alias("line"), f.alias("_f"))
    ts_ms = decimal_long(F.get(F.col("_f"), 0))
    ad = decimal_long(F.get(F.col("_f"), 4))
    ok = (F.size("_f") >= 5) & ts_ms.isNotNull() & ad.isNotNull()
    typed = [
        # Milliseconds beyond the range of timestamps stay accepted, without a time.
        F.when(F.abs(ts_ms) <= 9_223_372_036_854_775, F.timestamp_millis(ts_ms)).alias("ts"), F.get(F.col("_f"), 1).alias("province"),
        F.get(F.col("_f"), 2).alias("city"), F.get(F.col("_f"), 3).alias("user_id"), ad.alias("ad_id"),
    ]
    return parsed, ok, typed


def ad_clicks_parse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed clicks (ts, province, city, user_id, ad_id); unreadable lines go to a quarantine table."""
    parsed, ok, typed = parse_clicks(load(spark, data_dir, "ad_clicks"))
    good, _bad = write_with_quarantine(parsed, ok, typed, [F.col("line")], output_dir(spark, out_dir, "ad_clicks_parse"))
    return good


def parse_ad_requests(df: DataFrame) -> DataFrame:
    """(level, ts, resource, ad_id) of ad request rows; malformed parts are NULL."""
    return df.select(
        "level", ad_request_time("day", "time").alias("ts"), request_resource("uri").alias("resource"),
        decimal_long(second_param("uri", "adid")).alias("ad_id"),
    )


def ad_requests_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ad requests: level, time, resource and ad id."""
    return parse_ad_requests(load(spark, data_dir, "ad_requests"))


def ad_performance(requests: DataFrame) -> DataFrame:
    """(ad_id, imp, click): impressions and clicks per ad in one grouping over the combined logs."""
    parsed = parse_ad_requests(requests).where(F.col("ad_id").isNotNull() & F.col("resource").isin("imp", "click"))
    return parsed.groupBy("ad_id").agg(
        F.count_if(F.col("resource") == "imp").alias("imp"), F.count_if(F.col("resource") == "click").alias("click")
    )


def ad_impressions_clicks(spark: SparkSession, data_dir: str, paths: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Impressions and clicks per ad.  ``paths`` may name separate impression and click logs.

    Text logs are read as space-separated files with the declared request schema.
    """
    if paths is None:
        frames = [load(spark, data_dir, "ad_requests")]
    elif fmt == "parquet":
        frames = [spark.read.schema(AD_REQUEST_SCHEMA).parquet(p) for p in paths]
    else:
        frames = [spark.read.schema(AD_REQUEST_SCHEMA).csv(p, sep=" ") for p in paths]
    combined = frames[0]
    for f in frames[1:]:
        combined = combined.unionByName(f)
    return ad_performance(combined)


def approx_ad_unique_users(spark: SparkSession, data_dir: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct users per ad, from sketches of at most 2**log_size slots that stay small for rare ads."""
    clicks = click_fields(load(spark, data_dir, "ad_clicks"), "line")
    return clicks.groupBy("ad_id").agg(approx_distinct("user", log_size).alias("approx_users"))


def dated_clicks(lines: DataFrame, col: str = "line") -> DataFrame:
    """(line, day, user, ad) of click lines; day is NULL if the time is unreadable, user and ad if fields are missing."""
    f = lines.select(F.col(col).alias("line"), F.inline(F.array(F.struct(tokens(col).alias("f")))))
    whole = F.size("f") >= 5
    return f.select("line", F.when(whole, epoch_date(F.get("f", F.lit(0)))).alias("day"), F.when(whole, F.get("f", F.lit(3))).alias("user"),
                    F.when(whole, digits_long(F.get("f", F.lit(4)))).alias("ad"))


def ad_daily_report(spark: SparkSession, data_dir: str, impressions_path: str | None = None, clicks_path: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Impressions, clicks, users who clicked and click-through rate per ad and day, from two separate logs.

    The paths may name text copies of the space-separated request log and of
    the click log.  Click lines that cannot be read go unchanged to the
    quarantine part of ``out_dir``.
    """
    shown = spark.read.schema(AD_REQUEST_SCHEMA).csv(impressions_path, sep=" ") if impressions_path else load(spark, data_dir, "ad_requests")
    day = F.when(F.col("day").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("day", "yyyy-MM-dd"))
    shown = shown.where(F.col("uri").startswith("requestURI:/imp?")).select(day.alias("day"), digits_long(second_param("uri", "adid")).alias("ad_id"))
    shown = shown.where("day is not null and ad_id is not null").groupBy("day", "ad_id").agg(F.count(F.lit(1)).alias("impressions"))

    lines = read_lines(spark, clicks_path).withColumnRenamed("value", "line") if clicks_path else load(spark, data_dir, "ad_clicks")
    good, _bad = write_with_quarantine(dated_clicks(lines), F.col("day").isNotNull() & F.col("ad").isNotNull(), [F.col("day"), F.col("ad").alias("ad_id"), F.col("user")],
                                       [F.col("line")], output_dir(spark, out_dir, "ad_daily_report"))
    clicked = good.groupBy("day", "ad_id", "user").agg(F.count(F.lit(1)).alias("n")).groupBy("day", "ad_id").agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("users"))
    both = shown.join(clicked, ["day", "ad_id"], "full_outer").na.fill(0, ["impressions", "clicks", "users"])
    return both.select("day", "ad_id", "impressions", "clicks", "users", F.try_divide(F.col("clicks").cast("double"), F.col("impressions")).alias("rate"))


def ad_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who click again on each day after their first click, per day of the first click.

    Clicks are reduced to one row per user and day before users are put in
    order, so a busy user costs a row per day.
    """
    days = dated_clicks(load(spark, data_dir, "ad_clicks")).where("day is not null").select("user", "day").distinct()
    cohort = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user")))
    back = cohort.groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_after")).agg(F.count(F.lit(1)).alias("users"))
    # Everyone is there on the first day, so no later day has more users.
    return back.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("cohort_day")))


# Reference SQL (DuckDB dialect) over the stored tables, used to test the jobs above.

_CLICK_FIELDS_SQL = """
WITH s AS (SELECT regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f FROM ad_clicks),
v AS (SELECT f[1] AS time, f[2] AS province, f[3] AS city, f[4] AS "user", f[5] AS ad_id FROM s WHERE len(f) >= 5)
"""

TOP_ADS_BY_PROVINCE_SQL = _CLICK_FIELDS_SQL + """,
c AS (SELECT province, ad_id, count(*) AS n FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY province ORDER BY n DESC, ad_id) AS rk FROM c)
SELECT province, string_agg(ad_id, ':' ORDER BY rk) AS top_ads FROM r WHERE rk <= 3 GROUP BY province
"""

TOP_ADS_BY_PROVINCE_HOUR_SQL = _CLICK_FIELDS_SQL + """,
h AS (SELECT CAST(hour(epoch_ms(TRY_CAST(time AS BIGINT))) AS INTEGER) AS hour, province, ad_id FROM v
      WHERE regexp_full_match(time, '[+-]?[0-9]+') AND TRY_CAST(time AS BIGINT) IS NOT NULL),
c AS (SELECT hour, province, ad_id, count(*) AS n FROM h GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY hour, province ORDER BY n DESC, ad_id) AS rk FROM c)
SELECT hour, province, string_agg(ad_id, ':' ORDER BY rk) AS top_ads FROM r WHERE rk <= 3 GROUP BY hour, province
"""

AD_CLICKS_PARSE_SQL = """
WITH s AS (SELECT regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f FROM ad_clicks)
SELECT make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS ts, f[2] AS province, f[3] AS city, f[4] AS user_id,
       TRY_CAST(f[5] AS BIGINT) AS ad_id
FROM s
WHERE len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[5], '[+-]?[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""

_AD_REQUESTS_SQL = """
WITH p AS (
  SELECT level, day, time, uri,
         CASE WHEN starts_with(uri, 'requestURI:/') THEN regexp_extract(uri, '^requestURI:/([^?]*)', 1) END AS resource,
         list_filter(string_split(CASE WHEN strpos(uri, '?') > 0 THEN substr(uri, strpos(uri, '?') + 1) END, '&'),
                     lambda x: starts_with(x, 'adid='))[2] AS adid_param
  FROM ad_requests),
q AS (SELECT *, CASE WHEN regexp_full_match(substr(adid_param, 6), '[+-]?[0-9]+') THEN TRY_CAST(substr(adid_param, 6) AS BIGINT) END AS ad_id FROM p)
"""

AD_REQUESTS_PARSE_SQL = _AD_REQUESTS_SQL + """
SELECT level,
       CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND regexp_full_match(time, '[0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}')
            THEN try_strptime(day || ' ' || time, '%Y-%m-%d %H:%M:%S,%g') END AS ts,
       resource, ad_id
FROM q
"""

AD_IMPRESSIONS_CLICKS_SQL = _AD_REQUESTS_SQL + """
SELECT ad_id, count(*) FILTER (WHERE resource = 'imp') AS imp, count(*) FILTER (WHERE resource = 'click') AS click
FROM q WHERE ad_id IS NOT NULL AND resource IN ('imp', 'click') GROUP BY ad_id
"""

_DATED_CLICKS_SQL = r"""
WITH s AS (SELECT line, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS f FROM ad_clicks),
k AS (SELECT f[4] AS "user", CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS ad_id,
             CASE WHEN regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) < 253402300800000
                  THEN CAST(make_timestamp(TRY_CAST(f[1] AS BIGINT) * 1000) AS DATE) END AS day FROM s WHERE len(f) >= 5)
"""

AD_DAILY_REPORT_SQL = _DATED_CLICKS_SQL + """,
p AS (SELECT day, substr(list_filter(string_split(substr(uri, strpos(uri, '?') + 1), '&'), lambda x: starts_with(x, 'adid='))[2], 6) AS ad
      FROM ad_requests WHERE starts_with(uri, 'requestURI:/imp?')),
i AS (SELECT TRY_CAST(day AS DATE) AS day, TRY_CAST(ad AS BIGINT) AS ad_id, count(*) AS impressions FROM p
      WHERE regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL
        AND regexp_full_match(ad, '[0-9]+') AND TRY_CAST(ad AS BIGINT) IS NOT NULL GROUP BY 1, 2),
c AS (SELECT day, ad_id, count(*) AS clicks, count(DISTINCT "user") AS users FROM k WHERE day IS NOT NULL AND ad_id IS NOT NULL GROUP BY 1, 2)
SELECT day, ad_id, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, coalesce(users, 0) AS users,
       coalesce(clicks, 0) / impressions AS rate
FROM i FULL JOIN c USING (day, ad_id)
"""

AD_USER_RETENTION_SQL = _DATED_CLICKS_SQL + """,
d AS (SELECT DISTINCT "user", day FROM k WHERE day IS NOT NULL),
f AS (SELECT "user", min(day) AS cohort_day FROM d GROUP BY 1),
r AS (SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS users FROM d JOIN f USING ("user") GROUP BY 1, 2)
SELECT r.*, r.users / z.users AS share FROM r JOIN r z ON r.cohort_day = z.cohort_day AND z.days_after = 0
"""
