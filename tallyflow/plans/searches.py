"""Reports over streamed search logs that come in numbered deliveries, some rows of them late.

Every row is judged by the watermark of its own delivery: the latest event time
of all earlier deliveries, less the allowed delay.  The latest time of each
delivery is stored beside the job's output, so the judgement depends neither on
how files are grouped into micro-batches nor on where the stream was stopped.
Spark's own watermark follows micro-batches, one of them behind, and does not
tell which rows it dropped.

Each micro-batch stores what it adds to the counts under its batch id and
replaces it if it is replayed; the sum over all batches is the running total.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.net import ipv4_number
from tallyflow.functions.parsing import utc_date
from tallyflow.functions.text import tokens
from tallyflow.operators.relational import range_join
from tallyflow.plans.common import load
from tallyflow.plans.streams import SLIDE, WINDOW, Run, stored_output
from tallyflow.plans.weblog import city_ranges
from tallyflow.streaming import sinks
from tallyflow.streaming.sources import read_file_stream, stored_stream

SEARCH_LOG = "batch long, event_time timestamp, ip string, phrase string"


def with_watermark_of_delivery(rows: DataFrame, latest: DataFrame, delay: str) -> DataFrame:
    """``rows`` with ``watermark``, the latest time of all earlier deliveries less ``delay``; NULL for the first.

    latest: (batch, latest), one row or more per delivery so far.
    """
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.groupBy("batch").agg(F.max("latest").alias("latest"))
    marks = marks.select("batch", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    # One row per delivery, of which there are a few a day.
    return rows.join(F.broadcast(marks), "batch", "left")


def count_deliveries(spark: SparkSession, stream: DataFrame, run: Run, delay: str, added: Callable[[DataFrame], DataFrame], schema: T.StructType) -> DataFrame:
    """Run the stream to its end and return all that ``added`` made of the micro-batches."""
    marks = f"{run.base}/latest"

    def process(batch: DataFrame, number: int) -> None:
        timed = batch.where("event_time is not null")
        timed.groupBy("batch").agg(F.max("event_time").alias("latest")).write.mode("overwrite").parquet(f"{marks}/batch_id={number}")
        latest = spark.read.schema("batch long, latest timestamp, batch_id long").parquet(marks).where(F.col("batch_id") <= number)
        added(with_watermark_of_delivery(timed, latest, delay)).write.mode("overwrite").parquet(f"{run.out}/batch_id={number}")

    sinks.run_to_end(stream, run.checkpoint, process)
    return stored_output(spark, run.out, schema)


def search_stream(spark: SparkSession, data_dir: str, log_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The search log as a stream: Parquet files arriving in ``log_dir``, or the stored table."""
    return read_file_stream(spark, log_dir or stored_stream(data_dir, "search_log"), "parquet", SEARCH_LOG, max_files_per_trigger)


def requests_by_city_daily(spark: SparkSession, data_dir: str, delay: str = "24 hours", log_dir: str | None = None,
                           max_files_per_trigger: int | None = None, base: str | None = None) -> DataFrame:
    """Searches per city and UTC day; a row counts unless its day had ended by the watermark of its delivery."""
    run, ranges = Run(spark, "requests_by_city_daily", base), city_ranges(load(spark, data_dir, "ip_ranges"))

    def added(rows: DataFrame) -> DataFrame:
        day_end = F.timestamp_seconds((F.unix_date("day") + 1) * F.lit(86400).cast("long"))
        rows = rows.withColumn("day", utc_date("event_time")).where(F.col("watermark").isNull() | (day_end > F.col("watermark")))
        per_ip = rows.groupBy(ipv4_number("ip").alias("number"), "day").agg(F.count(F.lit(1)).alias("n"))
        return range_join(per_ip, ranges, "number", "range1", "range2").groupBy("city", "day").agg(F.sum("n").alias("count"))

    schema = T.StructType([T.StructField("city", T.StringType()), T.StructField("day", T.DateType()), T.StructField("count", T.LongType())])
    counts = count_deliveries(spark, search_stream(spark, data_dir, log_dir, max_files_per_trigger), run, delay, added, schema)
    return sinks.total_per_key(counts, ["city", "day"], "count")


def hot_words_sliding_watermarked(spark: SparkSession, data_dir: str, size: str = WINDOW, slide: str = SLIDE, delay: str = "2 hours",
                                  log_dir: str | None = None, max_files_per_trigger: int | None = None, base: str | None = None) -> DataFrame:
    """Searched words per sliding window: ``count`` in time, and ``late`` after the watermark had passed the window."""
    run = Run(spark, "hot_words_watermarked", base)

    def added(rows: DataFrame) -> DataFrame:
        words = rows.select("event_time", "watermark", F.explode(tokens("phrase")).alias("word")).select(F.window("event_time", size, slide).alias("w"), "word", "watermark")
        late = F.coalesce(F.col("w.end") <= F.col("watermark"), F.lit(False))
        return words.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word").agg(F.count_if(~late).alias("count"), F.count_if(late).alias("late"))

    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()), T.StructField("word", T.StringType()),
                           T.StructField("count", T.LongType()), T.StructField("late", T.LongType())])
    counts = count_deliveries(spark, search_stream(spark, data_dir, log_dir, max_files_per_trigger), run, delay, added, schema)
    return sinks.total_per_key(counts, ["window_start", "window_end", "word"], "count", "late")


# Reference SQL (DuckDB dialect): every delivery's watermark from the latest times of the earlier ones.

_MARKS_SQL = """
WITH m AS (SELECT batch, max(max(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM search_log WHERE event_time IS NOT NULL GROUP BY batch),
s AS (SELECT epoch_us(event_time) AS us, ip, phrase, epoch_us(latest) AS latest FROM search_log JOIN m USING (batch) WHERE event_time IS NOT NULL)
"""

REQUESTS_BY_CITY_DAILY_SQL = _MARKS_SQL + """,
v AS (SELECT us // 86400000000 AS d, latest, list_transform(string_split(ip, '.'), lambda x: TRY_CAST(x AS BIGINT)) AS p FROM s
      WHERE regexp_full_match(ip, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')),
n AS (SELECT d, p[1] * 16777216 + p[2] * 65536 + p[3] * 256 + p[4] AS number FROM v
      WHERE list_max(p) <= 255 AND (latest IS NULL OR (d + 1) * 86400000000 > latest - 86400000000))
SELECT city, CAST(make_timestamp(d * 86400000000) AS DATE) AS day, count(*) AS count
FROM n JOIN ip_ranges ON number BETWEEN range1 AND range2 WHERE city IS NOT NULL GROUP BY 1, 2
"""

HOT_WORDS_SLIDING_WATERMARKED_SQL = _MARKS_SQL + r""",
w AS (SELECT us // 10000000 - unnest([0, 1]) AS k, latest, phrase FROM s),
x AS (SELECT k, coalesce(k * 10000000 + 20000000 <= latest - 7200000000, false) AS late, unnest(regexp_split_to_array(phrase, '[ \t\n\x0B\f\r]+')) AS word FROM w)
SELECT make_timestamp(k * 10000000) AS window_start, make_timestamp(k * 10000000 + 20000000) AS window_end, word,
       count(*) FILTER (WHERE NOT late) AS count, count(*) FILTER (WHERE late) AS late FROM x WHERE word <> '' GROUP BY k, word
"""
