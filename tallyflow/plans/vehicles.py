"""Vehicle reports from telemetry messages: the latest position of each, and its day in figures.

A message is comma-separated text; field 1 is the SIM number, 4 the position
'longitude_latitude', 5 the speed, 7 the odometer reading and 8 the time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.parsing import second_time, utc_date
from tallyflow.plans.common import load
from tallyflow.plans.streams import Run, run_update_aggregation
from tallyflow.streaming.sources import message_log, read_topic

TOPIC = "bus_telemetry"
NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def telemetry(messages: DataFrame) -> DataFrame:
    """(sim_num, time, position, speed, mileage) of messages with a SIM number and a real time; the last three as text."""
    # Behind a generator, the value is split once, whatever is asked of its fields.
    f = messages.select(F.inline(F.array(F.struct(F.split(F.col("value").cast("string"), ",", -1).alias("f")))))
    field = lambda n: F.get("f", F.lit(n))
    rows = f.select(field(1).alias("sim_num"), second_time(field(8)).alias("time"), field(4).alias("position"), field(5).alias("speed"), field(7).alias("mileage"))
    return rows.where((F.col("sim_num") != "") & F.col("time").isNotNull())


def vehicle_latest_positions(spark: SparkSession, data_dir: str, source: Mapping[str, str] | None = None, base: str | None = None,
                             max_per_trigger: int | None = None) -> DataFrame:
    """Latest position of every vehicle while messages arrive as a stream, however late and often they come.

    The greatest (time, longitude, latitude) per vehicle is kept in the stream's
    checkpointed state: one row per vehicle.
    """
    run = Run(spark, "vehicle_positions", base)
    rows = telemetry(read_topic(spark, [TOPIC], source or message_log(data_dir), max_per_trigger=max_per_trigger))
    rows = rows.where(F.col("position").rlike(rf"\A-?{NUMBER}_-?{NUMBER}\z"))
    degrees = lambda n: F.split("position", "_")[n].cast("double")
    newest = rows.groupBy("sim_num").agg(F.max(F.struct("time", degrees(0).alias("longitude"), degrees(1).alias("latitude"))).alias("at"))
    schema = T.StructType([T.StructField("sim_num", T.StringType()), T.StructField("time", T.TimestampType()),
                           T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType())])
    return run_update_aggregation(spark, newest.select("sim_num", "at.*"), ["sim_num"], run, schema)


def vehicle_daily_report(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """First and last time, distance and top speed of every vehicle and day; unreadable speeds and readings are left out.

    ``log_path`` may name Parquet files of messages with Kafka's columns.
    """
    messages = spark.read.parquet(log_path) if log_path else load(spark, data_dir, "topic_messages")
    number: Column = lambda c: F.when(F.col(c).rlike(rf"\A{NUMBER}\z"), F.col(c).try_cast("double"))
    rows = telemetry(messages.where(F.col("topic") == TOPIC)).select("sim_num", utc_date("time").alias("day"), "time", number("speed").alias("speed"), number("mileage").alias("reading"))
    return rows.groupBy("sim_num", "day").agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"),
                                              (F.max("reading") - F.min("reading")).alias("distance"), F.max("speed").alias("top_speed"))


# Reference SQL (DuckDB dialect).

_TELEMETRY_SQL = """
WITH s AS (SELECT string_split(decode(value), ',') AS f FROM topic_messages WHERE topic = 'bus_telemetry'),
t AS (SELECT f[2] AS sim_num, try_strptime(f[9], '%Y-%m-%d %H:%M:%S') AS time, f[5] AS position, f[6] AS speed, f[8] AS mileage FROM s
      WHERE regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND f[2] <> ''),
v AS (SELECT * FROM t WHERE time IS NOT NULL)
"""

VEHICLE_LATEST_POSITIONS_SQL = _TELEMETRY_SQL + """,
p AS (SELECT sim_num, time, CAST(string_split(position, '_')[1] AS DOUBLE) AS longitude, CAST(string_split(position, '_')[2] AS DOUBLE) AS latitude FROM v
      WHERE regexp_full_match(position, '-?[0-9]+([.][0-9]+)?_-?[0-9]+([.][0-9]+)?'))
SELECT sim_num, time, longitude, latitude FROM p
QUALIFY row_number() OVER (PARTITION BY sim_num ORDER BY time DESC, longitude DESC, latitude DESC) = 1
"""

VEHICLE_DAILY_REPORT_SQL = _TELEMETRY_SQL + """,
n AS (SELECT *, CASE WHEN regexp_full_match(speed, '[0-9]+([.][0-9]+)?') THEN CAST(speed AS DOUBLE) END AS s,
                CASE WHEN regexp_full_match(mileage, '[0-9]+([.][0-9]+)?') THEN CAST(mileage AS DOUBLE) END AS m FROM v)
SELECT sim_num, CAST(time AS DATE) AS day, min(time) AS first_time, max(time) AS last_time, max(m) - min(m) AS distance, max(s) AS top_speed FROM n GROUP BY 1, 2
"""
