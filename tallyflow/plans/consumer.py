"""A consumer group over the message log that stores its next offsets in a table and resumes from them.

The offsets table holds (group, topic, partition, next_offset).  Each
non-empty batch is processed first and its next offsets are upserted
afterwards, so delivery is at least once: a stop between the two replays
that batch.  The batches come from a Structured Streaming query started at
the stored offsets, over Kafka or over messages stored as files.
Offsets-table versions are written as new folders, never modified in place.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.session import work_dir
from tallyflow.streaming import sinks
from tallyflow.streaming.sources import TOPIC_SCHEMA, read_topic
from tallyflow.streaming.segments import ordered_source, write_in_order
from tallyflow.streaming.state import versions

OFFSETS = T.StructType([
    T.StructField("group", T.StringType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("next_offset", T.LongType()),
])


def load_offsets(spark: SparkSession, store: str) -> DataFrame | None:
    """The newest committed offsets table, or None before the first commit."""
    v = versions(spark, store)
    if not v:
        return None
    return spark.read.schema(OFFSETS).parquet(f"{store}/version={v[-1]}")


def commit_offsets(spark: SparkSession, store: str, current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` by (group, topic, partition) as a new version."""
    v = versions(spark, store)
    nxt = (v[-1] + 1) if v else 0
    merged = current.alias("c").join(updates.alias("u"), ["group", "topic", "partition"], "full_outer").select(
        "group", "topic", "partition", F.coalesce(F.col("u.next_offset"), F.col("c.next_offset")).alias("next_offset"))
    merged.write.mode("overwrite").parquet(f"{store}/version={nxt}")
    return spark.read.schema(OFFSETS).parquet(f"{store}/version={nxt}")


def consume(spark: SparkSession, source: Mapping[str, str], topic: str, group: str, store: str,
            process: Callable[[DataFrame, int], None], initial: Mapping[int, int] | None = None,
            max_offsets: int = 1000, max_batches: int | None = None, checkpoint: str | None = None,
            partitions: Sequence[int] = ()) -> DataFrame:
    """Process ``topic`` from the stored offsets of ``group`` and return the offsets table at the end.

    On a fresh start (no committed offsets) ``initial`` seeds the table;
    partitions without a stored offset start from their earliest offset.
    A batch of stored messages spans ``max_offsets`` offsets per partition, one
    from Kafka has that many messages in all.  ``max_batches`` stops after that
    many batches of stored messages, as a stop of the consumer would; calling
    again resumes from the stored offsets.  Kafka must be told all ``partitions``
    of the topic; files need not.
    """
    stored = load_offsets(spark, store)
    if stored is None:
        rows = [(group, topic, int(p), int(o)) for p, o in (initial or {}).items()]
        stored = commit_offsets(spark, store, spark.createDataFrame(rows, OFFSETS), spark.createDataFrame([], OFFSETS))
    own = stored.where((F.col("group") == group) & (F.col("topic") == topic))
    if "kafka.bootstrap.servers" in source:
        start = {(topic, r["partition"]): r["next_offset"] for r in own.collect()}
        stream = read_topic(spark, [topic], source, start or "earliest", max_offsets, {topic: partitions})
        checkpoint = checkpoint or f"{store}-checkpoint"
    else:
        folder = work_dir(spark, "consumer")
        if not _next_messages(spark, source, topic, own, max_offsets, max_batches, f"{folder}/segments"):
            return stored
        stream = read_topic(spark, [topic], ordered_source(f"{folder}/segments"), max_per_trigger=1)
        checkpoint = f"{folder}/checkpoint"

    def each(batch: DataFrame, _: int) -> None:
        if batch.isEmpty():
            return
        process(batch, len(versions(spark, store)))
        nexts = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")).select(
            F.lit(group).alias("group"), "topic", F.col("partition").cast("int"), "next_offset")
        commit_offsets(spark, store, load_offsets(spark, store), nexts)

    sinks.run_to_end(stream, checkpoint, each)
    return load_offsets(spark, store)


def _next_messages(spark: SparkSession, source: Mapping[str, str], topic: str, offsets: DataFrame, max_offsets: int, max_batches: int | None, path: str) -> bool:
    """Store the messages from the offsets on as files of one batch each; whether there are any."""
    log = spark.read.schema(TOPIC_SCHEMA).options(**{k: v for k, v in source.items() if k != "path"}).parquet(source["path"]).where(F.col("topic") == topic)
    # One row per partition.
    starts = log.groupBy("partition").agg(F.min("offset").alias("_first")).join(offsets.select("partition", "next_offset"), "partition", "left")
    starts = F.broadcast(starts.select("partition", F.coalesce("next_offset", "_first").alias("_start")))
    left = log.join(starts, "partition").where(F.col("offset") >= F.col("_start"))
    left = left.select(*TOPIC_SCHEMA.fieldNames(), F.floor((F.col("offset") - F.col("_start")) / max_offsets).alias("segment"))
    if max_batches is not None:
        last = left.select("segment").distinct().orderBy("segment").limit(max_batches).agg(F.max("segment")).first()[0]
        left = left.where(F.col("segment") <= F.lit(last))
    if left.isEmpty():
        return False
    write_in_order(left, path)
    return True


# Stored starting offsets of the telemetry topic for group g1, by partition.
RESUME_START = {0: 0, 1: 100, 2: 200}


def topic_resume(spark: SparkSession, data_dir: str, group: str = "g1", topic: str = "bus_telemetry",
                 initial: Mapping[int, int] = RESUME_START, max_offsets: int = 2000, source=None) -> DataFrame:
    """Consume the telemetry topic as group g1, stop after one batch, resume to the end; returns the offsets table.

    Every batch's message count is written next to the offsets store.
    """
    from tallyflow.streaming.sources import message_log

    base = work_dir(spark, "topic_resume")
    store = f"{base}/offsets"
    source = source or message_log(data_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count(F.lit(1)).alias("count")).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{base}/counts/batch={batch_id}")

    consume(spark, source, topic, group, store, process, initial, max_offsets, max_batches=1)
    final = consume(spark, source, topic, group, store, process, initial, max_offsets)
    return final.select("group", "topic", "partition", "next_offset")


# Reference SQL (DuckDB dialect): the offsets table after reading the topic to its end.
TOPIC_RESUME_SQL = """
WITH s(partition, start) AS (VALUES (0, 0), (1, 100), (2, 200)),
p AS (SELECT partition, max("offset") + 1 AS top FROM topic_messages WHERE topic = 'bus_telemetry' GROUP BY partition),
a AS (SELECT coalesce(p.partition, s.partition) AS partition, greatest(coalesce(s.start, 0), coalesce(p.top, 0)) AS next_offset
      FROM p FULL OUTER JOIN s ON p.partition = s.partition)
SELECT 'g1' AS "group", 'bus_telemetry' AS topic, CAST(partition AS INTEGER) AS partition, CAST(next_offset AS BIGINT) AS next_offset FROM a
"""
