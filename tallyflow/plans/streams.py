"""Stream jobs over the message log, click logs, request logs and text folders.

Each job starts a Structured Streaming query with a checkpoint, runs it
until the available input is consumed (``availableNow``), and returns the
job's output as a batch frame read back from its sink.  Running the same
job again with the same checkpoint resumes where it stopped; outputs are
written per batch id and replaced when a batch is replayed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyflow.functions.net import ipv4_number
from tallyflow.functions.parsing import TELEMETRY_FIELDS, comma_fields, reformat_marked, strict_long
from tallyflow.functions.text import tokens
from tallyflow.operators.relational import broadcast_if_small, range_join
from tallyflow.operators.text import word_count
from tallyflow.plans.ads import click_fields, rank_ads
from tallyflow.plans.common import load
from tallyflow.plans.weblog import HTTP_LOG_SCHEMA, city_ranges
from tallyflow.session import work_dir
from tallyflow.sources import jdbc
from tallyflow.streaming import sinks
from tallyflow.streaming.sources import TOPIC_SCHEMA, decode, message_log, read_file_stream, read_line_stream, read_topic, stored_stream
from tallyflow.streaming.segments import add_segments, ordered_source
from tallyflow.streaming.state import path_exists, running_counts

ALL_TOPICS = ("bus_telemetry", "marked_log", "word_lines", "numbers")
WINDOW = "20 seconds"
SLIDE = "10 seconds"


class Run:
    """Folders of one stream job: its checkpoint and its output."""

    def __init__(self, spark: SparkSession, purpose: str, base: str | None = None):
        self.base = (base or work_dir(spark, purpose)).rstrip("/")
        self.checkpoint = f"{self.base}/checkpoint"
        self.out = f"{self.base}/out"


def stored_output(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Rows written by a batch-folder sink, without the batch id (empty when nothing was written)."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def _topic(spark: SparkSession, data_dir: str, source: Mapping[str, str] | None, topics=ALL_TOPICS, start="earliest",
           max_per_trigger: int | None = None, partitions: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    return read_topic(spark, list(topics) if topics else None, source or message_log(data_dir), start, max_per_trigger, partitions)


def _lines(spark: SparkSession, data_dir: str, source=None, topic: str = "word_lines") -> DataFrame:
    return decode(_topic(spark, data_dir, source, [topic])).select("timestamp", "partition", "offset", "value")


# --- message log ---------------------------------------------------------------------

DECODED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.StringType()),
])


def topic_decode(spark: SparkSession, data_dir: str, source=None, base: str | None = None) -> DataFrame:
    """Every message of the four topics from the earliest offset, key and value as text."""
    run = Run(spark, "topic_decode", base)
    stream = decode(_topic(spark, data_dir, source)).select(*DECODED.fieldNames())
    sinks.run_to_end(stream, run.checkpoint, sinks.batch_folder_writer(run.out))
    return stored_output(spark, run.out, DECODED)


# Start offsets of the telemetry topic, inclusive, by partition.
TELEMETRY_START = {0: 1000, 1: 0, 2: 200}


def topic_from_offsets(spark: SparkSession, data_dir: str, topic: str = "bus_telemetry",
                       start: Mapping[int, int] = TELEMETRY_START, source=None, base: str | None = None,
                       partitions: Sequence[int] = ()) -> DataFrame:
    """Messages of one topic from given inclusive offsets per partition (unlisted: earliest).

    Kafka must be told all ``partitions`` of the topic; stored messages need not.
    """
    run = Run(spark, "topic_from_offsets", base)
    s = _topic(spark, data_dir, source, [topic], {(topic, int(p)): o for p, o in start.items()}, partitions={topic: partitions})
    stream = s.select("partition", "offset", F.col("value").cast("string").alias("value"))
    sinks.run_to_end(stream, run.checkpoint, sinks.batch_folder_writer(run.out))
    schema = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                           T.StructField("value", T.StringType())])
    return stored_output(spark, run.out, schema)


BATCH_COUNTS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("count", T.LongType())])


def topic_batch_counts(spark: SparkSession, data_dir: str, source=None, base: str | None = None,
                       max_per_trigger: int | None = None, topics: Sequence[str] | None = ALL_TOPICS) -> DataFrame:
    """(batch_id, count) for every non-empty micro-batch of these topics, or of all stored messages."""
    run = Run(spark, "topic_batch_counts", base)

    def process(batch: DataFrame, batch_id: int) -> None:
        # One number a message, which takes next to no room in a file; counting them here would cost every batch a shuffle.
        batch.select(F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite").parquet(f"{run.out}/batch={batch_id}")

    sinks.run_to_end(_topic(spark, data_dir, source, topics, max_per_trigger=max_per_trigger), run.checkpoint, process)
    messages = stored_output(spark, run.out, T.StructType(BATCH_COUNTS.fields[:1]))
    return messages.groupBy("batch_id").agg(F.count(F.lit(1)).alias("count"))


def topic_batch_counts_bounded(spark: SparkSession, data_dir: str, max_messages: int = 2000, source: Mapping[str, str] | None = None,
                               base: str | None = None) -> DataFrame:
    """(batch_id, count) of the whole log when a trigger reads ``max_messages`` messages at most, over all partitions.

    Kafka takes this as its own limit.  Stored messages are first cut into files
    of that many, kept under ``base``; a later run adds what has come since.
    """
    if source and "kafka.bootstrap.servers" in source:
        return topic_batch_counts(spark, data_dir, source, base, max_messages)
    source = {**(source or message_log(data_dir))}
    base = Run(spark, "bounded_counts", base).base
    log = spark.read.schema(TOPIC_SCHEMA).options(**{k: v for k, v in source.items() if k != "path"}).parquet(source["path"])
    add_segments(log, f"{base}/segments", max_messages)
    return topic_batch_counts(spark, data_dir, ordered_source(f"{base}/segments"), base, 1, None)


RANGES = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
])


def offset_ranges(batch: DataFrame) -> DataFrame:
    """(topic, partition, from_offset, until_offset) read in one batch; until is exclusive."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    )


def topic_offset_ranges(spark: SparkSession, data_dir: str, source=None, base: str | None = None,
                        max_per_trigger: int | None = None) -> DataFrame:
    """(batch_id, topic, partition, from_offset, until_offset) for every partition read in each micro-batch."""
    run = Run(spark, "topic_offset_ranges", base)

    def process(batch: DataFrame, batch_id: int) -> None:
        offset_ranges(batch).select(F.lit(batch_id).cast("long").alias("batch_id"), "*").write.mode("overwrite").parquet(
            f"{run.out}/batch={batch_id}")

    sinks.run_to_end(_topic(spark, data_dir, source, max_per_trigger=max_per_trigger), run.checkpoint, process)
    return stored_output(spark, run.out, RANGES)


# --- publishing to topics ------------------------------------------------------------------


def write_topic(df: DataFrame, topic: str, sink: Mapping[str, str]) -> None:
    """Write ``key`` and ``value`` columns as messages of ``topic``.

    ``sink`` holds Kafka producer options (``kafka.bootstrap.servers`` …) or
    ``path``: a folder that stores each topic's messages as Parquet.
    """
    if "kafka.bootstrap.servers" in sink:
        writer = df.select("key", "value").write.format("kafka").option("topic", topic)
        for k, v in sink.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        df.select("key", "value").write.mode("append").parquet(f"{sink['path']}/topic={topic}")


def read_published(spark: SparkSession, sink: Mapping[str, str], topic: str) -> DataFrame:
    """Messages stored by :func:`write_topic` in a folder-backed topic."""
    return spark.read.parquet(f"{sink['path']}/topic={topic}")


def long_key(col) -> object:
    """An 8-byte big-endian two's-complement encoding of a long column."""
    return F.unhex(F.lpad(F.hex(col.cast("long")), 16, "0"))


def publish_lines(df: DataFrame, topic: str, sink: Mapping[str, str], line: str = "line", number: str | None = None,
                  order: Sequence | None = None) -> DataFrame:
    """Publish one message per line, keyed by its zero-based line number as an 8-byte long.

    With ``number`` the key is that 1-based column minus one; otherwise lines
    are numbered in ``order`` by a range-partitioned sort with per-partition
    offsets, so no single task numbers the whole input.  Returns the messages.
    """
    from tallyflow.operators.relational import global_positions

    if number is None:
        df = global_positions(df, list(order or [F.col(line)]), "_line_number")
        number = "_line_number"
    messages = df.select(long_key(F.col(number) - 1).alias("key"), F.col(line).cast("binary").alias("value"))
    write_topic(messages, topic, sink)
    return messages


def access_log_publish(spark: SparkSession, data_dir: str, topic: str = "cdn_lines", sink: Mapping[str, str] | None = None) -> DataFrame:
    """Publish every distinct CDN log line, keyed by its zero-based line number; returns the messages."""
    sink = sink or {"path": work_dir(spark, "published")}
    lines = load(spark, data_dir, "access_log").dropDuplicates(["file", "line_no"])
    messages = publish_lines(lines, topic, sink, "line", "line_no")
    if "path" not in sink:
        return messages.select("key", F.col("value").cast("string").alias("value"))
    return read_published(spark, sink, topic).select("key", F.col("value").cast("string").alias("value"))


def marked_log_reformat(spark: SparkSession, data_dir: str, source=None, sink: Mapping[str, str] | None = None,
                        out_topic: str = "formatted_log", base: str | None = None) -> DataFrame:
    """Reformat 'marked_log' messages into pipe-separated messages with NULL key on ``out_topic``."""
    run = Run(spark, "marked_log_reformat", base)
    sink = sink or {"path": run.out}
    stream = decode(_topic(spark, data_dir, source, ["marked_log"])).select(
        F.lit(None).cast("binary").alias("key"), reformat_marked("value").cast("binary").alias("value")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        if "kafka.bootstrap.servers" in sink:
            write_topic(batch, out_topic, sink)
        else:
            batch.write.mode("overwrite").parquet(f"{sink['path']}/topic={out_topic}/batch={batch_id}")

    sinks.run_to_end(stream, run.checkpoint, process)
    schema = T.StructType([T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])
    return stored_output(spark, f"{sink['path']}/topic={out_topic}", schema).select(F.col("value").cast("string").alias("value"))


TELEMETRY = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
                         + [T.StructField(n, T.StringType()) for n in TELEMETRY_FIELDS])


def telemetry_fields(stream: DataFrame) -> DataFrame:
    """Partition, offset and the fifteen comma-separated telemetry fields of each message."""
    return stream.select("partition", "offset", *comma_fields(F.col("value").cast("string")))


def telemetry_ingest(spark: SparkSession, data_dir: str, source=None, base: str | None = None) -> DataFrame:
    """Fifteen named text fields of every telemetry message."""
    run = Run(spark, "telemetry_ingest", base)
    stream = telemetry_fields(_topic(spark, data_dir, source, ["bus_telemetry"]))
    sinks.run_to_end(stream, run.checkpoint, sinks.batch_folder_writer(run.out))
    return stored_output(spark, run.out, TELEMETRY)


def telemetry_positions_jdbc(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "positions",
                             source=None, base: str | None = None) -> DataFrame:
    """Append (lg_lat, deploy_num, batch_id) per telemetry message to a database table; returns the table.

    Delivery is at least once: a replayed batch appends again under the same
    batch id, which lets readers drop the repeat.
    """
    run = Run(spark, "telemetry_positions", base)
    url = url or embedded_database_url(run.base)
    stream = telemetry_fields(_topic(spark, data_dir, source, ["bus_telemetry"])).select(
        F.col("lglat").alias("lg_lat"), F.col("deployNum").alias("deploy_num"))
    sinks.run_to_end(stream, run.checkpoint, sinks.jdbc_batch_writer(url, table))
    return jdbc.read_jdbc(spark, url, query=f'SELECT "lg_lat", "deploy_num", "batch_id" FROM {table}')


def embedded_database_url(base: str) -> str:
    """An in-memory embedded database private to this JVM, named after a run folder; local sessions only."""
    master = SparkSession.active().sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("pass the url of a database that every executor can reach")
    name = base.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
    return f"jdbc:derby:memory:{name};create=true"


# --- number stream -------------------------------------------------------------------------------

HISTOGRAM = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("remainder", T.IntegerType()),
                          T.StructField("count", T.LongType())])


def modulo_histogram(df: DataFrame, col: str, m: int = 10) -> DataFrame:
    """Count of numbers per non-negative remainder modulo ``m``."""
    return df.groupBy(F.pmod(F.col(col), F.lit(m)).cast("int").alias("remainder")).agg(F.count(F.lit(1)).alias("count"))


def _numbers(spark: SparkSession, data_dir: str, source=None) -> DataFrame:
    return _lines(spark, data_dir, source, "numbers").withColumn("n", strict_long("value"))


def number_modulo_histogram(spark: SparkSession, data_dir: str, m: int = 10, source=None, base: str | None = None) -> DataFrame:
    """(batch_id, remainder, count) of the number stream's values modulo ``m``, per micro-batch."""
    run = Run(spark, "number_modulo_histogram", base)

    def process(batch: DataFrame, batch_id: int) -> None:
        hist = modulo_histogram(batch.where(F.col("n").isNotNull()), "n", m)
        hist.select(F.lit(batch_id).cast("long").alias("batch_id"), "remainder", "count").write.mode("overwrite").parquet(
            f"{run.out}/batch={batch_id}")

    sinks.run_to_end(_numbers(spark, data_dir, source), run.checkpoint, process)
    return stored_output(spark, run.out, HISTOGRAM)


def _window_cols() -> list:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def run_update_aggregation(spark: SparkSession, stream: DataFrame, keys: Sequence[str], run: Run,
                           schema: T.StructType, watermark: tuple[str, str] | None = None) -> DataFrame:
    """Run a streaming aggregation in update mode and return each key's final row.

    Each batch writes only the keys it changed, under its batch id; the final
    value of a key is its row from the newest batch.  With ``watermark``
    (column, delay) the state of closed windows is dropped.
    """
    sinks.run_to_end(stream, run.checkpoint, sinks.batch_folder_writer(run.out, with_batch_id=True), mode="update")
    log = stored_output(spark, run.out, _with_batch(schema))
    return sinks.latest_per_key(log, list(keys))


def number_window_sum(spark: SparkSession, data_dir: str, size: str = WINDOW, slide: str = SLIDE, source=None,
                      base: str | None = None, watermark: str | None = None) -> DataFrame:
    """Sum of the numbers in every sliding event-time window that holds any."""
    run = Run(spark, "number_window_sum", base)
    s = _numbers(spark, data_dir, source).where(F.col("n").isNotNull())
    if watermark:
        s = s.withWatermark("timestamp", watermark)
    agg = s.groupBy(F.window("timestamp", size, slide).alias("window")).agg(F.sum("n").cast("long").alias("total"))
    stream = agg.select(*_window_cols(), "total")
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                           T.StructField("total", T.LongType())])
    return run_update_aggregation(spark, stream, ["window_start", "window_end"], run, schema)


WINDOW_ROWS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("value", T.StringType()),
])


def number_window_rows(spark: SparkSession, data_dir: str, size: str = WINDOW, slide: str = SLIDE, source=None,
                       base: str | None = None) -> DataFrame:
    """Every message once per sliding window containing it."""
    run = Run(spark, "number_window_rows", base)
    s = _lines(spark, data_dir, source, "numbers")
    stream = s.select(F.window("timestamp", size, slide).alias("window"), "partition", "offset", "value").select(
        *_window_cols(), "partition", "offset", "value")
    sinks.run_to_end(stream, run.checkpoint, sinks.batch_folder_writer(run.out))
    return stored_output(spark, run.out, WINDOW_ROWS)


def number_window_concat(spark: SparkSession, data_dir: str, size: str = WINDOW, slide: str = SLIDE, sep: str = " ",
                         source=None, base: str | None = None) -> DataFrame:
    """Each sliding window's values joined by ``sep`` in (timestamp, partition, offset) order."""
    run = Run(spark, "number_window_concat", base)
    s = _lines(spark, data_dir, source, "numbers")
    agg = s.groupBy(F.window("timestamp", size, slide).alias("window")).agg(
        F.collect_list(F.struct("timestamp", "partition", "offset", "value")).alias("items"))
    stream = agg.select(*_window_cols(), F.array_join(F.transform(F.array_sort("items"), lambda x: x["value"]), sep).alias("joined"))
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                           T.StructField("joined", T.StringType())])
    return run_update_aggregation(spark, stream, ["window_start", "window_end"], run, schema)


# --- word streams --------------------------------------------------------------------------------

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def _words(spark: SparkSession, data_dir: str, source=None) -> DataFrame:
    return _lines(spark, data_dir, source, "word_lines")


def hot_words_sliding(spark: SparkSession, data_dir: str, size: str = WINDOW, slide: str = SLIDE, source=None,
                      base: str | None = None, watermark: str | None = None) -> DataFrame:
    """(window_start, window_end, word, count) over sliding windows of message time."""
    run = Run(spark, "hot_words_sliding", base)
    s = _words(spark, data_dir, source)
    if watermark:
        s = s.withWatermark("timestamp", watermark)
    words = s.select("timestamp", F.explode(tokens("value")).alias("word"))
    agg = words.groupBy(F.window("timestamp", size, slide).alias("window"), "word").agg(F.count(F.lit(1)).alias("count"))
    stream = agg.select(*_window_cols(), "word", "count")
    schema = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                           T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    return run_update_aggregation(spark, stream, ["window_start", "window_end", "word"], run, schema)


PER_BATCH = T.StructType([T.StructField("batch_id", T.LongType())] + WORD_COUNTS.fields)


def stream_word_count_per_batch(spark: SparkSession, data_dir: str, source=None, base: str | None = None,
                                lines: DataFrame | None = None) -> DataFrame:
    """Word counts that restart with every micro-batch, tagged with the batch id."""
    run = Run(spark, "word_count_per_batch", base)
    stream = lines if lines is not None else _words(spark, data_dir, source).select("value")

    def process(batch: DataFrame, batch_id: int) -> None:
        word_count(batch, "value").select(F.lit(batch_id).cast("long").alias("batch_id"), "word", "count").write.mode(
            "overwrite").parquet(f"{run.out}/batch={batch_id}")

    sinks.run_to_end(stream, run.checkpoint, process)
    return stored_output(spark, run.out, PER_BATCH)


def running_word_totals(spark: SparkSession, data_dir: str, source=None, base: str | None = None) -> DataFrame:
    """Totals of all words since the start, emitted in full after every batch; returns the last emission."""
    run = Run(spark, "running_word_totals", base)
    totals = _words(spark, data_dir, source).select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    sinks.run_to_end(totals, run.checkpoint, sinks.batch_folder_writer(run.out, with_batch_id=False), mode="complete")
    return last_batch(spark, run.out, WORD_COUNTS)


def last_batch(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest ``batch_id=<n>`` folder under ``out``."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    log = spark.read.schema(_with_batch(schema)).parquet(out)
    newest = log.agg(F.max("batch_id").alias("b"))
    return log.join(F.broadcast(newest), log["batch_id"] == newest["b"]).select(*schema.fieldNames())


def newest_batch(spark: SparkSession, prefix: str) -> int | None:
    """The highest batch id among stored folders ``prefix-<batch_id>``, also those of earlier runs."""
    try:
        files = spark.read.text(f"{prefix}-*").inputFiles()
    except AnalysisException:
        return None
    return max((int(m[1]) for f in files if (m := re.search(r"-([0-9]+)/[^/]*$", f))), default=None)


def running_totals_text_export(spark: SparkSession, data_dir: str, prefix: str | None = None, source=None,
                               base: str | None = None) -> DataFrame:
    """After each batch, write all running word totals as text to ``prefix-<batch_id>``; returns the last folder."""
    run = Run(spark, "running_totals_text", base)
    prefix = prefix or f"{run.base}/totals"
    process = sinks.text_folder_writer(prefix, F.concat_ws("\t", "word", F.col("count").cast("string")))

    totals = _words(spark, data_dir, source).select(F.explode(tokens("value")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    sinks.run_to_end(totals, run.checkpoint, process, mode="complete")
    last = newest_batch(spark, prefix)
    if last is None:
        return spark.createDataFrame([], WORD_COUNTS)
    lines = spark.read.text(f"{prefix}-{last}")
    parts = F.split("value", "\t")
    return lines.select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("long").alias("count"))


def running_word_count_per_record(spark: SparkSession, data_dir: str, source=None, base: str | None = None) -> DataFrame:
    """(word, count so far) for every word occurrence; the counts live in the stream's checkpointed state."""
    run = Run(spark, "running_count_per_record", base)
    words = _words(spark, data_dir, source).select(F.explode(tokens("value")).alias("word"))
    sinks.run_to_end(running_counts(words, "word"), run.checkpoint, sinks.batch_folder_writer(run.out))
    return stored_output(spark, run.out, WORD_COUNTS)


def text_folder_stream(spark: SparkSession, folder: str, base: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of the text files in a watched folder, each file read once across restarts."""
    run = Run(spark, "text_folder_stream", base)
    stream = read_line_stream(spark, "text", folder, max_files_per_trigger)
    sinks.run_to_end(stream, run.checkpoint, sinks.batch_folder_writer(run.out))
    return stored_output(spark, run.out, T.StructType([T.StructField("value", T.StringType())]))


# --- click and request streams -----------------------------------------------------------

# Users whose clicks are blocked when their flag is true (NULL flags do not block).
DEFAULT_BLOCKLIST = (("u0", True), ("u1", False), ("u2", True), ("u10000000", True), ("u20000005", None))


def drop_blocked(lines: DataFrame, blocklist: DataFrame, col: str = "line") -> DataFrame:
    """Valid click lines whose user is not on the blocklist with a true flag (exact, case-sensitive)."""
    blocked = broadcast_if_small(blocklist.where(F.col("flag")).select(F.col("user").alias("_user")).distinct())
    f = F.split(F.regexp_replace(F.col(col), r"\A[ \t]+|[ \t]+\z", ""), "[ \t]+")
    valid = lines.select(F.col(col).alias("line"), f.alias("_f")).where(F.size("_f") >= 5)
    valid = valid.withColumn("_user", F.col("_f")[3])
    return valid.join(blocked, "_user", "left_anti").select("line")


def click_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored click log read as a stream of files (one ``line`` column)."""
    return read_file_stream(spark, stored_stream(data_dir, "ad_clicks"), "parquet", "line string", max_files_per_trigger)


def ad_clicks_blocklist_stream(spark: SparkSession, data_dir: str, blocklist=DEFAULT_BLOCKLIST, base: str | None = None,
                               stream: DataFrame | None = None) -> DataFrame:
    """Click lines kept after dropping users that a static blocklist flags true."""
    run = Run(spark, "blocklist_stream", base)
    bl = spark.createDataFrame(list(blocklist), "user string, flag boolean")
    kept = drop_blocked(stream if stream is not None else click_stream(spark, data_dir), bl)
    sinks.run_to_end(kept, run.checkpoint, sinks.batch_folder_writer(run.out))
    return stored_output(spark, run.out, T.StructType([T.StructField("line", T.StringType())]))


def ad_top_ads_by_province_stream(spark: SparkSession, data_dir: str, n: int = 3, base: str | None = None,
                                  stream: DataFrame | None = None) -> DataFrame:
    """Per-(province, ad) click counts kept in checkpointed state; the final top ads per province."""
    run = Run(spark, "top_ads_stream", base)
    clicks = click_fields(stream if stream is not None else click_stream(spark, data_dir), "line")
    counts = clicks.groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    schema = T.StructType([T.StructField("province", T.StringType()), T.StructField("ad_id", T.StringType()),
                           T.StructField("n", T.LongType())])
    final = run_update_aggregation(spark, counts, ["province", "ad_id"], run, schema)
    return rank_ads(final.withColumnRenamed("n", "count"), ["province"], n).select("province", "top_ads")


def requests_by_city_stream(spark: SparkSession, log_dir: str, ranges: DataFrame, base: str | None = None,
                            max_files_per_trigger: int | None = None, fmt: str = "csv") -> DataFrame:
    """Running request counts per city over request-log files arriving in ``log_dir``.

    The static range table is exploded into address bins once; each batch
    joins its requests to it (broadcast when its counted size allows) and the
    per-city counts live in checkpointed aggregation state.
    """
    run = Run(spark, "requests_by_city_stream", base)
    options = {"sep": "|", "quote": "\u0000", "nullValue": "\\N", "emptyValue": ""} if fmt == "csv" else {}
    log = read_file_stream(spark, log_dir, fmt, HTTP_LOG_SCHEMA, max_files_per_trigger, **options)
    points = log.select(ipv4_number("ip").alias("ip_num"))
    joined = range_join(points, city_ranges(ranges), "ip_num", "range1", "range2")
    counts = joined.groupBy("city").agg(F.count(F.lit(1)).alias("count"))
    schema = T.StructType([T.StructField("city", T.StringType()), T.StructField("count", T.LongType())])
    return run_update_aggregation(spark, counts, ["city"], run, schema)


def running_requests_by_city(spark: SparkSession, data_dir: str, log_dir: str | None = None, base: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running request counts per city, with the stored address ranges: of text log files arriving in ``log_dir``, or of the stored log."""
    ranges = load(spark, data_dir, "ip_ranges")
    if log_dir:
        return requests_by_city_stream(spark, log_dir, ranges, base, max_files_per_trigger)
    return requests_by_city_stream(spark, stored_stream(data_dir, "web_requests"), ranges, base, max_files_per_trigger, "parquet")


# Reference SQL (DuckDB dialect) for the final results of the stream jobs.

TOPIC_DECODE_SQL = """
SELECT topic, partition, "offset", "timestamp", decode(key) AS key, decode(value) AS value FROM topic_messages
"""

TOPIC_FROM_OFFSETS_SQL = """
SELECT partition, "offset", decode(value) AS value FROM topic_messages
WHERE topic = 'bus_telemetry' AND "offset" >= CASE partition WHEN 0 THEN 1000 WHEN 1 THEN 0 WHEN 2 THEN 200 ELSE 0 END
"""

TELEMETRY_INGEST_SQL = """
WITH s AS (SELECT partition, "offset", string_split(decode(value), ',') AS f FROM topic_messages WHERE topic = 'bus_telemetry')
SELECT partition, "offset", f[1] AS deployNum, f[2] AS simNum, f[3] AS transpotNum, f[4] AS plateNum, f[5] AS lglat,
       f[6] AS speed, f[7] AS direction, f[8] AS mileage, f[9] AS timeStr, f[10] AS oilRemain, f[11] AS weight,
       f[12] AS acc, f[13] AS locate, f[14] AS oilWay, f[15] AS electric FROM s
"""

MARKED_LOG_REFORMAT_SQL = """
SELECT array_to_string(list_transform(string_split(regexp_replace(decode(value), ',+$', ''), ','),
                                      lambda x: replace(x, '<<<!>>>', '')), '|') AS value
FROM topic_messages WHERE topic = 'marked_log'
"""

ACCESS_LOG_PUBLISH_SQL = """
SELECT unhex(lpad(hex(line_no - 1), 16, '0')) AS key, line AS value
FROM (SELECT DISTINCT file, line_no, line FROM access_log)
"""

_NUMBERS_SQL = """
WITH n AS (SELECT "timestamp" AS ts, partition, "offset", decode(value) AS value,
                  CASE WHEN regexp_full_match(decode(value), '-?[0-9]+') THEN TRY_CAST(decode(value) AS BIGINT) END AS num
           FROM topic_messages WHERE topic = 'numbers'),
w AS (SELECT *, unnest([0, 1]) AS k FROM n),
x AS (SELECT *, make_timestamp((epoch_us(ts) // 10000000 - k) * 10000000) AS window_start,
                make_timestamp((epoch_us(ts) // 10000000 - k) * 10000000 + 20000000) AS window_end FROM w)
"""

NUMBER_WINDOW_SUM_SQL = _NUMBERS_SQL + """
SELECT window_start, window_end, CAST(sum(num) AS BIGINT) AS total FROM x WHERE num IS NOT NULL GROUP BY 1, 2
"""

NUMBER_WINDOW_ROWS_SQL = _NUMBERS_SQL + "SELECT window_start, window_end, partition, \"offset\", value FROM x"

NUMBER_WINDOW_CONCAT_SQL = _NUMBERS_SQL + """
SELECT window_start, window_end, string_agg(value, ' ' ORDER BY ts, partition, "offset") AS joined FROM x GROUP BY 1, 2
"""

_WORD_LINES_SQL = """
WITH m AS (SELECT "timestamp" AS ts, decode(value) AS value FROM topic_messages WHERE topic = 'word_lines'),
t AS (SELECT ts, unnest(regexp_split_to_array(value, '\\s+')) AS word FROM m WHERE value IS NOT NULL),
tw AS (SELECT * FROM t WHERE word <> '')
"""

HOT_WORDS_SLIDING_SQL = _WORD_LINES_SQL + """,
w AS (SELECT *, unnest([0, 1]) AS k FROM tw)
SELECT make_timestamp((epoch_us(ts) // 10000000 - k) * 10000000) AS window_start,
       make_timestamp((epoch_us(ts) // 10000000 - k) * 10000000 + 20000000) AS window_end, word, count(*) AS count
FROM w GROUP BY 1, 2, 3
"""

RUNNING_WORD_TOTALS_SQL = _WORD_LINES_SQL + "SELECT word, count(*) AS count FROM tw GROUP BY word"

RUNNING_WORD_COUNT_PER_RECORD_SQL = _WORD_LINES_SQL + """
SELECT word, unnest(range(1, count(*) + 1)) AS count FROM tw GROUP BY word
"""

AD_CLICKS_BLOCKLIST_STREAM_SQL = """
WITH s AS (SELECT line, regexp_split_to_array(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f FROM ad_clicks)
SELECT line FROM s WHERE len(f) >= 5 AND f[4] NOT IN ('u0', 'u2', 'u10000000')
"""

TOPIC_BATCH_COUNTS_BOUNDED_SQL = """
WITH n AS (SELECT count(*) AS n FROM topic_messages),
b AS (SELECT n, unnest(range((n + 1999) // 2000)) AS batch_id FROM n)
SELECT batch_id, least(2000, n - batch_id * 2000) AS count FROM b
"""
