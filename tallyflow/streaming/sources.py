"""Streaming sources: message logs, folders of files and sockets."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The columns a Kafka source delivers.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def starting_offsets_json(start: Mapping[tuple[str, int], int], partitions: Mapping[str, Sequence[int]] | None = None,
                          default: int = -2) -> str:
    """Kafka ``startingOffsets`` JSON from {(topic, partition): offset}.

    Kafka wants every partition of a subscribed topic listed, so partitions
    named in ``partitions`` but not in ``start`` get ``default`` (-2 is
    earliest, -1 latest).
    """
    out: dict[str, dict[str, int]] = {}
    for (topic, part), off in start.items():
        out.setdefault(topic, {})[str(part)] = int(off)
    for topic, parts in (partitions or {}).items():
        for p in parts:
            out.setdefault(topic, {}).setdefault(str(p), default)
    return json.dumps(out, sort_keys=True)


def read_topic(spark: SparkSession, topics: Sequence[str] | None, source: Mapping[str, str],
               start: Mapping[tuple[str, int], int] | str = "earliest", max_per_trigger: int | None = None,
               partitions: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """A stream of messages with Kafka's columns, from Kafka or from a folder of message files.

    ``source`` holds either Kafka options (``kafka.bootstrap.servers`` …) or
    ``path`` (and optionally ``pathGlobFilter``) of Parquet files with the
    columns of :data:`TOPIC_SCHEMA`.  ``start`` is 'earliest', 'latest' or a
    map of inclusive start offsets; unlisted partitions start from the
    earliest offset.  Kafka must be told all of a topic's partitions then, so
    name them in ``partitions``.
    """
    if "kafka.bootstrap.servers" in source:
        reader = spark.readStream.format("kafka")
        for k, v in source.items():
            reader = reader.option(k, v)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        if isinstance(start, str):
            reader = reader.option("startingOffsets", start)
        else:
            reader = reader.option("startingOffsets", starting_offsets_json(start, partitions))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA).format("parquet")
    for k, v in source.items():
        if k != "path":
            reader = reader.option(k, v)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    df = reader.load(source["path"])
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    if isinstance(start, Mapping) and start:
        cond = None
        for (topic, part), off in start.items():
            c = (F.col("topic") == topic) & (F.col("partition") == int(part)) & (F.col("offset") < int(off))
            cond = c if cond is None else cond | c
        df = df.where(~cond)
    return df


def decode(df: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 bytes to strings; the other columns unchanged."""
    return df.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def message_log(data_dir: str, table: str = "topic_messages") -> dict[str, str]:
    """Source options for a message log stored as one Parquet table in ``data_dir``."""
    return {"path": stored_stream(data_dir, table)}


def stored_stream(data_dir: str, table: str) -> str:
    """Path pattern that streams a stored table, be it one file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def read_file_stream(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | str | None = None,
                     max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Files arriving in a folder, including those already present when the stream starts."""
    reader = spark.readStream.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_line_stream(spark: SparkSession, fmt: str = "text", path: str | None = None,
                     max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A stream of text lines ``value``: a watched folder (``text``) or a socket (``host``, ``port``)."""
    if fmt == "socket":
        reader = spark.readStream.format("socket")
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    return read_file_stream(spark, path, "text", None, max_files_per_trigger, **options)
