"""Replay-safe stream sinks and helpers to run a stream to the end of its input."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None], mode: str = "append",
        available_now: bool = True, processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and a checkpoint.

    With ``available_now`` the query processes everything present and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.
    """
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(process)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(stream: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None], mode: str = "append") -> None:
    """Process all available input, then return (raises if the query failed)."""
    q = run(stream, checkpoint, process, mode)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def batch_folder_writer(out_dir: str, fmt: str = "parquet", with_batch_id: bool = False,
                        preview_rows: int = 0) -> Callable[[DataFrame, int], None]:
    """A batch writer that stores batch ``n`` in ``out_dir/batch_id=n``, replacing it on replay.

    ``preview_rows`` also prints the first rows of each stored batch to the console.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("long")) if with_batch_id else batch
        path = f"{out_dir}/batch_id={batch_id}"
        out.write.mode("overwrite").format(fmt).save(path)
        if preview_rows:
            out.sparkSession.read.format(fmt).load(path).show(preview_rows, truncate=False)
    return write


def text_folder_writer(prefix: str, line, partitions: int | None = None) -> Callable[[DataFrame, int], None]:
    """A batch writer that stores each batch as text lines in its own folder ``prefix-<batch_id>``.

    ``line`` is the column expression of one output line.  A replayed batch
    overwrites its folder; ``partitions`` sets the number of files per
    folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(line.alias("value"))
        if partitions:
            out = out.repartition(partitions)
        out.write.mode("overwrite").text(f"{prefix}-{batch_id}")
    return write


def jdbc_batch_writer(url: str, table: str, with_batch_id: bool = True, **options: str) -> Callable[[DataFrame, int], None]:
    """A batch writer that appends each micro-batch to a database table.

    Delivery is at least once: a batch replayed after a failure is appended
    again, and the ``batch_id`` column lets readers drop the repeat.
    """
    from tallyflow.sources.jdbc import write_jdbc

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("batch_id", F.lit(batch_id).cast("long")) if with_batch_id else batch
        write_jdbc(out, url, table, **options)
    return write


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """For an update-mode output log, the newest row of each key (the key's final value).

    A ``max_by`` aggregate keeps partial aggregation, so a key updated in
    many batches costs one row per partition before the shuffle.
    """
    values = [c for c in df.columns if c not in keys and c != version]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(version)).alias("_v"))
    return best.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def total_per_key(df: DataFrame, keys: Sequence[str], *counts: str) -> DataFrame:
    """For a log of what each batch added, the sum over all batches per key."""
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
