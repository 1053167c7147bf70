"""Running counts in a stream's own state, and small tables kept in versions."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Occurrences of one key that a task emits at a time.
CHUNK = 100_000


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it knows it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    try:
        fs, p = file_system(spark, path)
    except Exception:
        import os

        return os.path.exists(path[len("file:"):] if path.startswith("file:") else path)
    return bool(fs.exists(p))


def versions(spark: SparkSession, folder: str) -> list[int]:
    """Complete version numbers of a table kept in folders ``version=<n>`` with a _SUCCESS marker."""
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def running_counts(stream: DataFrame, key: str, chunk: int = CHUNK) -> DataFrame:
    """(key, count) for every row of a stream: how many rows had this text so far, this one included.

    Each task first counts its own rows, so a text that fills a third of the
    stream brings one row per task to its state, which holds one number per
    text.  What it then emits is dealt out again in chunks.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.value_counts(batch.column(0))
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], [key, "n"])

    def advanced(group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get[0] if state.exists else 0
        total = before + int(sum(part["n"].sum() for part in parts))
        state.update((total,))
        yield pd.DataFrame({key: [group[0]], "first": [before + 1], "last": [total]})

    parts = stream.select(key).mapInArrow(counted, f"{key} string, n long")
    spans = parts.groupBy(key).applyInPandasWithState(advanced, f"{key} string, first long, last long", "total long", "append", GroupStateTimeout.NoTimeout)
    chunks = spans.select(key, "last", F.explode(F.sequence("first", "last", F.lit(chunk).cast("long"))).alias("at")).repartition(key, "at")
    return chunks.select(key, F.explode(F.sequence("at", F.least(F.col("at") + (chunk - 1), "last"))).alias("count"))
