"""Helpers shared by jobs: table access and accepted/quarantine outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.session import read_table, work_dir

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` of a data folder."""
    return read_table(spark, data_dir, name)


def write_with_quarantine(df: DataFrame, ok: Column, accepted_cols: list[Column], rejected_cols: list[Column],
                          out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted rows as a typed table and rejected rows as a quarantine table, in one pass.

    Both land in one Parquet dataset partitioned by ``status``; each output is
    one partition folder, read back with its own columns.  A row stores only
    the struct of its own output.
    """
    spark = df.sparkSession
    ok = F.coalesce(ok, F.lit(False))
    tagged = df.select(
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)).alias("status"),
        F.when(ok, F.struct(*accepted_cols)).alias("a"),
        F.when(~ok, F.struct(*rejected_cols)).alias("r"),
    )
    tagged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    stored = spark.read.schema(tagged.schema).parquet(out_dir)
    good = stored.where(F.col("status") == ACCEPTED).select("a.*")
    bad = stored.where(F.col("status") == QUARANTINED).select("r.*")
    return good, bad


def output_dir(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """``out_dir``, or a fresh folder for this run."""
    return out_dir or work_dir(spark, purpose)
